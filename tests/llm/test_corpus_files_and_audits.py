"""Token files, likeness to a target and source audits against plain readings of what they
promise, on small made-up tables with odd rows."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiprisk.llm import divergence, resampling, token_files
from shiprisk.llm.tokens import TokenEncoder

SCHEMA = "doc_id long, text string, lang string, source string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = ["the", "The", "cat's", "x1", "été", "l'", "Über", "12", "naïve,", "dog;", "日本", "_a", "a\tb", "end."]


def _rows():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(WORDS, weights=range(1, 15), k=n))
    rows = [(i, text(rng.randrange(60)), ("en", "de", None)[i % 3], ("web", "book", None, "wéb", "a")[i % 5]) for i in range(150)]
    rows += [(500, None, "en", "web"), (501, "", "fr", "web"), (502, "...", "fr", "book"), (None, text(30), "en", "a"),
             (None, text(31), "en", "a"), (7, "again " * 25, "en", "web"), (503, text(9000), "de", "a")]
    return rows + [(504, text(25), "en", "web")] * 3


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    clashing = {c: F.lit("clash") for c in ("rank", "row", "file", "n", "term", "item", "words", "score")}
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns(clashing)


def test_encoder_equals_tokenizer():
    rng = random.Random(1)
    made = ["".join(rng.choices("ab 1'\n,é日 \t_Ǆ<|\r\x1f.٣", k=rng.randrange(40))) for _ in range(3000)]
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "", "word.\n\nNext", "don't 12ab3", *made]
    want = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = TokenEncoder(f.read())
    for _ in range(2):  # the second time from memory
        assert encoder.encode(texts) == [np.array(w.ids, "<u4").tobytes() for w in want]


def test_encoder_looks_up_each_stretch_once():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = TokenEncoder(f.read())
    model, looked_up = encoder.model, []

    class Counting:
        def tokenize(self, characters):
            looked_up.append(characters)
            return model.tokenize(characters)

    encoder.model = Counting()
    encoder.encode(["x late, late. late! early", "y late; late? early."])
    assert len(looked_up) == len(set(looked_up))


def test_words_hold_any_ids():
    rng = np.random.default_rng(0)
    ids = np.concatenate([rng.integers(0, 2**b, 500) for b in (1, 2, 7, 15, 16, 30, 32, 1, 32)]).astype(np.uint32)
    ids[:70], ends = 1, np.array([1, 61, 1000, len(ids)])
    words, firsts = token_files.encode(ids, ends)
    again, counts = token_files.decode(words)
    assert (again == ids).all() and counts[:2].tolist() == [1, 60] and set(ends[:-1]) <= set(firsts)


def test_token_files_hold_the_corpus_in_order(spark, docs, rows, tmp_out):
    token_files.write_token_files(docs, TOKENIZER, f"{tmp_out}/files")
    got = token_files.read_token_files(spark, f"{tmp_out}/files", with_ids=True).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter((r[0], *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2) for r in rows)
    assert Counter((r.doc_id, *r.ids) for r in got) == want
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert all(r.n_tokens == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    stored = spark.read.parquet(f"{tmp_out}/files").filter("doc_id = 503").first()
    words, whole = np.frombuffer(stored.words, "<u8"), next(r.ids for r in got if r.doc_id == 503)
    for a, b in ((0, 5), (1000, 1100), (2048, 4096), (5000, len(whole)), (0, len(whole))):
        assert token_files.ids_between(words, np.array(stored.blocks), a, b).tolist() == whole[a:b]


def test_draw_follows_the_formulas(spark, docs, rows):
    target = ["The cat's end.", "naïve dog dog", None, ""]
    got = resampling.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=97)

    def features(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return words, [zlib.crc32(f.encode()) % 97 for f in words + [" ".join(p) for p in zip(words, words[1:])]]

    s, t = (Counter(b for x in texts for b in features(x)[1]) for texts in ([r[1] for r in rows], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 97) / ((s[b] + 1) * (all_t + 97)))) for b in range(97)}
    want, enough = [], []
    for doc_id, text, *_ in rows:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        (enough if len(words) >= 20 else want).append((doc_id, len(found), weight, score))
    enough.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0], r[1]))
    drawn = len(enough) * 25 // 100
    want = [(*r, None) for r in want] + [(*r, i + 1 if i < drawn else None) for i, r in enumerate(enough)]
    assert Counter(map(tuple, got.collect())) == Counter(want) and drawn > 10


@pytest.mark.parametrize("levels", [512, 20])
def test_audit_equals_plain_sums(docs, rows, levels, monkeypatch):
    monkeypatch.setattr(divergence, "MAX_LEVELS", levels)
    n, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        n[lang, source].update(terms)
        n[lang].update(terms)
        seen[lang].update(set(terms))
    want = set()
    for lang, source in groups:
        kept = [t for t in seen[lang] if seen[lang][t] >= 10]

        def p(group, term):
            return 1 + 10**9 * (n[group][term] + 2) // (sum(n[group][t] for t in kept) + 2 * len(kept))

        f = lambda a, b: (a - b) ** 2 // (a + b)
        pair = [(s, sum(f(p((lang, source), t), p((lang, s), t)) for t in kept)) for g, s in groups if g == lang and s != source]
        term = [(t, f(p((lang, source), t), p(lang, t))) for t in kept if n[lang, source][t] and p((lang, source), t) > p(lang, t)]
        for part, items in (("pair", pair), ("term", term)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            want |= {(lang, source, part, *x, i + 1) for i, x in enumerate(items) if part == "pair" or i < 10}
    got = divergence.source_divergence(docs).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_shares_of_huge_counts_are_exact():
    counts, totals = np.array([0, 5 * 10**12, 7 * 10**14]), np.array([4, 10**13 + 7, 8 * 10**14 + 1])
    assert divergence.shares(counts, totals).tolist() == [1 + 10**9 * (int(c) + 2) // int(t) for c, t in zip(counts, totals)]


def test_empty_tables_give_no_rows(spark, docs, tmp_out):
    empty = docs.limit(0)
    token_files.write_token_files(empty, TOKENIZER, f"{tmp_out}/none")
    assert token_files.read_token_files(spark, f"{tmp_out}/none").count() == 0
    assert resampling.draw_like_target(empty, empty).count() == 0
    assert divergence.source_divergence(empty).count() == 0
