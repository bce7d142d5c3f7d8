"""Text operators against plain readings of what they promise, on small made-up tables with
odd rows: nulls, empty and very long texts, repeated rows and ids, clashing column names."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shiprisk.llm import lines, mixing, near_duplicates, packing, passages, personal_data, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = [a + b for a in ("ka", "lo", "mi", "Su", "te") for b in ("ra", "ni", "vo", "é", "x.")]


def _rows():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(n))
    shared, base = text(45), text(120).split()
    rows = [(i, text(rng.randrange(1, 90)) + "\n Menu  \n" + text(4), "en", "abcd"[i % 4]) for i in range(40)]
    rows += [(100 + i, text(9) + " " + shared + "\n" + text(9), "de", "a") for i in range(6)]
    for i in range(8):  # near copies
        near = list(base)
        near[rng.randrange(120)] = f"changed{i}"
        rows.append((200 + i, " ".join(near), "en", None))
    rows += [(300, None, None, None), (301, "", "en", "a"), (302, "  \t a   b\n\n", "en", "b"), (303, text(7000), "en", "b"),
             (None, text(30), "en", "b"), (304, rows[3][1], "en", "a"), (304, rows[3][1], "en", "a"), (305, "x" * 50_000, "en", "c"),
             (306, "a <|endoftext|> b", "en", "c")]
    return [(*r, len(r[1] or "")) for r in rows]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_packing_holds_every_token_once(docs, rows):
    got = packing.pack_documents(docs.withColumn("piece", F.lit("clash")), TOKENIZER, max_tokens=256, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        want.update((doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 256 + 1


def test_packing_fills_gaps_with_one_two_or_three_pieces():
    plan = packing.plan_sequences({60: 2, 40: 1, 25: 1, 15: 1, 90: 1, 5: 1, 3: 1, 2: 1}, 100)
    assert sorted(map(sorted, (g for g, _ in plan))) == [[2, 3, 5, 90], [15, 25, 60], [40, 60]]


def test_common_lines_go_everywhere(docs, rows):
    got = lines.drop_common_lines(docs.withColumn("n_lines", F.lit("clash")), min_docs=10)
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").encode().lower()
    counts = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    want = Counter()
    for r in rows:
        own = (r[1] or "").split("\n")
        left = [x for x in own if counts[key(x)] < 10]
        want[r[0], "\n".join(left), len(own), len(own) - len(left)] += 1
    assert Counter(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect())) == want
    assert counts[b"menu"] >= 10


def test_a_line_index_is_not_copied_for_every_block(docs):
    blocks = lines._fingerprint_blocks(docs.repartition(6), 3, 1).localCheckpoint()
    sent = lines._index_first(blocks).withColumn("at", F.monotonically_increasing_id())
    per_range = sent.groupBy("shard").agg(F.count("sizes").alias("indexes"), F.count("keys").alias("blocks"),
                                          F.min_by(F.col("sizes").isNotNull(), "at").alias("first")).collect()
    assert len(per_range) == 3 and sum(r["blocks"] for r in per_range) == blocks.count() > 6
    assert all(r["indexes"] == 1 and r["first"] for r in per_range)


def test_line_index_is_minimal_and_knows_strangers():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    index = lines.LineIndex.build(keys, np.arange(5000))
    assert sorted(index.places(keys)) == list(range(5000))
    assert (index.documents(keys) == np.arange(5000)).all()
    assert (index.documents(keys + np.uint64(1)) > 0).mean() < 0.01


def test_passages_stay_where_they_come_first(docs, rows):
    seen, want = set(), Counter()
    for doc_id, text, *_ in sorted(rows, key=lambda r: (-2**63 if r[0] is None else r[0], r[1] or "")):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want[doc_id, b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone)] += 1
    assert Counter(map(tuple, passages.drop_repeated_passages(docs).collect())) == want


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_near_duplicates_match_all_pairs(docs, rows, block):
    own = [(r[0], r[1]) for r in rows]
    sets = []
    for _, text in own:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(own)))
    for i in range(len(own)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = defaultdict(list)
    for (doc_id, _), g in zip(own, group):
        lowest[g].append(doc_id)
    want = Counter((d, len(s), min((x for x in lowest[g] if x is not None), default=None))
                   for (d, _), s, g in zip(own, sets, group))
    got = near_duplicates.near_duplicates(docs, words=3, percent=85, block_shingles=block).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_meet_among_longer_texts_that_quote_them(spark):
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    notice = words(62)
    rows = [(i, " ".join(words(60) + notice + words(60))) for i in range(10, 6010)]
    rows += [(0, " ".join(notice)), (1, " ".join(notice[:-3] + words(3)))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert [tuple(r) for r in got.filter("component_id <> doc_id").select("doc_id", "component_id").collect()] == [(1, 0)]


def test_growing_tables_are_not_broadcast(spark):
    from shiprisk.llm.graph import _to_smallest
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    assert "Broadcast" not in _to_smallest(links, True)._jdf.queryExecution().executedPlan().toString()


def test_a_group_of_near_copies_meets_few_leaders(spark, monkeypatch):
    """Texts that all share 70% with the first leader hang together after one round."""
    common = " ".join(f"w{i}" for i in range(400))
    rows = [(i, common + " " + " ".join(f"o{i}x{j}" for j in range(80))) for i in range(150)]
    compared, store = [], near_duplicates.store

    def counted(df, name):
        out = store(df, name)
        if name == "likely-links":
            compared.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "store", counted)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=70).collect()
    assert len(got) == 150 and {r["component_id"] for r in got} == {0}
    assert len(compared) == 1


def test_near_duplicates_are_found_at_low_similarity(spark):
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows = []
    for i in range(20):
        shared = words(720)
        rows += [(2 * i, " ".join(shared + words(280))), (2 * i + 1, " ".join(shared + words(280)))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=55)
    assert sorted(r.doc_id for r in got.filter("kept").collect()) == list(range(0, 40, 2))
    for percent in (10, 50, 80, 85, 95):
        width = near_duplicates.band_width(percent)
        assert (1 - (percent / 100) ** width) ** (near_duplicates.BUCKETS // width) <= 1 / 25_000


def test_mix_meets_its_targets(docs):
    docs = docs.filter("length(text) < 10000 or text is null")  # one document longer than a gap can miss it
    got = mixing.mix_sources(docs).collect()
    assert Counter(r.taken for r in got) == Counter(r.taken for r in mixing.mix_sources(docs).collect())
    taken, target = Counter(), {}
    for r in got:
        assert r.taken == r.copies * r["size"] <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    for source in target:
        assert abs(taken[source] - target[source]) <= 0.05 * target[source] + 10


@pytest.mark.parametrize("seed", range(4))
def test_mix_passes_over_what_does_not_fit(spark, seed):
    sizes = [4000, *(1 + i % 50 for i in range(400))]
    docs = spark.createDataFrame([(i, "w " * n, "en", "a", 2 * n) for i, n in enumerate(sizes)], SCHEMA)
    got = mixing.mix_sources(docs, weights=(1,), share=0.7, seed=seed).collect()
    gap = got[0].target - sum(r.taken for r in got)
    assert 0 <= gap < min(r["size"] for r in got if not r.copies)


def test_mix_takes_documents_as_often_as_their_odds_say(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'two words' as text", "'a' as source", "if(id % 2 = 0, 4.0, 1.0) as likely")
    got = mixing.mix_sources(docs, weights=(1,), share=0.5, odds=F.col("likely"))
    likely, other = (r[1] for r in got.groupBy("likely").agg(F.avg("copies")).orderBy(F.desc("likely")).collect())
    assert likely + other == pytest.approx(1, abs=0.001)
    assert likely / (1 - likely) / (other / (1 - other)) == pytest.approx(4, rel=0.15)
    odd = docs.withColumn("likely", F.expr("element_at(array(null, 0.0, -1.0, double('nan'), double('inf')), int(doc_id % 5) + 1)"))
    plain = mixing.mix_sources(docs, weights=(1,), share=0.5).filter("copies = 1").select("doc_id")
    assert mixing.mix_sources(odd, weights=(1,), share=0.5, odds=F.col("likely")).filter("copies = 1").select("doc_id").exceptAll(plain).isEmpty()


def _valid_card(number):
    digits = [int(d) for d in reversed(number)]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_personal_data_against_plain_matching(spark):
    # Made-up addresses and numbers; the card numbers are public test numbers.
    parts = ["4111 1111 1111 1111", "5555-5555-5555-4444", "4111111111111112", "a.b@c.example", "x@y", "@", "10.0.0.255", "1.2.3.256",
             "1.2.3.4.5.6.7.8", "+1 (555) 010-9999", "+12", "+49 30 123456", " ", ", ", "é", "\n", "𝒳", "word", ".", "-", "7"]
    rng = random.Random(3)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(400)]
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: _valid_card(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    want = {i: [(kind, m.start(), m.end()) for kind, (pattern, right) in rules.items() for m in re.finditer(pattern, t) if right(m[0])]
            for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"rules": F.lit(1), "kind": F.lit(2)})
    found = personal_data.find_personal_data(docs)
    assert found.columns == [*docs.columns, "personal_data"]
    assert {r.doc_id: [tuple(s) for s in r.personal_data if s.kind != "identifier"] for r in found.collect()} == want
    assert {kind for spans in want.values() for kind, *_ in spans} == set(rules)


def test_identifiers_of_any_length(spark):
    # Made-up access keys, some longer than a line.
    keys = ["".join(random.Random(i).choices("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=20 + i % 5 * 60)) for i in range(200)]
    texts = [f"the secret AKIA{k} is set" for k in keys] + [f"plain version-{i}-of-words stays" for i in range(400)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.personal_data if s.kind == "identifier"] for r in found.collect()}
    assert all(got[i] == [f"AKIA{k}"] for i, k in enumerate(keys))
    assert not any(got[i] for i in range(200, 600))


def test_personal_data_by_rule(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    text = "é a.b@c.example, 10.0.0.255 or 1.2.3.256; 4111 1111 1111 1111 4111111111111112 +1 (555) 010-9999 +12"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "9" * 40_000)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.personal_data if s.kind != "identifier"]
           for r in personal_data.find_personal_data(docs).collect()}
    # The second number follows the first after one space, so both are one match of 32 digits, which no card has.
    assert got == {1: [("email", "a.b@c.example"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999")], 2: [], 3: []}


def test_votes_separate_what_labelers_agree_on():
    found = personal_data.vote_posteriors({(True, True, True): 50, (False, False, False): 60, (True, False, False): 5})
    assert found[True, True, True] > 0.95 and found[False, False, False] < 0.05


def test_segments_are_those_of_the_definition():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], dtype=float)
    assert toxicity.maximal_segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def _segments(scores, offset=0):
    """By the definition: the best segment, then those of what is left and right of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    return _segments(scores[:a], offset) + [(offset + a, offset + b, total)] + _segments(scores[b:], offset + b)


@pytest.mark.parametrize("seed", range(30))
def test_segments_of_random_scores(seed):
    # Odd steps in powers of two, so that sums are exact and hardly ever equal.
    scores = np.random.default_rng(seed).integers(-2**30, 2**30, 40) / 2**20
    assert toxicity.maximal_segments(scores) == _segments(scores.tolist())


def test_segments_take_linear_time():
    falling = np.tile([1.0, -2.0], 300_000)
    assert len(toxicity.maximal_segments(falling)) == 300_000


def test_classifiers_take_odd_rows(docs, rows):
    clashing = docs.withColumns({c: F.lit("clash") for c in ("toxicity", "grade", "toxic", "quality", "labelled", "draw", "score")})
    labels = docs.filter("doc_id is not null").selectExpr("doc_id", "doc_id % 2 as toxic", "if(doc_id = 5, null, doc_id % 3 % 2) as quality")
    for documents, known, n in ((clashing, labels, len(rows)), (clashing, labels.limit(0), len(rows)), (clashing.limit(0), labels, 0)):
        found = toxicity.find_toxic_passages(documents, toxicity.fit_toxicity(documents, known))
        assert found.count() == n and found.filter("not toxicity between 0 and 1").isEmpty()
        assert set(documents.columns) <= set(found.columns)
        graded = quality.grade_documents(documents, quality.fit_quality(documents, known.selectExpr("doc_id", "quality as grade"), top=1))
        assert graded.count() == n


def test_columns_of_any_name_stay(docs, rows):
    names = ["holder", "common_keys", "ratio", "certain", "inclusion", "runs", "fill", "src", "budget", "copy", "row_key", "document"]
    named = docs.withColumns({c: F.lit("own") for c in names})
    for change in (lines.drop_common_lines, mixing.mix_sources, *(lambda d, s=s: s(d.sparkSession, d, "") for _, s in corpus_pipeline.STAGES[1:4])):
        found = change(named)
        assert set(named.columns) <= set(found.columns)
        assert found.filter(" or ".join(f"{c} <> 'own'" for c in names)).isEmpty() and not found.isEmpty()


def test_each_toxic_passage_counts_on_its_own_words():
    # Made-up words stand for toxic ones.
    bad = [b"bad%d" % i for i in range(8)]
    model = toxicity.ToxicityModel({w: 3.0 for w in bad})
    plain = [b"plain"] * 60
    scattered = [w for b in bad for w in (b, *plain)]
    find = lambda words: [s[:2] for s in model.evidence(words, toxicity.WordScores(model.odds))[1]]
    n = len(scattered)
    assert find(scattered) == []
    assert find(scattered + bad + 2 * plain + bad) == [(n, n + 8), (n + 128, n + 136)]
    assert find(bad[:1] * 50) == []


def test_classifiers_on_held_out_documents(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    toxic = toxicity.toxicity_scores(spark, base).filter("held_out").join(labels, "doc_id")
    right = {r["toxic"]: r["share"] for r in toxic.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert right[1] > 0.75 and right[0] < 0.02
    sound = quality.document_grades(spark, base).filter("held_out").join(labels, "doc_id")
    assert sound.agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.97


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for found in (packing.pack_documents(empty, TOKENIZER), lines.drop_common_lines(empty), mixing.mix_sources(empty),
                  passages.drop_repeated_passages(empty), near_duplicates.near_duplicates(empty),
                  personal_data.find_personal_data(empty)):
        assert found.count() == 0


def test_pipeline_returns_the_tokens_themselves(spark):
    docs = spark.createDataFrame([(1, "some words to train on", "en", "a", 22)], SCHEMA)
    (got,) = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert Tokenizer.from_file(TOKENIZER).decode(got.ids[:-1]) == "some words to train on"


def test_pipeline_stages_keep_the_documents_columns(spark, docs, data_dir):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, kept, f"{data_dir}/sf0.001")
        assert kept.columns == docs.columns
    assert kept.filter("doc_id between 200 and 207").select("doc_id").distinct().count() <= 1
