"""Removal of passages that an earlier document already holds.

Documents are dealt to units of neighbouring ids. Fingerprints of all word windows, once per
unit, show which passages recur. A unit then compiles Aho-Corasick automata of the recurring
passages that it holds and streams its documents through them. They tell every place where a
passage stands, and all places but the first lose it. No document is read by the automata of
another unit.
"""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import WordHashes, mix, shard_count, text_bytes
from shiprisk.sources.tables import read_table

STEP = 0x9E3779B97F4A7C15

MAX_PHRASES = 50_000  # per automaton, which takes some 2 KB for each


def with_unit(docs: DataFrame, units: int) -> DataFrame:
    """Number the documents' units in the order of their ids: quantiles of the ids give the
    coarse cut, even steps between two quantiles the fine one."""
    coarse = min(units, 128)
    marks = docs.agg(F.percentile_approx("doc_id", [i / coarse for i in range(coarse + 1)], 10_000)).first()[0]
    if not marks:
        return docs.withColumn("unit", F.lit(0))
    marks = sorted(set(marks))
    fine = -(-units // coarse)
    bounds = F.array(*(F.lit(m).cast("long") for m in marks))
    at = F.greatest(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))), F.lit(1))
    low, high = (F.get(bounds, i).cast("double") for i in (at - 1, F.least(at, F.lit(len(marks) - 1))))
    part = F.floor((F.col("doc_id").cast("double") - low) / F.greatest(high - low, F.lit(1.0)) * fine)
    return docs.withColumn("unit", (at * fine + F.least(F.greatest(part, F.lit(0)), F.lit(fine - 1))).cast("int"))


class UnitWords:
    """The words of a unit's documents, in order of id and text, end to end."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = [t.split() for t in text_bytes(self.table.column("text").combine_chunks())]
        hashes = WordHashes()
        self.hashes = np.concatenate([hashes.of(w) for w in self.words])
        self.sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        self.ends = np.cumsum(self.sizes)
        self.window = window
        room = np.repeat(self.ends, self.sizes) - np.arange(len(self.hashes))
        self.starts = np.flatnonzero(room >= window)
        self.keys = self._window_keys()[self.starts] if len(self.starts) else np.zeros(0, np.uint64)

    def _window_keys(self) -> np.ndarray:
        """Fingerprints of all windows by doubling: two halves make a span of twice the length."""
        span, length, rate = mix(self.hashes), 1, STEP
        total, done, shift = np.zeros(len(span), np.uint64), 0, 1
        left = self.window
        while left:
            if left & 1:
                total[:max(len(span) - done, 0)] += np.uint64(shift) * span[done:]
                done += length
                shift = shift * rate % 2**64
            left >>= 1
            if left and length < len(span):
                span = np.append(span[:-length] + np.uint64(rate) * span[length:], span[-length:])
            rate = rate * rate % 2**64
            length *= 2
        return mix(total)


def _unit_windows(window: int, shards: int):
    """Each distinct window of a unit once, by hash range."""
    def emit(table: pa.Table) -> pa.Table:
        keys = np.unique(UnitWords(table, window).keys)
        edges = np.searchsorted((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
        rows = [(s, a, b) for s, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
        return pa.table({"shard": pa.array([s for s, _, _ in rows], pa.int32()),
                         "holder": pa.array([table.column("unit")[0].as_py()] * len(rows), pa.int32()),
                         "keys": pa.array([keys[a:b].tobytes() for _, a, b in rows], pa.binary())})
    return emit


def _held_before(table: pa.Table) -> pa.Table:
    """For each unit, those of its windows that a unit of smaller ids holds too."""
    order = np.argsort(table.column("holder").to_numpy())
    column = table.column("keys")
    blocks = [np.frombuffer(column[i].as_py(), np.uint64) for i in order.tolist()]
    keys = np.concatenate(blocks)
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    edges = np.cumsum([0, *map(len, blocks)])
    later = [b[~first[a:z]].tobytes() for b, a, z in zip(blocks, edges, edges[1:], strict=False)]
    return pa.table({"unit": table.column("holder").take(pa.array(order)), "known": pa.array(later, pa.binary())})


def _as_text(codes: np.ndarray) -> str:
    """Three characters per word, so that an automaton's nodes have few branches. Each of the
    three has an alphabet of its own, hence matches begin at words."""
    base = int((codes.max() + 1) ** (1 / 3)) + 1
    letters = np.stack([codes // base**2, codes // base % base + base, codes % base + 2 * base], axis=1)
    return letters.astype("<u4").tobytes().decode("utf-32-le")


def _phrases(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which phrase begins at each word, of the phrases of ``length`` words that begin at
    ``starts``; -1 if none. Each automaton holds a share of the phrases and reads the text."""
    inside = np.zeros(len(hashes), dtype=bool)
    for i in range(length):
        inside[starts + i] = True
    used = np.unique(hashes[inside])
    codes = np.searchsorted(used, hashes)
    codes[used[np.minimum(codes, len(used) - 1)] != hashes] = len(used)
    # Only runs of used words can hold a phrase; the word after a run keeps it from the next.
    known = np.cumsum(np.concatenate([[0], codes < len(used)]))
    runs = np.flatnonzero(known[length:] - known[:-length] == length)
    near = np.zeros(len(hashes) + 1, dtype=bool)
    for i in range(length + 1):
        near[runs + i] = True
    read = np.flatnonzero(near[:-1])
    text, begins = _as_text(codes[read]), np.searchsorted(read, starts)
    found = np.full(len(hashes), -1, dtype=np.int64)
    for share in range(0, len(starts), MAX_PHRASES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase, begin in enumerate(begins[share:share + MAX_PHRASES].tolist(), share):
            automaton.add_word(text[3 * begin:3 * (begin + length)], phrase)
        automaton.make_automaton()
        hits = np.fromiter(chain.from_iterable(automaton.iter(text)), dtype=np.int64).reshape(-1, 2)
        found[read[hits[:, 0] // 3 - length + 1]] = hits[:, 1]
    return found


def _later_windows(words: UnitWords, firsts: np.ndarray, told: np.ndarray) -> np.ndarray:
    """Starts of all windows that repeat an earlier one, word by word.

    ``firsts`` tells where (in ``starts``) each recurring window comes first in the unit, and
    ``told`` whether an earlier unit has it. A window is known by the two phrases, each half
    of it or one word more, that an automaton finds at its start and at its end.
    """
    length = (words.window + 1) // 2
    rest = words.window - length
    at = words.starts[firsts]
    phrase = _phrases(words.hashes, np.union1d(at, at + rest), length)
    left, right = phrase[words.starts], phrase[words.starts + rest]
    window = np.where((left >= 0) & (right >= 0), left * len(phrase) + right, -1)
    order = np.argsort(window[firsts])
    firsts, told, recurring = firsts[order], told[order], window[firsts][order]
    which = np.minimum(np.searchsorted(recurring, window), len(recurring) - 1)
    return words.starts[(recurring[which] == window) & (told[which] | (firsts[which] != np.arange(len(window))))]


def _remove(window: int):
    def remove(docs: pa.Table, known: pa.Table) -> pa.Table:
        words = UnitWords(docs, window)
        before = np.frombuffer(b"".join(known.column("known").to_pylist()), np.uint64)
        distinct, first, times = np.unique(words.keys, return_index=True, return_counts=True)
        told = np.isin(distinct, before)
        recurs = told | (times > 1)
        covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        if recurs.any():
            later = _later_windows(words, first[recurs], told[recurs])
            np.add.at(covered, later, 1)
            np.add.at(covered, later + window, -1)
        gone = np.cumsum(covered)[:-1] > 0
        texts, removed = [], []
        for own, end, size in zip(words.words, words.ends.tolist(), words.sizes.tolist(), strict=True):
            drop = gone[end - size:end]
            removed.append(int(drop.sum()))
            texts.append(b" ".join(own if not removed[-1] else [w for w, d in zip(own, drop.tolist(), strict=True) if not d]))
        return pa.table({"doc_id": words.table.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(words.sizes), "n_removed": pa.array(removed, pa.int64())})
    return remove


def drop_repeated_passages(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; all runs are
    judged on the texts as given. Returns ``doc_id`` (a long), ``text`` (the words left, one
    space between), ``n_words`` and ``n_removed``. Null, empty and short texts lose nothing;
    a null id comes before all others, and rows that share an id count as one document after
    the other, in the order of their texts. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shards = shard_count(spark)
    slim = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-2**63)).alias("doc_id"),
                       F.col(text).cast("string").alias("text"))
    dealt = with_unit(slim, 2 * shards)
    windows = dealt.groupBy("unit").applyInArrow(_unit_windows(window, shards), "shard int, holder int, keys binary")
    known = windows.groupBy("shard").applyInArrow(_held_before, "unit int, known binary")
    kept = dealt.groupBy("unit").cogroup(known.groupBy("unit")).applyInArrow(
        _remove(window), "doc_id long, text string, n_words long, n_removed long")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(-2**63)))


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that came before."""
    kept = drop_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
