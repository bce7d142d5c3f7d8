"""Draw documents that read like a target set, by importance of hashed words and word pairs.

Each feature falls into a bucket by its hash. A bucket's gain says how much likelier it is in
the target than in the corpus. A document's weight is the mean gain of its features, and
noise of extreme-value shape turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import math
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import slices, store, text_bytes
from shiprisk.operators.joins import with_positions
from shiprisk.sources.tables import read_table

# In lower-cased UTF-8: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def hashed_features(texts: list[bytes], buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the words and pairs of neighbouring words of each text, and its number of words.

    All texts are joined and searched at once. Where two neighbours lie in different texts,
    they are no pair.
    """
    starts, words = [], []
    for found in WORD.finditer(b"\n".join(texts).lower()):
        starts.append(found.start())
        words.append(found.group())
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(begins, np.array(starts, dtype=np.int64), side="right") - 1
    singles = list(map(crc32, words))
    pairs = list(map(crc32, [b" " + w for w in words[1:]], singles))
    together = owner[1:] == owner[:-1]
    hashes = np.concatenate([np.array(singles, dtype=np.int64), np.array(pairs, dtype=np.int64)[together]]) % buckets
    owners = np.concatenate([owner, owner[1:][together]])
    ends = np.cumsum(np.bincount(owners, minlength=len(texts)))
    return (np.split(hashes[np.argsort(owners, kind="stable")], ends[:-1]), np.bincount(owner, minlength=len(texts)))


def _features(docs: DataFrame, buckets: int, key: str, text: str) -> DataFrame:
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def find(batches):
        for batch in slices(batches, "text"):
            if batch.num_rows:
                found, n_words = hashed_features(text_bytes(batch.column("text")), buckets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n_words, pa.int64()),
                     pa.array([f.astype("<u4").tobytes() for f in found], pa.binary())],
                    names=["doc_id", "n_words", "features"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(find, f"doc_id {kind}, n_words long, features binary")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs. A task sends at most one row per bucket."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for found in batch.column("features"):
                total += np.bincount(np.frombuffer(found.as_buffer(), dtype="<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus,
    every bucket counted once more than it occurs."""
    s_all, t_all = (float(c.sum() + len(c)) for c in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _noise(seed: int, doc_id) -> int:
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000,
                     seed: int = 7, key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Score every document by its likeness to the target texts and draw the highest scores.

    Drawn are ``percent`` of the documents with at least ``min_words`` words. Returns a row per
    document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1 in the order
    drawn; null if not drawn). A null or empty text has no features and weight 0; equal scores
    go by smaller id, and rows that share an id get the same noise; an empty target favours
    buckets that are rare in the corpus; an empty corpus gives no rows; other columns are ignored.
    """
    features = store(_features(docs, buckets, key, text), "hashed_features")
    # Of the target only the texts count, so any column may serve as its key.
    wanted = _features(target.select(F.col(target_text).alias("text"), F.lit(0).alias("doc_id")), buckets, "doc_id", "text")
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(wanted, buckets))

    def weigh(batches):
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), dtype="<u4") for f in batch.column("features")]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            scores = [w + _noise(seed, i) for w, i in zip(weights, batch.column("doc_id").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(f) for f in found], pa.int64()),
                 pa.array(weights, pa.int64()), pa.array(scores, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight", "score"])

    kind = features.schema["doc_id"].dataType.simpleString()
    scored = store(features.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long, score long"), "scores")
    enough = scored.filter(F.col("n_words") >= min_words)
    draws = enough.count() * percent // 100
    ranked = with_positions(enough.withColumn("descending", -F.col("score")), ["descending", "doc_id", "n_features"], "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= draws, F.col("rank")).alias("rank")).unionByName(
        scored.filter(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for likeness to the benchmark texts."""
    return draw_like_target(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
