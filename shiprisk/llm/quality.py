"""Text quality by ordinal cumulative-link regression on graded ratings.

One weight per hashed text feature is shared by all grades; ordered thresholds on the summed
score separate them. This gives the chance of reaching each grade and the expected one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import MAX_CACHED_WORDS, slices, store, text_bytes
from shiprisk.llm.toxicity import in_training
from shiprisk.sources.tables import read_table

BUCKETS = 1 << 16
TRAINING_ROWS = 8_000
STEPS = 300
# Letters, capitals and digits each look alike; punctuation stays as it is.
SHAPE = bytes.maketrans(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)),
                        b"0" * 10 + b"A" * 26 + b"a" * 26 + b"a" * 128)


class WordFeatures(dict):
    """Buckets of a word and of its shape, which is its first kinds of character and its end."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        shape = word.translate(SHAPE)
        brief = b"^" + shape[:2] + b"$" + shape[-3:]
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = found = (xxhash.xxh3_64_intdigest(word.lower()) % BUCKETS, xxhash.xxh3_64_intdigest(brief) % BUCKETS)
        return found


def text_features(text: bytes, known: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and their values: shares of words and shapes, and how varied and long the text is."""
    words = text.split()
    n = max(len(words), 1)
    pairs = np.array(list(map(known.__getitem__, words)), dtype=np.int64).reshape(-1, 2)
    distinct, repeats = len(set(words)) / n, sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    extra = [b"length %d" % n.bit_length(), b"distinct %d" % int(10 * distinct), b"repeats %d" % int(10 * repeats)]
    buckets = np.concatenate([pairs.ravel(), [xxhash.xxh3_64_intdigest(e) % BUCKETS for e in extra]]).astype(np.int64)
    weights = np.concatenate([np.full(2 * len(pairs), 1 / n), np.ones(len(extra))])
    own, where = np.unique(buckets, return_inverse=True)
    return own.astype(np.int32), np.sqrt(np.bincount(where, weights)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Shared weights and rising thresholds: P(grade >= k) = sigmoid(score - thresholds[k - 1])."""
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(scores[:, None] - self.thresholds[None])

    @classmethod
    def fit(cls, rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, grades: np.ndarray, top: int,
            ridge: float = 1e-4) -> "OrdinalModel":
        """Maximise the likelihood of the grades by adaptive gradient steps over all rows."""
        n = len(grades)
        above = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(0.01, 0.99)
        start = -np.log(above / (1 - above))
        # A first threshold and positive gaps keep the thresholds in order.
        gaps = np.log(np.maximum(np.diff(start), 0.05))
        w, shape = np.zeros(BUCKETS), np.concatenate([start[:1], gaps])
        sums = [np.full(BUCKETS, 1e-8), np.full(len(shape), 1e-8)]
        for _ in range(STEPS):
            cuts = np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])]))
            score = np.bincount(rows, values * w[buckets], minlength=n)
            edges = np.column_stack([np.ones(n), _sigmoid(score[:, None] - cuts), np.zeros(n)])
            at = np.arange(n)
            high, low = edges[at, grades], edges[at, grades + 1]
            slope = (high * (1 - high) - low * (1 - low)) / np.maximum(high - low, 1e-12)  # of the log-likelihood in score
            by_cut = np.zeros(top)
            for k in range(top):
                p = edges[:, k + 1]
                sign = np.where(grades == k, 1.0, np.where(grades == k + 1, -1.0, 0.0))
                by_cut[k] = (sign * p * (1 - p) / np.maximum(high - low, 1e-12)).mean()
            tail = np.cumsum(by_cut[::-1])[::-1]
            grads = (np.bincount(buckets, values * slope[rows], minlength=BUCKETS) / n - ridge * w,
                     tail * np.concatenate([[1.0], np.exp(shape[1:])]))
            for x, g, s in zip((w, shape), grads, sums, strict=True):
                s += g * g
                x += 0.3 * g / np.sqrt(s)
        return cls(w, np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])])))


def fit_quality(docs: DataFrame, ratings: DataFrame, top: int, training_rows: int = TRAINING_ROWS,
                key: str = "doc_id", text: str = "text") -> OrdinalModel:
    """Learn from ``ratings`` (``key``, ``grade`` from 0 to ``top``), of which at most
    ``training_rows`` are drawn by a hash of the id. Null grades are ignored; an id rated twice
    gets the lower grade. Without ratings every text scores the same."""
    drawn = (ratings.filter(F.col("grade").isNotNull() & F.col(key).isNotNull())
             .groupBy(F.col(key).alias("rated")).agg(F.min(F.col("grade").cast("int")).alias("grade"))
             .orderBy(F.xxhash64(F.lit("quality"), "rated"), "rated").limit(training_rows))
    known = (docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
             .join(F.broadcast(drawn), F.col("doc_id") == F.col("rated")).select("text", "grade"))

    def extract(batches):
        words = WordFeatures()
        for batch in slices(batches, "text"):
            found = [text_features(t, words) for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), pa.array([b.tobytes() for b, _ in found], pa.binary()),
                 pa.array([v.tobytes() for _, v in found], pa.binary())], names=["grade", "buckets", "values"])

    sample = store(known.mapInArrow(extract, "grade int, buckets binary, values binary"), "quality-sample").toArrow()
    if not sample.num_rows:
        return OrdinalModel(np.zeros(BUCKETS), np.arange(top, dtype=float))
    buckets = [np.frombuffer(x, np.int32) for x in sample.column("buckets").to_pylist()]
    values = np.frombuffer(b"".join(sample.column("values").to_pylist()), np.float32)
    rows = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    return OrdinalModel.fit(rows, np.concatenate(buckets), values, sample.column("grade").to_numpy(), top)


def grade_documents(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``reach``, the chances of reaching grade 1, 2 and so on.

    Texts are read whole; a null or empty text is judged by its length alone. Columns of the
    same names are replaced, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c not in ("expected_grade", "reach")]

    def grade(batches):
        words, known = WordFeatures(), shared.value
        for batch in slices(batches, text):
            found = (text_features(t, words) for t in text_bytes(batch.column(text)))
            reach = known.reach(np.array([known.weights[b] @ v for b, v in found]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(reach.sum(1)),
                                              pa.array(reach.tolist(), pa.list_(pa.float64()))],
                                             names=[*rest, "expected_grade", "reach"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*rest).mapInArrow(grade, f"{kinds}, expected_grade double, reach array<double>")


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade of every document: 0 poor, 1 sound but toxic, 2 sound and clean. A document is kept
    if it is more likely sound than poor."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    ratings = read_table(spark, sf_dir, "labels").filter(in_training()).select("doc_id", grade.alias("grade"))
    return grade_documents(docs, fit_quality(docs, ratings, top=2)).select(
        "doc_id", F.coalesce(~in_training(), F.lit(False)).alias("held_out"), "expected_grade",
        F.get("reach", F.lit(0)).alias("p_sound"), F.get("reach", F.lit(1)).alias("p_best"),
        (F.get("reach", F.lit(0)) >= 0.5).alias("kept"))
