"""Toxic passages by maximum-scoring segments of word log-odds.

Words (and word beginnings, for inflected and compound forms) get log-odds of toxic against
clean documents under a Dirichlet prior. A scan over a text finds every segment whose sum
stands out, extreme-value statistics say how surprising such sums are in a clean text of that
length, and a logistic curve turns the surprise into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import MAX_CACHED_WORDS, slices, store, text_bytes
from shiprisk.sources.tables import read_table

STEMS = (9, 8, 7, 6, 5, 4)  # bytes of a word's beginning that count as features of their own
PRIOR = 1.0        # weight of each feature in the Dirichlet prior, in documents
LEAST_Z = 3.0      # standard errors by which log-odds must differ from zero to count
DRIFT = 0.25       # taken off every word, so that only dense evidence adds up
TRAINING_ROWS = 20_000


class WordScores(dict):
    """Score of each word: its own log-odds or those of its longest known beginning."""

    def __init__(self, odds: dict[bytes, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: bytes) -> float:
        value = self.odds.get(word)
        for n in STEMS:
            if value is None and len(word) >= n:
                value = self.odds.get(b"^" + word[:n])
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = value = (value or 0.0) - DRIFT
        return value


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, sum), found in linear time: a segment takes
    in its left neighbours whenever that raises its sum. Only positive words open a segment."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Start, end, running sum before the start and at the end, and the nearest earlier segment
    # that starts from a lower sum: whatever lies between need not be looked at again.
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = at, at + 1, float(sums[at]), float(sums[at + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            start, _, low, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((start, end, low, high, lower))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Word log-odds, the extreme-value scale of segment sums in clean text, and the curve."""
    odds: dict[bytes, float]
    scale: float = 1.0
    slope: float = 1.0
    base: float = 0.0

    def evidence(self, words: list[bytes], scores: WordScores) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed surprise of the segments that clean text of this length would hardly hold.
        A segment with sum S is expected about n * exp(-scale * S) times among n words."""
        n = len(words)
        values = np.fromiter(map(scores.__getitem__, words), dtype=np.float64, count=n)
        spent = {}
        for at in np.flatnonzero(values > 0).tolist():
            # A repeated word is evidence once, until the drift has used up what it gave: up to
            # there the first occurrence still adds to a segment that goes on here.
            if at < spent.get(words[at], 0):
                values[at] = -DRIFT
            else:
                spent[words[at]] = at + 1 + values[at] / DRIFT
        expected = math.log(max(n, 1))
        kept = [s for s in maximal_segments(values) if self.scale * s[2] > expected] if n and values.max() > 0 else []
        return sum(self.scale * s[2] - expected for s in kept), kept

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.base + self.slope * math.log1p(evidence)))))


def _word_counts(batches):
    """Documents per feature in each class, summed per task and shuffled once."""
    counts = (Counter(), Counter())

    def flush():
        for toxic, c in enumerate(counts):
            if c:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), pa.binary()), pa.array([toxic] * len(c), pa.int32()),
                     pa.array(list(c.values()), pa.int64())], names=["feature", "toxic", "n"])
                c.clear()

    for batch in slices(batches, "text"):
        for text, toxic in zip(text_bytes(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
            words = set(text.lower().split())
            counts[toxic].update(words.union(b"^" + w[:n] for w in words for n in STEMS if len(w) >= n))
        if len(counts[0]) + len(counts[1]) > 500_000:
            yield from flush()
    yield from flush()


def _fit_odds(docs: DataFrame, max_features: int) -> dict[bytes, float]:
    """The most significant features' log-odds under a prior that expects the pooled shares."""
    counts = docs.mapInArrow(_word_counts, "feature binary, toxic int, n long").groupBy("feature").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("t"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("c"))
    counts = store(counts.filter("t + c >= 3"), "word-counts")
    all_t, all_c = counts.agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("c"), F.lit(0))).first()
    if not all_t or not all_c:
        return {}
    t = F.col("t") + PRIOR * all_t / (all_t + all_c)
    c = F.col("c") + PRIOR * all_c / (all_t + all_c)
    odds = F.log(t / all_t) - F.log(c / all_c)
    strongest = (counts.select("feature", odds.alias("odds"), (odds / F.sqrt(1 / t + 1 / c)).alias("z"))
                 .filter(F.abs("z") >= LEAST_Z).orderBy(F.abs("z").desc(), "feature").limit(max_features))
    return {bytes(r["feature"]): r["odds"] for r in strongest.collect()}


def _clean_scale(histogram: dict[float, int]) -> float:
    """The positive root x of mean(exp(x * score)) = 1 over the words of clean text, which is
    the rate at which the chance of a segment sum falls off."""
    values = np.array(list(histogram), dtype=np.float64)
    weights = np.array(list(histogram.values()), dtype=np.float64)
    if not len(values) or values.max() <= 0:
        return 1.0
    low, high = 0.0, 20.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if (weights * np.exp(np.minimum(x * values, 700))).sum() < weights.sum() else (low, x)
    return min(max(low, 0.05), 5.0)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value, by Newton steps with a small ridge."""
    x = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * w)
        w += np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, max_features: int = 50_000,
                 key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from at most ``training_rows`` labelled documents, drawn by a hash of their id. Of
    the words and word beginnings that tell the classes apart, the model holds the
    ``max_features`` most significant ones.

    Two thirds teach the word log-odds; on the others the curve is fitted, so that it sees the
    odds' errors. Labels that are null are ignored, and an id labelled twice counts as toxic if
    one label says so. Without toxic and clean examples every text scores 0.5 or less.
    """
    drawn = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("labelled"))
             .agg((F.max(F.col(label).cast("int")) > 0).cast("int").alias("toxic"))
             .withColumn("draw", F.xxhash64(F.lit("toxicity"), "labelled"))
             .orderBy("draw", "labelled").limit(training_rows))
    known = store(docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
                  .join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled"))
                  .select("text", "toxic", "draw"), "toxicity-sample")
    model = ToxicityModel(_fit_odds(known.filter("pmod(draw, 3) > 0"), max_features))

    def measure(batches):
        scores = WordScores(model.odds)
        for batch in slices(batches, "text"):
            for words, toxic in zip(map(bytes.split, map(bytes.lower, text_bytes(batch.column("text")))),
                                    batch.column("toxic").to_pylist(), strict=True):
                histogram = Counter(map(scores.__getitem__, words)) if not toxic else {}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(histogram), pa.float64()), pa.array(list(histogram.values()), pa.int64())],
                    names=["score", "n"])

    held = known.filter("pmod(draw, 3) = 0")
    model.scale = _clean_scale({r["score"]: r["n"] for r in held.mapInArrow(measure, "score double, n long")
                                .groupBy("score").agg(F.sum("n").alias("n")).collect()})
    rows = find_toxic_passages(held.select("text", "toxic"), model).select("toxic_evidence", "toxic").collect()
    if rows and model.odds:
        model.base, model.slope = _fit_curve(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float))
    return model


def find_toxic_passages(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add to every document ``toxicity`` (0 to 1), ``toxic_evidence`` and ``toxic_passages``:
    first word, end word (exclusive) and sum of log-odds of each significant segment.

    Columns of ``docs`` with these names are replaced; texts are read whole, and a null or
    empty text has no evidence. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("toxicity", "toxic_evidence", "toxic_passages")
    rest = [c for c in docs.columns if c not in added]

    def scan(batches):
        known = shared.value
        scores = WordScores(known.odds)
        for batch in slices(batches, text):
            found = [known.evidence(t.lower().split(), scores) for t in text_bytes(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest),
                 pa.array([known.probability(e) for e, _ in found], pa.float64()),
                 pa.array([e for e, _ in found], pa.float64()),
                 pa.array([[{"start": a, "end": b, "sum": s} for a, b, s in p] for _, p in found],
                          pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("sum", pa.float64())])))],
                names=[*rest, *added])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*rest).mapInArrow(scan, f"{kinds}, toxicity double, toxic_evidence double, "
                                               "toxic_passages array<struct<start: int, end: int, sum: double>>")


def in_training(key: str = "doc_id"):
    """Two thirds of the ids, by checksum; the others are kept for measuring the model."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 != 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ids that are not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(in_training()))
    return find_toxic_passages(docs, model).select(
        "doc_id", F.coalesce(~in_training(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
