"""Exact search for the largest inner products, over buckets of vectors of similar length.

A bucket's longest vector tells which cosine a query needs there to beat what it has found
among the longest vectors. Needed cosines above one skip the bucket; high ones let a query's
largest coordinate rule candidates out, low ones only their length. The rest is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.llm.common import store
from shiprisk.llm.near_vectors import usable
from shiprisk.sources.tables import read_table

BUCKET = 4096
QUERIES = 256
COORDINATE_FROM = 0.6  # needed cosine from which the coordinate bound prunes more than length


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors in blocks of falling length: ids and values as arrays, and the largest length."""
    def pack(batches):
        for b in batches:
            for at in range(0, b.num_rows, rows):
                part = b.slice(at, rows)
                sizes = part.column("width").to_numpy()
                for width in np.unique(sizes).tolist():
                    own = part.filter(pa.array(sizes == width))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([width], pa.int32()), pa.array([own.column("norm")[0].as_py()], pa.float64()),
                         pa.array([own.column("vec_id").to_numpy().tobytes()], pa.binary()),
                         pa.array([np.array(own.column("vector").to_pylist(), dtype=np.float64).tobytes()], pa.binary())],
                        names=["width", "longest", "ids", "values"])

    ordered = vectors.repartitionByRange(F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id")
    return store(ordered.mapInArrow(pack, "width int, longest double, ids binary, values binary"), name)


def _unpack(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, np.int64)
    return own, np.frombuffer(values).reshape(len(own), -1)


def best_in_bucket(query: np.ndarray, query_id: int, floor: float, ids: np.ndarray, vectors: np.ndarray,
                   lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket's ``k`` best ids and scores for a query, of those scoring ``floor`` or more."""
    own = float(np.sqrt(query @ query))
    cosine = floor / (own * lengths[0]) if own and lengths[0] else (-1.0 if floor <= 0 else np.inf)
    if cosine > 1 + 1e-9:
        return ids[:0], lengths[:0]
    keep = slice(None)
    if cosine >= COORDINATE_FROM:
        focus = int(np.abs(query).argmax())
        q, x = query[focus] / own, np.clip(vectors[:, focus] / np.maximum(lengths, 1e-300), -1, 1)
        bound = q * x + np.sqrt(max(1 - q * q, 0)) * np.sqrt(1 - x * x)
        keep = np.flatnonzero(bound * own * lengths >= floor - 1e-6 * abs(floor) - 1e-6)
    elif floor > 0:
        keep = slice(0, int(np.searchsorted(-lengths, -(floor / own) * (1 - 1e-9), side="right")))
    found, scores = ids[keep], vectors[keep] @ query
    fit = (scores >= floor) & (found != query_id)
    found, scores = found[fit], scores[fit]
    order = np.lexsort((found, -scores))[:k]
    return found[order], scores[order]


def top_products(vectors: DataFrame, every: int, k: int = 5, scale: float = 256, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the largest
    inner product, after components become floor(``scale`` * component).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id,
    and fewer others give fewer rows. Vectors that are null or hold null or non-finite components
    take no part, nor do rows without an id; of rows that repeat an id the smallest vector counts.
    Only vectors of equal length are compared. An empty table gives no rows.
    """
    doubles = F.col(vector).cast("array<double>")
    whole = (vectors.filter(usable(F.col(vector)) & F.col(key).isNotNull())
             .groupBy(F.col(key).cast("long").alias("vec_id"))
             .agg(F.min(F.transform(doubles, lambda x: F.floor(x * scale).cast("double"))).alias("vector"))
             .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
             .withColumn("width", F.size("vector")))
    whole = store(whole, "scaled-vectors")
    buckets = _blocks(whole, BUCKET, "length-buckets").withColumn("lane", F.abs(F.xxhash64("ids")) % 64)
    queries = _blocks(whole.filter(F.col("vec_id") % every == 0), QUERIES, "query-blocks")

    # The longest vectors of each width give every query a first bound on its k-th best score.
    longest = {}
    for r in buckets.groupBy("width").agg(F.max_by(F.struct("ids", "values"), "longest").alias("b")).limit(64).collect():
        longest[r["width"]] = (bytes(r["b"]["ids"]), bytes(r["b"]["values"]))
    shared = vectors.sparkSession.sparkContext.broadcast(longest)

    def bound(batches):
        for batch in batches:
            floors, need = [], []
            for row in batch.to_pylist():
                q_ids, q = _unpack(row["ids"], row["values"])
                floor = np.full(len(q_ids), -np.inf)
                if row["width"] in shared.value:
                    ids, x = _unpack(*shared.value[row["width"]])
                    scores = np.where(q_ids[:, None] == ids[None], -np.inf, q @ x.T)
                    if len(ids) >= k:
                        floor = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                lengths = np.sqrt((q * q).sum(1))
                floors.append(floor.tobytes())
                need.append(float(np.min(np.where(floor > 0, floor / np.maximum(lengths, 1e-300), -np.inf))))
            yield (batch.append_column("floors", pa.array(floors, pa.binary()))
                   .append_column("need", pa.array(need, pa.float64())))

    bounded = (queries.mapInArrow(bound, "width int, longest double, ids binary, values binary, floors binary, need double")
               .select("width", "need", "floors", F.col("ids").alias("q_ids"), F.col("values").alias("q_values"),
                       F.explode(F.sequence(F.lit(0), F.lit(63))).alias("lane")))

    def search(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                q_ids, q = _unpack(row["q_ids"], row["q_values"])
                ids, x = _unpack(row["ids"], row["values"])
                lengths = np.sqrt((x * x).sum(1))
                for i, floor in enumerate(np.frombuffer(row["floors"]).tolist()):
                    found, scores = best_in_bucket(q[i], int(q_ids[i]), floor, ids, x, lengths, k)
                    out += zip([int(q_ids[i])] * len(found), found.tolist(), scores.astype(np.int64).tolist(), strict=True)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                                 names=["query_id", "vec_id", "score"])

    best = (bounded.join(buckets, ["width", "lane"]).filter(F.col("longest") >= F.col("need") * (1 - 1e-9))
            .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return top_products(read_table(spark, sf_dir, "embeddings"), every=50)
