"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are sorted by the grid cells of their leading principal dimensions and
cut into intervals of that sequence. Two intervals are compared only if the boxes around them
come close enough, and are halved on the way as long as that lets parts be skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import store
from shiprisk.llm.graph import components
from shiprisk.sources.tables import read_table

GRID_DIMENSIONS = 4
INTERVAL = 1024        # vectors per interval
SMALLEST = 128         # intervals this short are compared without halving
PCA_SAMPLE = 10_000    # vectors that set the directions; any directions give right results


def usable(vector: Column) -> Column:
    """Neither null nor holding null or non-finite components."""
    doubles = vector.cast("array<double>")
    return F.coalesce(F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors as rows, in double precision."""
    x = np.array(column.to_pylist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _directions(classes: DataFrame) -> np.ndarray:
    """Leading principal directions of a bounded sample, drawn by hash."""
    rows = classes.orderBy("vertex").limit(PCA_SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    widths = {len(r) for r in rows}
    if len(rows) < 2 or len(widths) != 1:
        return np.zeros((0, 0))
    x = _matrix(rows)
    return np.linalg.eigh(np.cov(x.T).reshape(x.shape[1], -1))[1][:, ::-1][:, :GRID_DIMENSIONS]


def _intervals(classes: DataFrame, reach: float) -> DataFrame:
    """Intervals of the grid order: their vectors and the box around their grid coordinates."""
    axes = _directions(classes)

    def project(batches):
        for b in batches:
            if b.num_rows:
                x = _matrix(b.column("vector"))
                at = x @ axes if len(axes) == x.shape[1] else np.zeros((len(x), GRID_DIMENSIONS))
                at = np.pad(at, ((0, 0), (0, GRID_DIMENSIONS - at.shape[1])))
                yield pa.RecordBatch.from_arrays(
                    [b.column("label"), b.column("size"), b.column("vertex"), b.column("copies"),
                     pa.array(np.floor(at / reach).astype(int).tolist(), pa.list_(pa.int32())),
                     pa.array([r.tobytes() for r in at], pa.binary()), pa.array([r.tobytes() for r in x], pa.binary())],
                    names=["label", "size", "vertex", "copies", "cell", "at", "unit"])

    order = ["label", "size", "cell", "vertex"]
    placed = (classes.mapInArrow(project, "label string, size int, vertex long, copies long, cell array<int>, at binary, unit binary")
              .repartitionByRange(*order).sortWithinPartitions(*order))

    def cut(batches):
        for b in batches:
            keys = list(zip(b.column("label").to_pylist(), b.column("size").to_pylist(), strict=True))
            start = 0
            for i in range(1, len(keys) + 1):
                if i == len(keys) or keys[i] != keys[start] or i - start == INTERVAL:
                    part = b.slice(start, i - start)
                    at = np.frombuffer(b"".join(part.column("at").to_pylist())).reshape(-1, GRID_DIMENSIONS)
                    yield pa.RecordBatch.from_pylist([{
                        "label": keys[start][0], "size": keys[start][1], "first": part.column("vertex")[0].as_py(),
                        "low": at.min(0).tolist(), "high": at.max(0).tolist(), "at": at.tobytes(),
                        "vertices": part.column("vertex").to_numpy().tobytes(),
                        "copies": part.column("copies").to_numpy().tobytes(),
                        "units": b"".join(part.column("unit").to_pylist())}], schema=schema)
                    start = i

    binary, doubles = pa.binary(), pa.list_(pa.float64())
    schema = pa.schema([("label", pa.string()), ("size", pa.int32()), ("first", pa.int64()), ("low", doubles),
                        ("high", doubles), ("at", binary), ("vertices", binary), ("copies", binary), ("units", binary)])
    return store(placed.mapInArrow(cut, "label string, size int, first long, low array<double>, high array<double>, "
                                        "at binary, vertices binary, copies binary, units binary"), "vector-intervals")


class Interval:
    def __init__(self, row: dict, side: str):
        self.vertices, self.copies = (np.frombuffer(row[side + c], np.int64) for c in ("vertices", "copies"))
        n = len(self.vertices)
        self.at = np.frombuffer(row[side + "at"]).reshape(n, -1)
        self.units = np.frombuffer(row[side + "units"]).reshape(n, -1)


def near_blocks(a: np.ndarray, b: np.ndarray, reach: float, i: int = 0, j: int = 0):
    """Recursive join of two sequences: offsets and sizes of the parts that may hold links."""
    gap = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    if (gap * gap).sum() > reach * reach * (1 + 1e-9):
        return
    if max(len(a), len(b)) <= SMALLEST:
        yield i, len(a), j, len(b)
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from near_blocks(a[:half], b, reach, i, j)
        yield from near_blocks(a[half:], b, reach, i + half, j)
    else:
        half = len(b) // 2
        yield from near_blocks(a, b[:half], reach, i, j)
        yield from near_blocks(a, b[half:], reach, i, j + half)


def spanning_links(near: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Of a matrix of links between rows and columns, those that join something new.
    ``group`` holds the component of each row, then of each column, and is updated."""
    n, links = len(near), []
    for i in np.flatnonzero(near.any(axis=1)).tolist():
        columns = np.flatnonzero(near[i])
        groups, first = np.unique(group[n + columns], return_index=True)
        new = groups != group[i]
        if new.any():
            links += [(i, int(j)) for j in columns[first[new]]]
            group[np.isin(group, groups)] = group[i]
    return links


def _compare(threshold: float, reach: float):
    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                a, b = Interval(row, ""), Interval(row, "o_")
                same = row["first"] == row["o_first"]
                n_a, n_b = np.zeros(len(a.vertices), np.int64), np.zeros(len(b.vertices), np.int64)
                links = []
                for i, n, j, m in near_blocks(a.at, b.at, reach):
                    near = a.units[i:i + n] @ b.units[j:j + m].T >= threshold
                    if same:
                        near &= a.vertices[i:i + n, None] != b.vertices[None, j:j + m]
                    n_a[i:i + n] += near @ b.copies[j:j + m]
                    n_b[j:j + m] += near.T @ a.copies[i:i + n]
                    names = np.concatenate([a.vertices[i:i + n], b.vertices[j:j + m]])
                    group = np.unique(names, return_inverse=True)[1]
                    links += [(a.vertices[i + x], b.vertices[j + y], 0) for x, y in spanning_links(near, group)]
                counts = [(a.vertices, n_a)] if same else [(a.vertices, n_a), (b.vertices, n_b)]
                links += [(v, None, c) for vs, cs in counts for v, c in zip(vs[cs > 0], cs[cs > 0], strict=True)]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)],
                                                     names=["a", "b", "n"])
    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns a row per vector: ``vec_id``, ``n_links`` (others linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (whether that is its own). Equal vectors are compared
    once and counted as often as they occur. Vectors that are null, all zero, or hold null or
    non-finite components, and those with a null label, are linked with nothing, like vectors of
    different lengths. Rows that repeat an id are vectors of their own; an empty table gives no rows.
    """
    reach = float(np.sqrt(max(2 - 2 * threshold, 0)) + 1e-9)
    slim = vectors.select(F.col(key).alias("vec_id"), F.col(label).cast("string").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    fit = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    slim = slim.withColumn("vertex", F.when(fit, F.xxhash64("label", "vector")))
    classes = store(slim.filter("vertex is not null").groupBy("vertex").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
        F.min("vec_id").alias("lowest")).withColumn("size", F.size("vector")), "distinct-vectors")
    parts = _intervals(classes, reach)

    # Boxes that come close share a cell of the first dimension, or lie in neighbouring ones.
    cells = F.sequence(F.floor(F.get("low", F.lit(0)) / reach), F.floor(F.get("high", F.lit(0)) / reach) + 1)
    boxes = parts.select("label", "size", "first", "low", "high", F.explode(cells).alias("cell"))
    other = boxes.select("label", "size", "cell", *(F.col(c).alias("o_" + c) for c in ("first", "low", "high")))
    apart = F.aggregate(F.zip_with(F.zip_with("low", "o_high", lambda x, y: x - y), F.zip_with("o_low", "high", lambda x, y: x - y),
                                   lambda x, y: F.greatest(x, y, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x * x)
    pairs = (boxes.join(other, ["label", "size", "cell"]).filter(F.col("first") <= F.col("o_first"))
             .filter(apart <= reach * reach * (1 + 1e-9)).select("first", "o_first").distinct())
    data = parts.select("first", "at", "vertices", "copies", "units")
    found = store(pairs.join(data, "first").join(data.toDF(*("o_" + c for c in data.columns)), "o_first")
                  .mapInArrow(_compare(threshold, reach), "a long, b long, n long"), "vector-links")

    linked = components(found.filter("b is not null"))
    lowest = linked.join(classes.select("vertex", "lowest"), "vertex").groupBy("root").agg(F.min("lowest").alias("component"))
    counts = found.groupBy(F.col("a").alias("vertex")).agg(F.sum("n").alias("others"))
    per_class = (classes.select("vertex", "copies", "lowest").join(counts, "vertex", "left").join(linked, "vertex", "left")
                 .join(lowest, "root", "left")
                 .select("vertex", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "lowest").alias("component_id")))
    return (slim.select("vec_id", "vertex").join(per_class, "vertex", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links among all embeddings of equal label with a cosine of 0.93 or more."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))
