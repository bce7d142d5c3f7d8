"""Connected components of links between rows, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import by_shuffle, store


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each vertex's neighbours (its larger ones, or its smaller ones and itself) to the
    smallest vertex around it. The minimum is an aggregate, so a vertex with very many
    neighbours is combined before the shuffle and split in the join."""
    if larger_only:
        near = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = near.join(by_shuffle(lowest), "a")
    if larger_only:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select("b", "low").unionAll(lowest.select("a", "low")).toDF("a", "b")
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Vertex and smallest reachable vertex, for every vertex with a link.

    ``links`` holds pairs (a, b) of 64-bit ids, in any order and number. Rounds alternate
    between larger and smaller neighbours until every vertex points to its component's
    smallest one; the rounds grow with the logarithm of the longest chain. Pairs of a vertex
    with itself or with null are ignored.
    """
    links = store(links.filter("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        totals = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(totals) == state:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("vertex"), F.col("b").alias("root"))).distinct()
        state = tuple(totals)
        links = store(_to_smallest(_to_smallest(links, True), False), "links")
