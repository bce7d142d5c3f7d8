"""Running totals per key, for keys of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.session import shared_root


def sums_before(rows: DataFrame, keys: list[str], order: list[str], values: dict[str, str]) -> DataFrame:
    """Add columns with the totals of others over all earlier rows of the same key.

    ``values`` maps each column to sum to the name of its total. NULL keys form a key of their
    own. Rows are cut into pieces by key and ``order``, so a key that holds most of the rows is
    spread over many tasks; a piece then starts from the totals of the pieces before it. Rows
    equal in ``order`` come in any order.
    """
    shared_root(rows.sparkSession)
    # The pieces are stored, so that every later use sees the same ones.
    pieces = rows.repartitionByRange(*keys, *order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_piece", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = pieces.groupBy("_piece", *keys).agg(*[F.sum(v).alias(v) for v in values])
    # Only a key that continues from the piece before has earlier totals: at most one per piece.
    earlier = totals.select(F.col("_piece").alias("_at"), *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
                            *[F.sum(v).over(across).alias(f"_earlier_{v}") for v in values],
                            F.lag("_piece").over(Window.partitionBy(*keys).orderBy("_piece")).alias("_previous")) \
        .where(F.col("_previous").isNotNull()).drop("_previous")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)],
                  F.col("_piece") == F.col("_at"))
    local = pieces.withColumns({name: F.coalesce(F.sum(v).over(within), F.lit(0)) for v, name in values.items()})
    return local.join(F.broadcast(earlier), same, "left").select(
        *rows.columns, *[(F.col(name) + F.coalesce(f"_earlier_{v}", F.lit(0))).alias(name) for v, name in values.items()])
