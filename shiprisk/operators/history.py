"""A history table that shows every item as it stood on any day, fed by full or partial exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.session import path_exists


def merge_exports(exports: DataFrame, path: str, key: str = "order_item_id", day: str = "export_day") -> None:
    """Add to the history under ``path`` what the exports of one or more days changed.

    A row becomes a new version of its item if any column differs from the item's state before
    that day (NULL equals NULL, NaN equals NaN). Items missing from an export stay as they are.
    The table only grows: versions are never rewritten, and each ends where the next begins. So
    a merge that is repeated, or that stopped halfway, adds just what is not there yet. Exports
    come in the order of their days. Where a day shows an item twice, the state that the
    history holds already counts, then the smallest.
    """
    columns = [c for c in exports.columns if c != day]
    values = [c for c in columns if c != key]
    # Stored states are only compared, so a 128-bit digest stands for them. Hashes pass over NULL: it is told apart by flags.
    digest = F.struct(*[F.xxhash64(F.lit(seed), *values, *[F.isnull(c) for c in values]) for seed in (1, 2)]).alias("digest")
    found = exports.select(key, F.col(day).alias("valid_from"), F.lit(1).alias("is_new"), digest, F.struct(*values).alias("state"))
    if path_exists(exports.sparkSession, path):
        stored = exports.sparkSession.read.parquet(path).select(key, "valid_from", F.lit(0).alias("is_new"), digest)
        found = found.unionByName(stored, allowMissingColumns=True)
    # Both steps look at an item's rows in the same order, so they share one shuffle and one sort.
    in_time = Window.partitionBy(key).orderBy("valid_from", "is_new", "state")
    once_a_day = found.withColumn("repeats", F.lag("valid_from").over(in_time).eqNullSafe(F.col("valid_from"))).where("NOT repeats")
    changed = once_a_day.withColumn("same", F.lag("digest").over(in_time).eqNullSafe(F.col("digest"))).where("is_new = 1 AND NOT same")
    changed.select(key, "state.*", "valid_from").select(*columns, "valid_from").write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str, key: str = "order_item_id") -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``, the day of the next version or NULL."""
    following = Window.partitionBy(key).orderBy("valid_from")
    return spark.read.parquet(path).withColumn("valid_to", F.lead("valid_from").over(following))
