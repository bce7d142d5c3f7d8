"""Running aggregates of the order feed kept in checkpointed streaming state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.sources import files
from shiprisk.streaming.feed import distinct_positions, parse_feed, run_to_end


MODE_TOTALS_SCHEMA = ("shipping_mode string, orders bigint, orders_with_distance bigint, avg_distance double, "
                      "total_sales double, first_order_ts timestamp, last_order_ts timestamp")
HOURLY_LOG_SCHEMA = ("window_start timestamp, shipping_mode string, orders bigint, avg_distance double, "
                     "batch_id bigint")
HOURLY_COLUMNS = ["window_start", "shipping_mode", "orders", "avg_distance"]


def mode_totals(parsed: DataFrame) -> DataFrame:
    """Per-mode running totals of parsed JSON orders."""
    return parsed.where("is_json").groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("distance").alias("orders_with_distance"),
        F.avg("distance").alias("avg_distance"),
        F.sum("sales").alias("total_sales"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"))


def hourly_stats(parsed: DataFrame) -> DataFrame:
    """Orders and mean distance per event-time hour and mode. No lateness
    bound applies: a line counts in its event hour however late it arrives."""
    rows = parsed.where(F.col("is_json") & F.col("order_ts").isNotNull())
    g = rows.groupBy(F.window("order_ts", "1 hour").alias("w"), "shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("distance").alias("avg_distance"))
    return g.select(F.col("w.start").alias("window_start"), "shipping_mode", "orders", "avg_distance")


def run_mode_totals(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep the totals table current: each trigger rewrites the (one row per
    mode) result from the state store."""
    totals = mode_totals(parse_feed(distinct_positions(lines)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write)
    return run_to_end(writer, checkpoint, trigger)


def run_hourly_stats(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                     compact_every: int = 100):
    """Keep the (hour, mode) table under ``out_dir`` current from each trigger's changed rows.

    Changes go into a ring of ``2 * compact_every`` slots, and every ``compact_every`` batches
    the whole table into one of two places in turn. What a slot or place held before is covered
    by then, so the folder stays near the table's size. A batch that is run again after a
    crash overwrites the same slot and place. Until it has, the other place and the ring still
    hold every row.
    """
    stats = hourly_stats(parse_feed(distinct_positions(lines)))

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = files.with_batch_id(batch, batch_id).withColumn("slot", F.lit(batch_id % (2 * compact_every)))
        files.append_documents(changes, f"{out_dir}/changes", "slot", fmt="parquet")
        turn, rest = divmod(batch_id + 1, compact_every)
        if rest == 0:
            table = _newest_rows(batch.sparkSession, out_dir, [f"table_{1 - turn % 2}"])
            table.write.mode("overwrite").parquet(f"{out_dir}/table_{turn % 2}")

    writer = stats.writeStream.outputMode("update").foreachBatch(write)
    return run_to_end(writer, checkpoint, trigger)


def _newest_rows(spark: SparkSession, out_dir: str, tables: list[str]) -> DataFrame:
    """Newest version of each (hour, mode) row among the changes and the given tables."""
    stored = [files.read_sink(spark, f"{out_dir}/{name}", HOURLY_LOG_SCHEMA, "parquet").select(*HOURLY_COLUMNS, "batch_id")
              for name in ["changes", *tables]]
    newest = F.max_by(F.struct("orders", "avg_distance", "batch_id"), "batch_id")
    g = reduce(DataFrame.unionByName, stored).groupBy("window_start", "shipping_mode").agg(newest.alias("_v"))
    return g.select("window_start", "shipping_mode", "_v.*")


def current_hourly_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The (hour, mode) table that the stream keeps under ``out_dir``."""
    return _newest_rows(spark, out_dir, ["table_0", "table_1"]).select(*HOURLY_COLUMNS)
