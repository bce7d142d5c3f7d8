"""Monitoring views over the two sinks of the scoring stream: the prediction
log and the per-batch statistics documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.verdict import clock_text, percent_text

STATS_COLUMNS = ["doc_id", "shipping_mode", "avg_risk", "avg_distance", "order_count", "batch_time"]


def newest_first(time_col: str = "batch_time", mode_col: str = "shipping_mode",
                 id_col: str = "doc_id") -> list:
    """The dashboard's total order: newest first, then mode (NULL last), then id."""
    return [F.col(time_col).desc(), F.col(mode_col).asc_nulls_last(), F.col(id_col).asc()]


def recent_stats(stats: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest statistics rows with their rank (1 = newest).

    ``orderBy`` next to ``limit`` plans as a top-k: every partition keeps its
    own ``n`` best rows and only those are merged.
    """
    top = stats.orderBy(*newest_first()).limit(n)
    # The window runs over at most n rows.
    return top.select(*STATS_COLUMNS, F.row_number().over(Window.orderBy(*newest_first()))
                      .cast("int").alias("rank"))


def latest_record(stats: DataFrame) -> DataFrame:
    return stats.orderBy(*newest_first()).limit(1).select(*STATS_COLUMNS)


def dashboard_kpis(window: DataFrame) -> DataFrame:
    """Headline figures over the dashboard window: total orders, plain and
    order-weighted mean risk, last update and their display texts."""
    agg = window.agg(
        F.sum("order_count").cast("long").alias("total_orders"),
        F.avg("avg_risk").alias("avg_risk_unweighted"),
        F.try_divide(F.sum(F.col("avg_risk") * F.col("order_count")),
                     F.sum("order_count")).alias("avg_risk_weighted"),
        F.max("batch_time").alias("last_update"))
    return agg.select("*", percent_text("avg_risk_unweighted").alias("risk_text"),
                      clock_text("last_update").alias("time_text"))


def risk_by_mode(window: DataFrame) -> DataFrame:
    """Per mode: stacked bar height (sum of avg_risk), plain and weighted mean."""
    return window.groupBy("shipping_mode").agg(
        F.sum("avg_risk").alias("stacked_risk"),
        F.avg("avg_risk").alias("mean_risk"),
        F.try_divide(F.sum(F.col("avg_risk") * F.col("order_count")),
                     F.sum("order_count")).alias("weighted_risk"),
        F.sum("order_count").cast("long").alias("orders"),
        F.count(F.lit(1)).alias("documents"))


def volume_vs_distance(window: DataFrame) -> DataFrame:
    return window.select("doc_id", "shipping_mode", "avg_distance", "order_count")


def sink_status(predictions: DataFrame, stats: DataFrame) -> DataFrame:
    """Row count, newest time and health of each sink (healthy when not empty)."""
    p = predictions.agg(F.lit("predictions").alias("sink"), F.count(F.lit(1)).alias("n_rows"),
                        F.max("event_time").alias("latest"))
    s = stats.agg(F.lit("statistics").alias("sink"), F.count(F.lit(1)).alias("n_rows"),
                  F.max("batch_time").alias("latest"))
    return p.unionByName(s).withColumn("ok", F.col("n_rows") > 0)


def mode_stats(scored: DataFrame, mode_col: str = "shipping_mode",
               prediction_col: str = "late_risk_prediction", distance_col: str = "distance") -> DataFrame:
    """Per mode: share predicted late, mean distance and order count."""
    return scored.groupBy(mode_col).agg(
        F.avg(prediction_col).alias("avg_risk"),
        F.avg(distance_col).alias("avg_distance"),
        F.count(F.lit(1)).alias("order_count"))


def duplicate_writes(stats: DataFrame) -> DataFrame:
    """Groups of statistics rows equal in everything but doc_id (NULL equal to
    NULL), two or more per group."""
    keys = [c for c in STATS_COLUMNS if c != "doc_id"]
    g = stats.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc_id"))
    return g.where(F.col("copies") >= 2)


def drop_retried_writes(stats: DataFrame) -> DataFrame:
    """Keep one row of each group equal in all columns but doc_id."""
    keys = [c for c in STATS_COLUMNS if c != "doc_id"]
    return stats.groupBy(*keys).agg(F.min("doc_id").alias("doc_id"))


def hourly_rollup(stats: DataFrame) -> DataFrame:
    """Per UTC hour and mode: batches, orders and order-weighted risk and distance."""
    dedup = drop_retried_writes(stats)
    g = dedup.groupBy(F.date_trunc("hour", "batch_time").alias("hour"), "shipping_mode").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("order_count").cast("long").alias("orders"),
        F.sum(F.col("avg_risk") * F.col("order_count")).alias("_r"),
        F.sum(F.col("avg_distance") * F.col("order_count")).alias("_d"))
    return g.select("hour", "shipping_mode", "batches", "orders",
                    F.try_divide("_r", "orders").alias("weighted_risk"),
                    F.try_divide("_d", "orders").alias("weighted_distance"))
