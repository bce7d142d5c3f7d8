"""Monitoring views read by the dashboard and the health check, over the
prediction log and the per-batch statistics store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.operators import monitor
from shiprisk.sources.tables import read_table


def _stats(spark, base):
    return read_table(spark, base, "batch_stats")


def _log(spark, base):
    return read_table(spark, base, "prediction_log")


# The dashboard window: 100 newest rows under a total order.
DASHBOARD_WINDOW_SQL = """
SELECT * FROM batch_stats ORDER BY batch_time DESC, shipping_mode ASC NULLS LAST, doc_id ASC LIMIT 100
"""

RECENT_STATS_SQL = """
SELECT *, row_number() OVER (ORDER BY batch_time DESC, shipping_mode ASC NULLS LAST, doc_id ASC)::INTEGER AS rank
FROM batch_stats ORDER BY batch_time DESC, shipping_mode ASC NULLS LAST, doc_id ASC LIMIT 100
"""


def recent_stats(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The ``n`` newest statistics documents with their rank, as the dashboard
    reads them."""
    return monitor.recent_stats(_stats(spark, base), n)


LATEST_STATS_RECORD_SQL = """
SELECT * FROM batch_stats ORDER BY batch_time DESC, shipping_mode ASC NULLS LAST, doc_id ASC LIMIT 1
"""


def latest_stats_record(spark: SparkSession, base: str) -> DataFrame:
    """The single newest statistics document, for the health check."""
    return monitor.latest_record(_stats(spark, base))


def dashboard_window(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The dashboard window: the ``n`` newest statistics rows under a total order."""
    return _stats(spark, base).orderBy(*monitor.newest_first()).limit(n)


RISK_BY_MODE_SQL = f"""
SELECT shipping_mode, sum(avg_risk) AS stacked_risk, avg(avg_risk) AS mean_risk,
  sum(avg_risk * order_count) / sum(order_count) AS weighted_risk, sum(order_count)::BIGINT AS orders,
  count(*) AS documents
FROM ({DASHBOARD_WINDOW_SQL}) w GROUP BY shipping_mode
"""


def risk_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Per mode over the dashboard window: the stacked bar height the chart shows,
    the plain and the order-weighted mean risk."""
    return monitor.risk_by_mode(dashboard_window(spark, base))


VOLUME_VS_DISTANCE_SQL = f"SELECT doc_id, shipping_mode, avg_distance, order_count FROM ({DASHBOARD_WINDOW_SQL}) w"


def volume_vs_distance(spark: SparkSession, base: str) -> DataFrame:
    """Order volume against mean distance for each document of the dashboard window."""
    return monitor.volume_vs_distance(dashboard_window(spark, base))


MONITOR_DASHBOARD_SNAPSHOT_SQL = f"""
SELECT sum(order_count)::BIGINT AS total_orders, avg(avg_risk) AS avg_risk_unweighted,
  sum(avg_risk * order_count) / sum(order_count) AS avg_risk_weighted, max(batch_time) AS last_update,
  printf('%.2f%%', avg(avg_risk) * 100) AS risk_text, strftime(max(batch_time) AT TIME ZONE 'UTC', '%H:%M:%S') AS time_text
FROM ({DASHBOARD_WINDOW_SQL}) w
"""


def monitor_dashboard_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard headline figures over the window: orders, plain and weighted risk,
    last update and their display texts."""
    return monitor.dashboard_kpis(dashboard_window(spark, base))


SINK_STATUS_SQL = """
SELECT 'predictions' AS sink, count(*) AS n_rows, max(event_time) AS latest, count(*) > 0 AS ok FROM prediction_log
UNION ALL
SELECT 'statistics', count(*), max(batch_time), count(*) > 0 FROM batch_stats
"""


def sink_status(spark: SparkSession, base: str) -> DataFrame:
    """Rows, newest time and health of the prediction and statistics sinks."""
    return monitor.sink_status(_log(spark, base), _stats(spark, base))


MODE_STATS_PREDICTIONS_SQL = """
SELECT shipping_mode, avg(late_risk_prediction) AS avg_risk, avg(distance) AS avg_distance, count(*) AS order_count
FROM prediction_log GROUP BY shipping_mode
"""


def mode_stats_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Share predicted late, mean distance and orders per mode over the whole
    prediction log."""
    return monitor.mode_stats(_log(spark, base))


DAILY_PREDICTION_SUMMARY_SQL = """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, shipping_mode, count(*) AS orders,
  sum(late_risk_prediction)::BIGINT AS predicted_late, sum(late_risk_prediction) / count(*) AS late_share,
  coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM prediction_log WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def daily_prediction_summary(spark: SparkSession, base: str) -> DataFrame:
    """Predicted-late counts and share per UTC day and mode, for trend monitoring."""
    g = _log(spark, base).where(F.col("event_time").isNotNull()).groupBy(
        F.to_date("event_time").alias("day"), "shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("late_risk_prediction").cast("long").alias("predicted_late"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"))
    return g.select("day", "shipping_mode", "orders", "predicted_late",
                    (F.col("predicted_late") / F.col("orders")).alias("late_share"), "total_quantity")


DUPLICATE_STAT_WRITES_SQL = """
SELECT shipping_mode, avg_risk, avg_distance, order_count, batch_time, count(*) AS copies, min(doc_id) AS first_doc_id
FROM batch_stats GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_stat_writes(spark: SparkSession, base: str) -> DataFrame:
    """Statistics documents stored more than once by retried writes."""
    return monitor.duplicate_writes(_stats(spark, base))


HOURLY_STATS_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT shipping_mode, avg_risk, avg_distance, order_count, batch_time FROM batch_stats)
SELECT date_trunc('hour', batch_time) AS hour, shipping_mode, count(*) AS batches, sum(order_count)::BIGINT AS orders,
  sum(avg_risk * order_count) / sum(order_count) AS weighted_risk,
  sum(avg_distance * order_count) / sum(order_count) AS weighted_distance
FROM d GROUP BY 1, 2
"""


def hourly_stats_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Orders and order-weighted risk and distance per UTC hour and mode, retried
    writes removed."""
    return monitor.hourly_rollup(_stats(spark, base))


PREDICTION_LOG_REPLAYS_SQL = """
SELECT event_time, quantity, distance, shipping_mode, late_risk_prediction, count(*) AS copies
FROM prediction_log GROUP BY ALL HAVING count(*) >= 2
"""


def prediction_log_replays(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the prediction log stored more than once by at-least-once
    appends (equal in every column, NULL equal to NULL), with their copies."""
    cols = ["event_time", "quantity", "distance", "shipping_mode", "late_risk_prediction"]
    g = _log(spark, base).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)
