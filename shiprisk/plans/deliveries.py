"""What open and late deliveries mean for the business: orders at risk, and customers who return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.models import features, forest
from shiprisk.plans.geocoding import enriched_orders
from shiprisk.plans.training import ensure_delay_model
from shiprisk.sources.tables import read_table

REORDERS_AFTER_DELAY_SQL = """
WITH orders AS (
  SELECT customer_id, order_id, min(order_date) AS placed, max(shipping_date) AS shipped,
    greatest(max(days_for_shipping_real - days_for_shipment_scheduled), 0) AS days_late
  FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines) WHERE delivery_status <> 'Shipping canceled'
  GROUP BY customer_id, order_id),
judged AS (
  SELECT o.days_late, o.shipped, min(n.placed) AS next
  FROM orders o LEFT JOIN orders n ON n.customer_id = o.customer_id AND n.order_id <> o.order_id
    AND n.placed > o.shipped AND n.placed <= o.shipped + INTERVAL 90 DAY
  WHERE o.shipped + INTERVAL 90 DAY <= (SELECT max(order_date) FROM order_lines)
  GROUP BY o.customer_id, o.order_id, o.days_late, o.shipped)
SELECT days_late, count(*) AS orders, count(next) / count(*) AS reorder_share,
  avg((epoch_us(next) - epoch_us(shipped)) / 86400e6) AS avg_days_to_reorder
FROM judged GROUP BY days_late
"""


def next_order(orders: DataFrame) -> DataFrame:
    """Add to each order ``next``: when its customer first ordered again after it had shipped.

    An order is two events, placed and shipped. The next order is looked for among the events
    of the same customer and day, then in the first orders of the customer's later days, so
    that a customer with very many orders is one row per day and not one long sorted run.
    """
    events = orders.withColumn("e", F.explode(F.array(
        F.struct(F.col("placed").alias("at"), F.lit(False).alias("is_shipment")),
        F.struct(F.col("shipped").alias("at"), F.lit(True).alias("is_shipment"))))) \
        .select("*", "e.*").drop("e").withColumn("day", F.to_date("at"))
    opened = F.when(~F.col("is_shipment"), F.col("at"))
    # At equal times the shipment comes last: an order placed at that moment is not after it.
    later_that_day = Window.partitionBy("customer_id", "day").orderBy("at", "is_shipment").rowsBetween(1, Window.unboundedFollowing)
    later_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = events.groupBy("customer_id", "day").agg(F.min(opened).alias("first")) \
        .select("customer_id", "day", F.min("first").over(later_days).alias("another_day"))
    return events.withColumn("same_day", F.min(opened).over(later_that_day)).where("is_shipment") \
        .join(days, ["customer_id", "day"], "left") \
        .select(*orders.columns, F.coalesce("same_day", "another_day").alias("next"))


def reorders_after_delay(spark: SparkSession, base: str, within_days: int = 90) -> DataFrame:
    """Share of orders followed by another one of the same customer within ``within_days`` of
    shipping, and how soon, by days of delay. Orders shipped too recently to tell are left out."""
    lines = read_table(spark, base, "order_lines")
    newest = lines.agg(F.max("order_date")).first()[0]
    late = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    orders = lines.select("order_item_id", "order_id", "customer_id", "order_date", "shipping_date", "delivery_status", late.alias("late")) \
        .dropDuplicates(["order_item_id"]).where("delivery_status <> 'Shipping canceled'").groupBy("customer_id", "order_id").agg(
            F.min("order_date").alias("placed"), F.max("shipping_date").alias("shipped"), F.greatest(F.max("late"), F.lit(0)).alias("days_late"))
    horizon = F.col("shipped") + F.make_dt_interval(F.lit(within_days))
    judged = next_order(orders).where(horizon <= F.lit(newest)).withColumn("next", F.when(F.col("next") <= horizon, F.col("next")))
    days = (F.unix_micros("next") - F.unix_micros("shipped")) / 86400e6
    return judged.groupBy("days_late").agg(
        F.count(F.lit(1)).alias("orders"), (F.count("next") / F.count(F.lit(1))).alias("reorder_share"), F.avg(days).alias("avg_days_to_reorder"))


def open_at_midnights(lines: DataFrame) -> DataFrame:
    """Totals per market and day of the lines still open when the day ends.

    ``lines`` hold each order item once with ``order_date``, ``shipping_date``, ``days_scheduled``,
    ``market``, ``sales`` and ``p_late``. A line counts once for every midnight between its order
    and its shipment, a few rows that are summed before they are shuffled.
    """
    first, last = F.to_date("order_date"), F.date_sub(F.to_date("shipping_date"), 1)
    midnight = F.date_add("day", 1).cast("timestamp")
    due = F.col("order_date") + F.make_dt_interval("days_scheduled")
    return lines.where(first <= last).withColumn("day", F.explode(F.sequence(first, last))).groupBy("day", "market").agg(
        F.count(F.lit(1)).alias("open_lines"), F.count_if(due < midnight).alias("overdue_lines"),
        F.sum("sales").alias("open_sales"), F.sum("p_late").alias("expected_late"))


def open_orders_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """Open and overdue order lines for every day and market, and how many the model expects to be late."""
    model = forest.load_model(spark, ensure_delay_model(spark, base))
    lines = features.training_columns(enriched_orders(spark, base), "order_date", "shipping_date", "market", "sales")
    return open_at_midnights(forest.score(model, lines.dropDuplicates(["order_item_id"])))
