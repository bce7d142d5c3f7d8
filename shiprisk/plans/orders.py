"""Reports over the order table: late shares, delays, volumes and routes.

All of them are single aggregations (partial aggregation on the map side, so
a destination or mode holding a large share of the rows costs nothing extra);
the ones that need distances run on the enriched orders, whose place lookup
is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.functions.geo import place_key
from shiprisk.models import features
from shiprisk.operators import prepare, profile
from shiprisk.plans.feed import FEED_ORDERS_SQL, feed_orders
from shiprisk.plans.geocoding import ENRICHED_ORDERS_SQL, enriched_orders
from shiprisk.session import run_dir
from shiprisk.sources.tables import ORDER_LINES_SCHEMA, read_table


def _orders(spark, base):
    return read_table(spark, base, "order_lines")


LATE_SHARE_BY_MODE_SQL = f"""
SELECT shipping_mode, count(*) AS rows, count(distance_km) AS rows_with_distance,
  avg(late_delivery_risk) AS late_share, avg(distance_km) AS mean_distance_km
FROM ({ENRICHED_ORDERS_SQL}) e GROUP BY shipping_mode
"""


def late_share_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """What share of order lines is late, and how far they travel, by mode."""
    return enriched_orders(spark, base).groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("distance_km").alias("rows_with_distance"),
        F.avg("late_delivery_risk").alias("late_share"),
        F.avg("distance_km").alias("mean_distance_km"))


LATE_RATE_BY_DISTANCE_BAND_SQL = f"""
SELECT floor(distance_km / 500) * 500 AS band_start, count(*) AS rows,
  avg(late_delivery_risk) AS late_share, avg(distance_km) AS avg_distance_km
FROM ({ENRICHED_ORDERS_SQL}) e GROUP BY 1
"""


def late_rate_by_distance_band(spark: SparkSession, base: str, band_km: float = 500.0) -> DataFrame:
    """Late share per band of distance; rows without a distance form one band."""
    band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("double")
    return enriched_orders(spark, base).groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("late_delivery_risk").alias("late_share"),
        F.avg("distance_km").alias("avg_distance_km"))


def approx_distance_quantiles_by_mode(spark: SparkSession, base: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of distance per mode (rank error at most
    n/accuracy), from mergeable per-partition sketches."""
    e = enriched_orders(spark, base).where(F.col("distance_km").isNotNull())
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], accuracy)
    g = e.groupBy("shipping_mode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("shipping_mode", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_places_by_market(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct places and customers per market (HyperLogLog++,
    relative standard deviation ``rsd``) and the exact row count."""
    o = _orders(spark, base)
    return o.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(place_key("order_city", "order_state", "order_country"), rsd)
         .alias("places"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"))


TOP_LATE_DESTINATIONS_SQL = """
SELECT (row_number() OVER (ORDER BY late_rows DESC, place_key))::INTEGER AS rank, place_key, late_rows, rows, late_share
FROM (SELECT order_city || ', ' || order_state || ', ' || order_country AS place_key,
        sum(late_delivery_risk) AS late_rows, count(*) AS rows, avg(late_delivery_risk) AS late_share
      FROM order_lines GROUP BY 1 HAVING place_key IS NOT NULL) t
ORDER BY late_rows DESC, place_key LIMIT 20
"""


def top_late_destinations(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` places with the most late order lines (ties by key)."""
    o = _orders(spark, base).withColumn("place_key", place_key("order_city", "order_state", "order_country"))
    per = o.where(F.col("place_key").isNotNull()).groupBy("place_key").agg(
        F.sum("late_delivery_risk").cast("long").alias("late_rows"),
        F.count(F.lit(1)).alias("rows"))
    order = [F.col("late_rows").desc(), F.col("place_key").asc()]
    top = per.orderBy(*order).limit(n)
    # The ranking window runs over the n kept rows only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "place_key", "late_rows", "rows",
                      (F.col("late_rows") / F.col("rows")).alias("late_share"))


CATEGORY_LATE_RATES_SQL = """
SELECT category_id, category_name, count(*) AS rows, avg(late_delivery_risk) AS late_share,
  sum(order_item_quantity)::BIGINT AS total_quantity, sum(sales) AS total_sales
FROM order_lines GROUP BY category_id, category_name
"""


def category_late_rates(spark: SparkSession, base: str) -> DataFrame:
    """Late share, order lines, quantity and sales per product category, to see which
    categories run late."""
    return _orders(spark, base).groupBy("category_id", "category_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("late_delivery_risk").alias("late_share"),
        F.sum("order_item_quantity").cast("long").alias("total_quantity"),
        F.sum("sales").alias("total_sales"))


DELAY_DAYS_BY_MODE_STATUS_SQL = """
SELECT shipping_mode, delivery_status, count(*) AS rows, avg(days_for_shipping_real) AS avg_days_real,
  avg(days_for_shipment_scheduled) AS avg_days_scheduled,
  avg(days_for_shipping_real - days_for_shipment_scheduled) AS avg_delay,
  max(days_for_shipping_real - days_for_shipment_scheduled)::INTEGER AS max_delay
FROM order_lines GROUP BY shipping_mode, delivery_status
"""


def delay_days_by_mode_status(spark: SparkSession, base: str) -> DataFrame:
    """Mean real against scheduled shipping days, mean and largest delay per
    (shipping mode, delivery status)."""
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    return _orders(spark, base).groupBy("shipping_mode", "delivery_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("days_for_shipping_real").alias("avg_days_real"),
        F.avg("days_for_shipment_scheduled").alias("avg_days_scheduled"),
        F.avg(delay).alias("avg_delay"),
        F.max(delay).cast("int").alias("max_delay"))


MONTHLY_LATE_TREND_SQL = """
SELECT date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month, market, count(*) AS rows,
  sum(late_delivery_risk)::BIGINT AS late_rows, sum(late_delivery_risk) / count(*) AS late_share
FROM order_lines GROUP BY 1, 2
"""


def monthly_late_trend(spark: SparkSession, base: str) -> DataFrame:
    """Late order lines and late share per UTC calendar month of the order date and
    market."""
    g = _orders(spark, base).groupBy(
        F.trunc(F.to_date("order_date"), "month").alias("month"), "market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("late_delivery_risk").cast("long").alias("late_rows"))
    return g.withColumn("late_share", F.col("late_rows") / F.col("rows"))


LATE_SHARE_BY_MARKET_REGION_SQL = """
SELECT market, order_region, count(*) AS rows, sum(late_delivery_risk)::BIGINT AS late_rows,
  sum(late_delivery_risk) / count(*) AS late_share, avg(days_for_shipping_real) AS avg_days_real,
  avg(days_for_shipment_scheduled) AS avg_days_scheduled
FROM order_lines GROUP BY market, order_region
"""


def late_share_by_market_region(spark: SparkSession, base: str) -> DataFrame:
    """Late share and mean real and scheduled shipping days per destination market
    and region."""
    g = _orders(spark, base).groupBy("market", "order_region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("late_delivery_risk").cast("long").alias("late_rows"),
        F.avg("days_for_shipping_real").alias("avg_days_real"),
        F.avg("days_for_shipment_scheduled").alias("avg_days_scheduled"))
    return g.select("market", "order_region", "rows", "late_rows",
                    (F.col("late_rows") / F.col("rows")).alias("late_share"),
                    "avg_days_real", "avg_days_scheduled")


ROUTE_LATE_RATES_SQL = f"""
SELECT customer_city, customer_state, place_key, count(*) AS rows, avg(late_delivery_risk) AS late_share,
  avg(distance_km) AS avg_distance_km
FROM ({ENRICHED_ORDERS_SQL}) e GROUP BY customer_city, customer_state, place_key
"""


def route_late_rates(spark: SparkSession, base: str) -> DataFrame:
    """Late share and mean distance per (store city, store state, destination)."""
    return enriched_orders(spark, base).groupBy("customer_city", "customer_state", "place_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("late_delivery_risk").alias("late_share"),
        F.avg("distance_km").alias("avg_distance_km"))


PREVIEW_ORDER_LINES_SQL = """
SELECT order_item_id, order_id, order_date, shipping_mode, order_city, sales
FROM order_lines ORDER BY order_item_id LIMIT 5
"""


def preview_order_lines(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """First ``n`` rows by order_item_id (a top-k, not a full sort)."""
    return _orders(spark, base).select(
        "order_item_id", "order_id", "order_date", "shipping_mode", "order_city", "sales") \
        .orderBy("order_item_id").limit(n)


MISMATCHED_ROWS_SQL = """
SELECT order_item_id, benefit_per_order::VARCHAR AS a_text, order_profit_per_order::VARCHAR AS b_text
FROM order_lines
WHERE benefit_per_order::VARCHAR IS DISTINCT FROM order_profit_per_order::VARCHAR
"""


def mismatched_rows(spark: SparkSession, base: str, a: str = "benefit_per_order",
                    b: str = "order_profit_per_order") -> DataFrame:
    """Rows where two supposedly equal columns disagree in text form."""
    return profile.mismatched_rows(_orders(spark, base), a, b, ["order_item_id"])


def prune_order_columns(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Drop redundant, personal, identifier, product-text and after-delivery
    columns and write the pruned table."""
    out_dir = out_dir or run_dir(spark, "pruned_orders")
    pruned = prepare.drop_columns(_orders(spark, base), prepare.PRUNED_COLUMNS)
    pruned.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


PRUNE_ORDER_COLUMNS_SQL = "SELECT " + ", ".join(
    f.name for f in ORDER_LINES_SCHEMA.fields if f.name not in prepare.PRUNED_COLUMNS) + " FROM order_lines"


MODE_MIX_DRIFT_SQL = f"""
WITH t AS (SELECT shipping_mode, count(*) / sum(count(*)) OVER () AS share FROM order_lines GROUP BY 1),
f AS (SELECT shipping_mode, count(*) / sum(count(*)) OVER () AS share FROM ({FEED_ORDERS_SQL}) o GROUP BY 1)
SELECT coalesce(t.shipping_mode, f.shipping_mode) AS shipping_mode, coalesce(t.share, 0.0) AS train_share,
  coalesce(f.share, 0.0) AS feed_share, coalesce(f.share, 0.0) - coalesce(t.share, 0.0) AS diff
FROM t FULL OUTER JOIN f ON t.shipping_mode IS NOT DISTINCT FROM f.shipping_mode
"""


def _shares(df: DataFrame, name: str) -> DataFrame:
    g = df.groupBy("shipping_mode").agg(F.count(F.lit(1)).alias("_n"))
    # The total runs over the grouped modes only.
    return g.select(F.col("shipping_mode").alias(f"{name}_mode"),
                    (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias(name))


def mode_mix_drift(spark: SparkSession, base: str) -> DataFrame:
    """Shipping-mode shares in the training data against the live feed."""
    t = _shares(_orders(spark, base), "train_share")
    f = _shares(feed_orders(spark, base), "feed_share")
    j = t.join(f, t.train_share_mode.eqNullSafe(f.feed_share_mode), "full")
    ts, fs = F.coalesce("train_share", F.lit(0.0)), F.coalesce("feed_share", F.lit(0.0))
    return j.select(F.coalesce("train_share_mode", "feed_share_mode").alias("shipping_mode"),
                    ts.alias("train_share"), fs.alias("feed_share"), (fs - ts).alias("diff"))


DRIFT_FEATURES = [("days_scheduled", "days_scheduled"), ("category_id", "category_id"),
                  ("quantity", "quantity"), ("distance", "distance_km")]


def _moments(df: DataFrame, side: str, names: list[tuple[str, str]]) -> DataFrame:
    aggs = []
    for i, (_, col) in enumerate(names):
        aggs += [F.count(col).alias(f"_n{i}"), F.avg(col).alias(f"_m{i}"), F.stddev_samp(col).alias(f"_s{i}")]
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(feature).alias("feature"), F.col(f"_n{i}").alias(f"{side}_n"),
                 F.col(f"_m{i}").alias(f"{side}_mean"), F.col(f"_s{i}").alias(f"{side}_stddev"))
        for i, (feature, _) in enumerate(names)])))


def feature_drift_feed_vs_training(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and spread of each numeric feature, training rows (before
    the zero fill) against feed orders."""
    train = features.training_columns(enriched_orders(spark, base))
    t = _moments(train, "train", DRIFT_FEATURES)
    f = _moments(feed_orders(spark, base), "feed", [(n, n) for n, _ in DRIFT_FEATURES])
    return t.join(f, "feature")


FEATURE_DRIFT_FEED_VS_TRAINING_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL}), o AS ({FEED_ORDERS_SQL})
SELECT 'days_scheduled' AS feature, (SELECT count(days_for_shipment_scheduled) FROM e) AS train_n,
  (SELECT avg(days_for_shipment_scheduled) FROM e) AS train_mean, (SELECT stddev_samp(days_for_shipment_scheduled) FROM e) AS train_stddev,
  (SELECT count(days_scheduled) FROM o) AS feed_n, (SELECT avg(days_scheduled) FROM o) AS feed_mean,
  (SELECT stddev_samp(days_scheduled) FROM o) AS feed_stddev
UNION ALL SELECT 'category_id', (SELECT count(category_id) FROM e), (SELECT avg(category_id) FROM e),
  (SELECT stddev_samp(category_id) FROM e), (SELECT count(category_id) FROM o), (SELECT avg(category_id) FROM o),
  (SELECT stddev_samp(category_id) FROM o)
UNION ALL SELECT 'quantity', (SELECT count(order_item_quantity) FROM e), (SELECT avg(order_item_quantity) FROM e),
  (SELECT stddev_samp(order_item_quantity) FROM e), (SELECT count(quantity) FROM o), (SELECT avg(quantity) FROM o),
  (SELECT stddev_samp(quantity) FROM o)
UNION ALL SELECT 'distance', (SELECT count(distance_km) FROM e), (SELECT avg(distance_km) FROM e),
  (SELECT stddev_samp(distance_km) FROM e), (SELECT count(distance) FROM o), (SELECT avg(distance) FROM o),
  (SELECT stddev_samp(distance) FROM o)
"""


LATE_SHARE_BY_PAYMENT_TYPE_SQL = """
SELECT market, payment_type, count(*) AS rows, sum(late_delivery_risk)::BIGINT AS late_rows,
  sum(late_delivery_risk) / count(*) AS late_share, avg(days_for_shipment_scheduled) AS avg_days_scheduled
FROM order_lines GROUP BY market, payment_type
"""


def late_share_by_payment_type(spark: SparkSession, base: str) -> DataFrame:
    """Late share per (market, payment type): a pre-delivery fact that the
    model does not use yet, checked for signal."""
    g = _orders(spark, base).groupBy("market", "payment_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("late_delivery_risk").cast("long").alias("late_rows"),
        F.avg("days_for_shipment_scheduled").alias("avg_days_scheduled"))
    return g.select("market", "payment_type", "rows", "late_rows",
                    (F.col("late_rows") / F.col("rows")).alias("late_share"), "avg_days_scheduled")


LATE_SHARE_BY_SEGMENT_AND_MODE_SQL = """
SELECT customer_segment, shipping_mode, count(*) AS rows, sum(late_delivery_risk)::BIGINT AS late_rows,
  sum(late_delivery_risk) / count(*) AS late_share, avg(days_for_shipping_real) AS avg_days_real
FROM order_lines GROUP BY customer_segment, shipping_mode
"""


def late_share_by_segment_and_mode(spark: SparkSession, base: str) -> DataFrame:
    """Late share and mean real shipping days per (customer segment, shipping
    mode), to see whether store segments differ in how modes perform."""
    g = _orders(spark, base).groupBy("customer_segment", "shipping_mode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("late_delivery_risk").cast("long").alias("late_rows"),
        F.avg("days_for_shipping_real").alias("avg_days_real"))
    return g.select("customer_segment", "shipping_mode", "rows", "late_rows",
                    (F.col("late_rows") / F.col("rows")).alias("late_share"), "avg_days_real")
