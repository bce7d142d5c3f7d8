"""Table locations and declared schemas of the order data.

A table named ``name`` lives at ``<base>/<name>.parquet``. Schemas are declared
so that text inputs (CSV exports, JSON feeds) never need an inference scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shiprisk.session import ensure_utc

# Column order and types of the order-item table, as stored.
ORDER_LINES_FIELDS = [
    ("order_item_id", T.LongType()), ("order_id", T.LongType()),
    ("payment_type", T.StringType()), ("days_for_shipping_real", T.IntegerType()),
    ("days_for_shipment_scheduled", T.IntegerType()), ("benefit_per_order", T.DoubleType()),
    ("sales_per_customer", T.DoubleType()), ("delivery_status", T.StringType()),
    ("late_delivery_risk", T.IntegerType()), ("category_id", T.IntegerType()),
    ("category_name", T.StringType()), ("customer_city", T.StringType()),
    ("customer_country", T.StringType()), ("customer_email", T.StringType()),
    ("customer_fname", T.StringType()), ("customer_id", T.LongType()),
    ("customer_lname", T.StringType()), ("customer_password", T.StringType()),
    ("customer_segment", T.StringType()), ("customer_state", T.StringType()),
    ("customer_street", T.StringType()), ("customer_zipcode", T.IntegerType()),
    ("department_id", T.IntegerType()), ("department_name", T.StringType()),
    ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
    ("market", T.StringType()), ("order_city", T.StringType()),
    ("order_country", T.StringType()), ("order_customer_id", T.LongType()),
    ("order_date", T.TimestampType()), ("order_item_cardprod_id", T.LongType()),
    ("order_item_discount", T.DoubleType()), ("order_item_discount_rate", T.DoubleType()),
    ("order_item_product_price", T.DoubleType()), ("order_item_profit_ratio", T.DoubleType()),
    ("order_item_quantity", T.IntegerType()), ("sales", T.DoubleType()),
    ("order_item_total", T.DoubleType()), ("order_profit_per_order", T.DoubleType()),
    ("order_region", T.StringType()), ("order_state", T.StringType()),
    ("order_status", T.StringType()), ("order_zipcode", T.IntegerType()),
    ("product_card_id", T.LongType()), ("product_category_id", T.IntegerType()),
    ("product_description", T.StringType()), ("product_image", T.StringType()),
    ("product_name", T.StringType()), ("product_price", T.DoubleType()),
    ("product_status", T.IntegerType()), ("shipping_date", T.TimestampType()),
    ("shipping_mode", T.StringType()),
]
ORDER_LINES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_LINES_FIELDS])

# Raw order feed: one received line per row.
FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

BATCH_STATS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("shipping_mode", T.StringType(), True),
    T.StructField("avg_risk", T.DoubleType(), True),
    T.StructField("avg_distance", T.DoubleType(), True),
    T.StructField("order_count", T.LongType(), True),
    T.StructField("batch_time", T.TimestampType(), True),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base``; columns are pruned lazily.
    The session zone is pinned to UTC, in which the jobs define dates."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))
