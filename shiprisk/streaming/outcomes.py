"""Check live whether predictions came true: orders are scored on arrival and matched with
their deliveries, two streams without a common clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.models import forest
from shiprisk.session import ensure_utc
from shiprisk.sources import files
from shiprisk.streaming.feed import STATE_STORE, run_to_end

# An order as placed, with the model's inputs, and its delivery with the outcome.
ORDER_EVENTS = ("order_item_id bigint, order_date timestamp, days_scheduled int, category_id int, quantity int, "
                "shipping_mode string, distance_km double")
DELIVERY_EVENTS = "order_item_id bigint, shipping_date timestamp, late_delivery_risk int"
OUTCOMES = ("order_item_id bigint, shipping_mode string, prediction int, shipping_date timestamp, late_delivery_risk int, "
            "batch_id bigint")


def read_event_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of Parquet events, oldest files first."""
    ensure_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def match_deliveries(model, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each order's prediction with its outcome, as soon as both have arrived.

    Orders are scored from what they hold when placed. Both sides are remembered without a time
    limit, on the executors' disks, since a delivery may follow weeks later or be reported
    first. Events sent again are dropped by their id.
    """
    scored = forest.score(model, orders.dropDuplicates(["order_item_id"])).select("order_item_id", "shipping_mode", "prediction")
    outcomes = deliveries.dropDuplicates(["order_item_id"])
    return scored.join(outcomes, "order_item_id").select(
        "order_item_id", "shipping_mode", "prediction", "shipping_date", "late_delivery_risk")


def run_outcomes(model, orders: DataFrame, deliveries: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Write matched outcomes below ``out_dir``; a batch run again after a failure replaces its own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        files.append_documents(files.with_batch_id(batch, batch_id), out_dir, fmt="parquet")

    return run_to_end(match_deliveries(model, orders, deliveries).writeStream.foreachBatch(write), checkpoint, trigger)


def monthly_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Predicted and actual late share and accuracy per month of delivery and shipping mode."""
    right = (F.col("prediction") == F.col("late_delivery_risk")).cast("int")
    return files.read_sink(spark, out_dir, OUTCOMES, "parquet") \
        .groupBy(F.trunc("shipping_date", "month").alias("month"), "shipping_mode").agg(
            F.count(F.lit(1)).alias("deliveries"), F.avg("late_delivery_risk").alias("late_share"),
            F.avg("prediction").alias("predicted_late_share"), F.avg(right).alias("accuracy"))
