"""How often deliveries to a place were late, as far as it was known when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.running import sums_before

PLACE_FEATURES = ["is_zip_code_missing", "city_risk_encoded", "state_risk_encoded"]


def place_history(orders: DataFrame) -> DataFrame:
    """Per order item: shipments to its city and to its state before it was ordered, and the
    share of them that was late (NULL without any); copies of an item count once.

    An outcome is known once the item has shipped. Every item is thus two events, its order
    and its shipment, and an order sees the totals of the shipments before it. At equal times
    the order comes first, so a shipment at that moment is not yet known.
    """
    lines = orders.select("order_item_id", "order_zipcode", "order_city", "order_state", "order_country",
                          "order_date", "shipping_date", "late_delivery_risk").dropDuplicates(["order_item_id"])
    events = lines.select(
        "order_item_id", F.col("order_zipcode").isNull().cast("int").alias("is_zip_code_missing"),
        "order_city", "order_state", "order_country",
        F.explode(F.array(
            F.struct(F.col("order_date").alias("at"), F.lit(0).alias("shipment"), F.lit(0).alias("late")),
            F.struct(F.col("shipping_date").alias("at"), F.lit(1).alias("shipment"), F.col("late_delivery_risk").alias("late"))
        )).alias("e")).select("*", "e.*").drop("e").where("shipment = 0 OR at IS NOT NULL")
    order = ["at", "shipment", "order_item_id"]
    by_city = sums_before(events, ["order_country", "order_state", "order_city"], order,
                          {"shipment": "city_history", "late": "city_late"})
    by_state = sums_before(by_city, ["order_country", "order_state"], order,
                           {"shipment": "state_history", "late": "state_late"})
    return by_state.where("shipment = 0").select(
        "order_item_id", "is_zip_code_missing",
        "city_history", F.try_divide("city_late", "city_history").alias("city_risk_encoded"),
        "state_history", F.try_divide("state_late", "state_history").alias("state_risk_encoded"))
