"""Model input: five pre-delivery features and the late label.

Only facts known when an order is placed may be features; real shipping days,
delivery status, order status and shipping date are outcomes and never enter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.operators.joins import checked_broadcast

# Feature columns in vector order, and the label.
FEATURES = ["days_scheduled", "category_id", "quantity", "mode_index", "distance_km"]
NUMERIC_INPUTS = ["days_scheduled", "category_id", "quantity", "distance_km"]
LABEL = "label"


def training_columns(enriched: DataFrame, *also: str) -> DataFrame:
    """Order rows (with distance_km) renamed to the model's inputs, unfilled, with any
    columns named in ``also``."""
    return enriched.select(
        "order_item_id",
        F.col("days_for_shipment_scheduled").alias("days_scheduled"),
        "category_id",
        F.col("order_item_quantity").alias("quantity"),
        "shipping_mode",
        F.col("distance_km").cast("double").alias("distance_km"),
        F.col("late_delivery_risk").alias(LABEL), *also)


def zero_fill(col: str, fractional: bool) -> Column:
    """NULL (and NaN for a fractional column) becomes 0."""
    c = F.col(col)
    if fractional:
        return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(col)
    return F.coalesce(c.cast("int"), F.lit(0)).alias(col)


def fill_features(df: DataFrame, cols: list[str] = NUMERIC_INPUTS) -> DataFrame:
    """The training fill, applied identically when serving."""
    out = []
    for c in df.columns:
        out.append(zero_fill(c, c == "distance_km") if c in cols else F.col(c))
    return df.select(*out)


def mode_index_table(df: DataFrame, mode_col: str = "shipping_mode") -> DataFrame:
    """(shipping_mode, n_rows, mode_index): most frequent mode first, ties by
    code-point order; NULL modes are not indexed. The ordered window runs over
    the distinct modes only."""
    counts = df.where(F.col(mode_col).isNotNull()).groupBy(mode_col).agg(
        F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.col("n_rows").desc(), F.col(mode_col).asc())
    return counts.withColumn("mode_index", (F.row_number().over(w) - 1).cast("double"))


def training_rows(enriched: DataFrame) -> DataFrame:
    """Feature table: one row per order row with mode_index from this input's
    frequency order and the zero fill applied to the features."""
    base = training_columns(enriched)
    index = mode_index_table(base).select("shipping_mode", "mode_index")
    # One row per distinct mode text: few, unless the column is full of misspelt ones.
    out = base.join(checked_broadcast(index), "shipping_mode", "left")
    out = fill_features(out).withColumn("mode_index", F.coalesce("mode_index", F.lit(0.0)))
    return out.select("order_item_id", "days_scheduled", "category_id", "quantity",
                      "shipping_mode", "mode_index", "distance_km", LABEL)
