"""Past late rates of the destination as features of the delay model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.models import features, forest
from shiprisk.models.place_history import PLACE_FEATURES, place_history
from shiprisk.models.split import keyed_split
from shiprisk.operators.metrics import roc_auc_by
from shiprisk.plans.geocoding import enriched_orders
from shiprisk.session import dataset_dir, run_dir
from shiprisk.sources.tables import read_table

# How a place without history enters the model: apart from every real share.
NO_HISTORY = -1.0

PLACE_RISK_FEATURES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines)
SELECT order_item_id, (order_zipcode IS NULL)::INTEGER AS is_zip_code_missing,
  city_history, city_late / nullif(city_history, 0) AS city_risk_encoded,
  state_history, state_late / nullif(state_history, 0) AS state_risk_encoded
FROM (SELECT o.*,
  count(h.order_item_id) FILTER (WHERE h.order_city = o.order_city) AS city_history,
  sum(h.late_delivery_risk) FILTER (WHERE h.order_city = o.order_city) AS city_late,
  count(h.order_item_id) AS state_history, sum(h.late_delivery_risk) AS state_late
  FROM o LEFT JOIN o h ON h.order_state IS NOT DISTINCT FROM o.order_state AND h.order_country = o.order_country
    AND h.shipping_date < o.order_date
  GROUP BY ALL) t
"""


def place_risk_features(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Missing-zip flag and past late rates of the destination's city and state for every
    order item, as known when it was ordered, written as a Parquet feature table."""
    out_dir = out_dir or run_dir(spark, "place_risk_features")
    place_history(read_table(spark, base, "order_lines")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def train_place_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Train the delay model without and with the place features on the same rows, save both
    and compare them on the same hold-out."""
    lines = features.training_columns(enriched_orders(spark, base))
    known = place_risk_features(spark, base).select("order_item_id", *[
        F.coalesce(F.col(c).cast("double"), F.lit(NO_HISTORY)).alias(c) for c in PLACE_FEATURES])
    path = run_dir(spark, "place_risk_rows")
    keyed_split(lines.join(known, "order_item_id", "left"), "order_item_id").write.parquet(path)
    rows = spark.read.parquet(path)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    scored = []
    for name, used in (("five_features", features.FEATURES), ("place_risk", features.FEATURES + PLACE_FEATURES)):
        model = forest.train_forest(train, used)
        forest.save_model(model, dataset_dir(spark, base, f"delay_model_{name}"))
        scored.append(forest.score(model, test).select(F.lit(name).alias("model"), "p_late", "prediction", features.LABEL))
    both = scored[0].unionByName(scored[1])
    right = (F.col("prediction") == F.col(features.LABEL)).cast("int")
    sizes = both.groupBy("model").agg(F.count(F.lit(1)).alias("test_rows"), F.avg(right).alias("accuracy"))
    return sizes.join(roc_auc_by(both, "model", "p_late", features.LABEL), "model").select(
        "model", F.lit(train.count()).cast("long").alias("train_rows"), "test_rows", "roc_auc", "accuracy")
