"""Why the delay model gives an order its risk: each feature's share of the difference to a typical order."""

from __future__ import annotations

from math import factorial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.models import features, forest
from shiprisk.operators.profile import exact_quantiles, value_counts
from shiprisk.plans.geocoding import enriched_orders
from shiprisk.plans.training import ensure_delay_model

EXPLAINED = ["days_scheduled", "category_id", "quantity", "shipping_mode", "distance_km"]


def typical_order(rows: DataFrame) -> dict:
    """The most frequent value of each feature (ties: the smallest) and the median distance."""
    kinds = [c for c in EXPLAINED if c != "distance_km"]
    typical = {}
    for c in kinds:
        # The few most frequent values compete on the cluster; one row comes back.
        top = rows.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), c).first()
        typical[c] = top[c] if top else None
    median = exact_quantiles(value_counts(rows, ["distance_km"]), [0.5]).first()
    return typical | {"distance_km": median["q_0"] if median else None}


def shapley_weights(n: int) -> list[list[float]]:
    """For each feature, the weight of every set of switched features (bit i: feature i is the
    order's own) in its value: averaged over all sequences of switching."""
    share = [factorial(k) * factorial(n - 1 - k) / factorial(n) for k in range(n)]
    return [[share[s.bit_count() - 1] if s >> i & 1 else -share[s.bit_count()] for s in range(2**n)] for i in range(n)]


def explain_risk(model, rows: DataFrame, typical: dict) -> DataFrame:
    """Exact Shapley values of each order item's predicted risk against the typical order's.

    An item is scored with every subset of its features switched from typical to its own, all in
    one pass; the weighted sums are formed where the variants are made, before any shuffle.
    Copies of an item count once. A feature equal to the typical one has exactly 0.
    """
    every = 2 ** len(EXPLAINED)
    own = forest.model_inputs(rows).select("order_item_id", *EXPLAINED).dropDuplicates(["order_item_id"])
    usual = {c: F.lit(typical[c]).cast(own.schema[c].dataType) for c in EXPLAINED}
    variants = own.withColumn("switched", F.explode(F.sequence(F.lit(0), F.lit(every - 1)))).select(
        "order_item_id", "switched", *[(~F.col(c).eqNullSafe(usual[c])).alias(f"differs_{c}") for c in EXPLAINED],
        *[F.when(F.col("switched").bitwiseAND(1 << i) != 0, F.col(c)).otherwise(usual[c]).alias(c) for i, c in enumerate(EXPLAINED)])
    weights = {c: F.array(*map(F.lit, w)) for c, w in zip(EXPLAINED, shapley_weights(len(EXPLAINED)), strict=True)}
    by = [F.sum(F.when(F.col(f"differs_{c}"), F.get(weights[c], F.col("switched")) * F.col("p_late")).otherwise(0.0)).alias(f"by_{c}")
          for c in EXPLAINED]
    return forest.score(model, variants).groupBy("order_item_id").agg(
        F.max(F.when(F.col("switched") == every - 1, F.col("p_late"))).alias("p_late"),
        F.max(F.when(F.col("switched") == 0, F.col("p_late"))).alias("typical_p_late"), *by)


def explain_order_risk(spark: SparkSession, base: str) -> DataFrame:
    """How much each feature raises or lowers the predicted risk of every order line."""
    model = forest.load_model(spark, ensure_delay_model(spark, base))
    rows = features.fill_features(features.training_columns(enriched_orders(spark, base)))
    return explain_risk(model, rows, typical_order(rows))
