"""What-if scoring: form-limit validation, the fixed mode encoding, scoring of the valid
requests with the saved model, and the least risky shipping mode of every order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.encoding import SHIPPING_MODES, encode_mode
from shiprisk.functions.verdict import risk_verdict
from shiprisk.models import features, forest
from shiprisk.plans.geocoding import enriched_orders
from shiprisk.plans.training import ensure_delay_model
from shiprisk.sources.tables import read_table

# Form limits, in the order violations are listed: (rule, check); bounds are
# inclusive and a NULL input fails its rule.
def request_rules() -> list[tuple[str, Column]]:
    return [
        ("days", F.col("days_scheduled").between(0, 60)),
        ("category", F.col("category_id").between(1, 100)),
        ("quantity", F.col("quantity").between(1, 1000)),
        ("distance", F.col("distance") >= 0),
        ("mode", F.col("shipping_mode").isin(*SHIPPING_MODES)),
    ]


def violations(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Array of the names of failed rules, in rule order."""
    rules = rules or request_rules()
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(check, F.lit(False)), F.lit(name)) for name, check in rules]))


def validate_requests(requests: DataFrame) -> DataFrame:
    v = requests.withColumn("violations", violations())
    return v.withColumn("valid", F.size("violations") == 0)


def _requests(spark, base):
    return read_table(spark, base, "score_requests")


ENCODE_SHIPPING_MODE_SQL = """
SELECT request_id, shipping_mode,
  CASE shipping_mode WHEN 'Standard Class' THEN 0.0 WHEN 'First Class' THEN 1.0
    WHEN 'Second Class' THEN 2.0 WHEN 'Same Day' THEN 3.0 ELSE 0.0 END AS mode_code
FROM score_requests
"""


def encode_shipping_mode(spark: SparkSession, base: str) -> DataFrame:
    """The fixed serving code of each request's shipping mode (anything but the
    four exact names encodes as 0)."""
    r = _requests(spark, base)
    return r.select("request_id", "shipping_mode", encode_mode("shipping_mode").alias("mode_code"))


VALIDATE_SCORE_REQUESTS_SQL = """
SELECT request_id, len(v) = 0 AS valid, v AS violations FROM (
  SELECT request_id, list_filter([
    CASE WHEN coalesce(days_scheduled BETWEEN 0 AND 60, false) THEN NULL ELSE 'days' END,
    CASE WHEN coalesce(category_id BETWEEN 1 AND 100, false) THEN NULL ELSE 'category' END,
    CASE WHEN coalesce(quantity BETWEEN 1 AND 1000, false) THEN NULL ELSE 'quantity' END,
    CASE WHEN coalesce(distance >= 0, false) THEN NULL ELSE 'distance' END,
    CASE WHEN coalesce(shipping_mode IN ('Standard Class', 'First Class', 'Second Class', 'Same Day'), false)
         THEN NULL ELSE 'mode' END], lambda x: x IS NOT NULL) AS v
  FROM score_requests) t
"""


def validate_score_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every broken form limit per request, in rule order, and whether the request
    is valid."""
    return validate_requests(_requests(spark, base)).select("request_id", "valid", "violations")


def score_requests(model, requests: DataFrame) -> DataFrame:
    """Validate requests and score the valid ones: prediction, p_late,
    confidence, truncated risk percent and verdict (NULL for invalid rows)."""
    checked = validate_requests(requests)
    inputs = checked.select("request_id", "violations", "valid", "days_scheduled", "category_id",
                            "quantity", "shipping_mode", F.col("distance").alias("distance_km"))
    scored = forest.score(model, inputs.where("valid"))
    v = risk_verdict("p_late", "prediction")
    scored = scored.select("request_id", "violations", "prediction", "p_late",
                           v.getField("confidence").alias("confidence"),
                           v.getField("risk_percent").alias("risk_percent"),
                           v.getField("verdict").alias("verdict"))
    # Invalid rows keep NULL outputs; both branches read the same scan.
    invalid = inputs.where(~F.col("valid")).select(
        "request_id", "violations", F.lit(None).cast("int").alias("prediction"),
        F.lit(None).cast("double").alias("p_late"), F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("int").alias("risk_percent"), F.lit(None).cast("string").alias("verdict"))
    return scored.unionByName(invalid)


def score_what_if_requests(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Score what-if requests with the saved model. An explicit ``model_path``
    must exist; by default the model saved for these tables is used (and
    trained first if it was never saved)."""
    path = model_path or ensure_delay_model(spark, base)
    model = forest.load_model(spark, path)
    return score_requests(model, _requests(spark, base))


def recommend_modes(model, rows: DataFrame, usual_days: DataFrame) -> DataFrame:
    """For each order item the shipping mode with the lowest predicted risk of delay.

    ``usual_days`` holds the modes to try, each with the days it is scheduled for. An item is
    scored as it is and under each other mode; among equal risks its own mode wins, then the
    first by name. Copies of an item count once. All variants are scored in one pass, and
    the best is found while grouping.
    """
    # A handful of modes.
    modes = [(r["shipping_mode"], r["days_scheduled"]) for r in usual_days.collect()]
    tried = F.array(F.struct(F.lit(True).alias("own"), F.col("shipping_mode").alias("mode"), F.col("days_scheduled").alias("days")),
                    *[F.struct(F.lit(False).alias("own"), F.lit(m).alias("mode"), F.lit(d).alias("days")) for m, d in modes])
    variants = rows.withColumn("t", F.explode(F.filter(tried, lambda t: t["own"] | ~t["mode"].eqNullSafe(F.col("shipping_mode"))))) \
        .withColumns({"shipping_mode": F.col("t.mode"), "days_scheduled": F.col("t.days"),
                      "own": F.col("t.own"), "days": F.col("t.days")}).drop("t")
    found = F.struct("p_late", (~F.col("own")).alias("changed"), F.col("shipping_mode").alias("mode"), "days")
    best = forest.score(model, variants).groupBy("order_item_id").agg(
        F.min(F.when(F.col("own"), found)).alias("own"), F.min(found).alias("best"))
    return best.select("order_item_id", F.col("own.mode").alias("shipping_mode"), F.col("own.p_late").alias("p_late"),
                       F.col("best.mode").alias("best_mode"), F.col("best.days").alias("best_days_scheduled"),
                       F.col("best.p_late").alias("best_p_late"))


def recommend_shipping_mode(spark: SparkSession, base: str) -> DataFrame:
    """The least risky shipping mode for every order line, each other mode tried with the days
    it is most often scheduled for."""
    model = forest.load_model(spark, ensure_delay_model(spark, base))
    per_days = read_table(spark, base, "order_lines").where(F.col("shipping_mode").isin(SHIPPING_MODES)) \
        .groupBy("shipping_mode", F.col("days_for_shipment_scheduled").alias("days_scheduled")).agg(F.count(F.lit(1)).alias("n"))
    usual = per_days.where("days_scheduled IS NOT NULL").groupBy("shipping_mode").agg(
        F.max_by("days_scheduled", F.struct("n", -F.col("days_scheduled"))).alias("days_scheduled"))
    return recommend_modes(model, features.training_columns(enriched_orders(spark, base)), usual)
