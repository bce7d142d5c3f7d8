"""Training rows, splits, the late-delivery forest and its evaluation.

The model trained from a set of tables is saved in a stable folder derived
from the tables' location (below the shared checkpoint folder), so that the
serving jobs load exactly what training saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.verdict import risk_verdict
from shiprisk.models import features, forest
from shiprisk.models.split import fold_of, keyed_split
from shiprisk.operators.metrics import classification_metrics, roc_auc
from shiprisk.plans.geocoding import ENRICHED_ORDERS_SQL, enriched_orders
from shiprisk.session import dataset_dir, is_complete, run_dir
from shiprisk.sources.tables import read_table


def _orders(spark, base):
    return read_table(spark, base, "order_lines")


def delay_model_path(spark: SparkSession, base: str) -> str:
    """Folder of the late-delivery model trained from the tables under ``base``."""
    return dataset_dir(spark, base, "delay_model")


def tuned_model_path(spark: SparkSession, base: str) -> str:
    """Folder of the tuned model trained from the tables under ``base``."""
    return dataset_dir(spark, base, "delay_model_tuned")


def build_training_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Five pre-delivery features and the label for every order row, written
    as a Parquet feature table and read back."""
    out_dir = out_dir or run_dir(spark, "training_rows")
    rows = features.training_rows(enriched_orders(spark, base))
    rows.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


INDEX_SHIPPING_MODES_SQL = """
SELECT shipping_mode, count(*) AS n_rows,
  (row_number() OVER (ORDER BY count(*) DESC, shipping_mode) - 1)::DOUBLE AS mode_index
FROM order_lines WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode
"""


def index_shipping_modes(spark: SparkSession, base: str) -> DataFrame:
    """The shipping-mode index used as a feature: most frequent mode 0, ties by
    code-point order."""
    return features.mode_index_table(_orders(spark, base))


KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT order_item_id,
  CASE WHEN ('0x' || substr(md5('42:' || order_item_id::VARCHAR), 1, 8))::UBIGINT % 100 < 80
       THEN 'train' ELSE 'test' END AS split
FROM order_lines
"""


def keyed_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Train or test side of every order line by a seeded hash of its id, so the
    split does not depend on partitioning or row order."""
    return keyed_split(_orders(spark, base).select("order_item_id"), "order_item_id")


def split_rows(spark: SparkSession, base: str) -> DataFrame:
    """Unfilled model rows with their side of the seeded keyed split."""
    rows = features.training_columns(enriched_orders(spark, base))
    return keyed_split(rows, "order_item_id")


def fit_delay_model(spark: SparkSession, base: str, path: str | None = None) -> str:
    """Fit the default forest on the training side and save it; returns the path."""
    path = path or delay_model_path(spark, base)
    rows = split_rows(spark, base)
    model = forest.train_forest(rows.where(F.col("split") == "train"))
    return forest.save_model(model, path)


def ensure_delay_model(spark: SparkSession, base: str) -> str:
    """Path of the saved model for these tables, training it first if absent."""
    path = delay_model_path(spark, base)
    if not is_complete(spark, path):
        fit_delay_model(spark, base, path)
    return path


def ensure_tuned_model(spark: SparkSession, base: str) -> str:
    """Path of the tuned model for these tables, tuning it first if absent."""
    path = tuned_model_path(spark, base)
    if not is_complete(spark, path):
        tune_delay_model(spark, base)
    return path


def _holdout_scores(spark, base):
    model = forest.load_model(spark, ensure_delay_model(spark, base))
    rows = split_rows(spark, base)
    return forest.score(model, rows.where(F.col("split") == "test"))


def train_delay_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit the forest on the training side, save it, and evaluate it on the
    hold-out side: split sizes, exact ROC AUC, accuracy and support-weighted
    precision, recall and F1."""
    rows = split_rows(spark, base).persist()
    try:
        model = forest.train_forest(rows.where(F.col("split") == "train"))
        forest.save_model(model, delay_model_path(spark, base))
        sizes = rows.agg(F.lit(1).alias("_k"),
                         F.count_if(F.col("split") == "train").alias("train_rows"),
                         F.count_if(F.col("split") == "test").alias("test_rows"))
        test = forest.score(model, rows.where(F.col("split") == "test")).persist()
        auc = roc_auc(test, "p_late", features.LABEL).select(F.lit(1).alias("_k"), "roc_auc")
        cls = classification_metrics(test, "prediction", features.LABEL).withColumn("_k", F.lit(1))
        out = sizes.join(auc, "_k").join(cls, "_k").select(
            "train_rows", "test_rows", "roc_auc", "accuracy", "weighted_precision", "weighted_recall",
            F.col("weighted_f1").alias("f1"))
        # The one-row summary is materialised so the cached inputs can be released.
        summary = spark.createDataFrame(out.collect(), out.schema)
        test.unpersist()
    finally:
        rows.unpersist()
    return summary


def tune_delay_model(spark: SparkSession, base: str, folds: int = 5, parallelism: int = 8) -> DataFrame:
    """Cross-validate trees x depth on the training side, refit the best point
    on all training rows and save it; the grid metrics are written as a table."""
    rows = split_rows(spark, base).where(F.col("split") == "train") \
        .withColumn("fold", fold_of("order_item_id", folds))
    best, metrics = forest.tune_forest(rows, "fold", folds, parallelism=parallelism)
    forest.save_model(best, tuned_model_path(spark, base))
    top = max(metrics, key=lambda m: (m[2], -m[0], -m[1]))
    table = spark.createDataFrame(
        [(t, d, auc, (t, d) == (top[0], top[1])) for t, d, auc in metrics],
        "num_trees int, max_depth int, mean_auc double, chosen boolean")
    out = run_dir(spark, "tuning_metrics")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def holdout_metrics_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out late share, predicted-late share and accuracy per mode."""
    test = _holdout_scores(spark, base)
    return test.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(features.LABEL).alias("actual_late_share"),
        F.avg("prediction").alias("predicted_late_share"),
        F.avg((F.col("prediction") == F.col(features.LABEL)).cast("int")).alias("accuracy"))


def model_reload_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Score the hold-out rows with the model in memory and with its saved and
    reloaded copy; count rows whose prediction or probability differ."""
    rows = split_rows(spark, base)
    model = forest.train_forest(rows.where(F.col("split") == "train"))
    path = forest.save_model(model, run_dir(spark, "reload_check"))
    reloaded = forest.load_model(spark, path)
    once = forest.score(model, rows.where(F.col("split") == "test")).drop("mode_index") \
        .withColumnsRenamed({"p_late": "first_p", "prediction": "first_prediction"})
    same = F.col("p_late").eqNullSafe(F.col("first_p")) & F.col("prediction").eqNullSafe(F.col("first_prediction"))
    return forest.score(reloaded, once).agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(~same).alias("rows_differ"))


def score_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Class-1 probability and 0/1 prediction for every order row."""
    model = forest.load_model(spark, ensure_delay_model(spark, base))
    rows = features.training_columns(enriched_orders(spark, base))
    return forest.score(model, rows).select("order_item_id", "p_late", "prediction")


def predicted_late_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Share of order lines that the saved model predicts late, and how far they
    travel, by shipping mode. Lines without a distance are left out of its mean."""
    model = forest.load_model(spark, ensure_delay_model(spark, base))
    rows = features.training_columns(enriched_orders(spark, base)).withColumn("known_km", F.col("distance_km"))
    return forest.score(model, rows).groupBy("shipping_mode").agg(
        F.avg("prediction").alias("avg_risk"), F.avg("known_km").alias("avg_distance"),
        F.count(F.lit(1)).alias("order_count"))


# A stand-in score that needs no model: the fewer days scheduled, the higher
# the risk. It lets metric code be checked against SQL.
def rule_scores(orders: DataFrame) -> DataFrame:
    p = (F.lit(6) - F.col("days_for_shipment_scheduled")) / F.lit(7.0)
    return orders.select("order_item_id", "late_delivery_risk", p.alias("p_late"),
                         F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


RULE_SCORE_ROC_AUC_SQL = """
WITH s AS (SELECT (6 - days_for_shipment_scheduled) / 7.0 AS p, late_delivery_risk AS y FROM order_lines),
g AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY p),
c AS (SELECT p, pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc,
  sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg FROM c
"""


def rule_score_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score against the late label, over all lines."""
    return roc_auc(rule_scores(_orders(spark, base)), "p_late", "late_delivery_risk")


RULE_SCORE_CLASSIFICATION_METRICS_SQL = """
WITH s AS (SELECT CASE WHEN (6 - days_for_shipment_scheduled) / 7.0 > 0.5 THEN 1 ELSE 0 END AS yhat,
                  late_delivery_risk AS y FROM order_lines),
c AS (SELECT y AS cls, count(*) AS support, count(*) FILTER (WHERE yhat = y) AS tp FROM s GROUP BY y),
p AS (SELECT yhat AS cls, count(*) AS pred FROM s GROUP BY yhat),
m AS (SELECT c.cls, support, coalesce(tp / pred, 0.0) AS prec, tp / support AS rec FROM c LEFT JOIN p USING (cls)),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1 FROM m)
SELECT (SELECT avg(CASE WHEN y = yhat THEN 1.0 ELSE 0.0 END) FROM s) AS accuracy,
  sum(prec * support) / sum(support) AS weighted_precision, sum(rec * support) / sum(support) AS weighted_recall,
  sum(f1 * support) / sum(support) AS weighted_f1 FROM f
"""


def rule_score_classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of the stand-in
    prediction against the late label."""
    return classification_metrics(rule_scores(_orders(spark, base)), "prediction", "late_delivery_risk")


RULE_RISK_VERDICTS_SQL = """
SELECT order_item_id, p AS p_late, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS prediction,
  CASE WHEN p > 0.5 THEN 'late' ELSE 'on time' END AS verdict,
  CASE WHEN p > 0.5 THEN p ELSE 1 - p END AS confidence, floor(p * 100)::INTEGER AS risk_percent
FROM (SELECT order_item_id, (6 - days_for_shipment_scheduled) / 7.0 AS p FROM order_lines) s
"""


def rule_risk_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict, confidence and truncated risk percent of the stand-in score for
    every order line."""
    s = rule_scores(_orders(spark, base))
    v = risk_verdict("p_late", "prediction")
    return s.select("order_item_id", "p_late", "prediction", v.getField("verdict").alias("verdict"),
                    v.getField("confidence").alias("confidence"),
                    v.getField("risk_percent").alias("risk_percent"))


def calibration_by_score_band(spark: SparkSession, base: str, bands: int = 10) -> DataFrame:
    """Hold-out calibration of the saved model: per band of p_late (width
    1/bands, the top band closed), rows, mean predicted risk and the share
    actually late. A calibrated model has the two shares close in each band."""
    test = _holdout_scores(spark, base)
    band = F.least(F.floor(F.col("p_late") * bands), F.lit(bands - 1)).cast("int")
    g = test.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p_late").alias("mean_p_late"),
        F.avg(features.LABEL).alias("actual_late_share"))
    return g.select("band", (F.col("band") / F.lit(float(bands))).alias("band_start"),
                    "rows", "mean_p_late", "actual_late_share")


BUILD_TRAINING_ROWS_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL}),
idx AS (SELECT shipping_mode, (row_number() OVER (ORDER BY count(*) DESC, shipping_mode) - 1)::DOUBLE AS mode_index
        FROM e WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode)
SELECT order_item_id, coalesce(days_for_shipment_scheduled, 0) AS days_scheduled,
  coalesce(category_id, 0) AS category_id, coalesce(order_item_quantity, 0) AS quantity, e.shipping_mode,
  coalesce(idx.mode_index, 0.0) AS mode_index,
  CASE WHEN distance_km IS NULL OR isnan(distance_km) THEN 0.0 ELSE distance_km END AS distance_km,
  late_delivery_risk AS label
FROM e LEFT JOIN idx ON e.shipping_mode = idx.shipping_mode
"""
