"""Model invariants on the copy of the tables with nulls and repeats."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shiprisk.models import features, forest
from shiprisk.models.split import keyed_split, split_train_test
from shiprisk.plans import requests as req
from shiprisk.plans import training
from shiprisk.plans.geocoding import enriched_orders


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def split_rows(spark, base):
    rows = features.training_columns(enriched_orders(spark, base))
    return keyed_split(rows, "order_item_id").persist()


@pytest.fixture(scope="module")
def model(split_rows):
    return forest.train_forest(split_rows.where(F.col("split") == "train"), numTrees=10)


def test_split_disjoint_complete_and_keyed(spark, split_rows):
    n = split_rows.count()
    sides = {r["split"]: r["count"] for r in split_rows.groupBy("split").count().collect()}
    assert sides["train"] + sides["test"] == n and 0.15 <= sides["test"] / n <= 0.25
    per_id = split_rows.groupBy("order_item_id").agg(F.countDistinct("split").alias("k"))
    assert per_id.where("k > 1").count() == 0
    again = keyed_split(split_rows.repartition(7).drop("split"), "order_item_id")
    assert sorted(map(tuple, again.select("order_item_id", "split").distinct().collect())) == \
        sorted(map(tuple, split_rows.select("order_item_id", "split").distinct().collect()))


def test_training_rows_exclude_outcomes_and_fill(spark, base):
    rows = features.training_rows(enriched_orders(spark, base))
    assert rows.columns == ["order_item_id", "days_scheduled", "category_id", "quantity", "shipping_mode",
                            "mode_index", "distance_km", "label"]
    assert rows.where(F.col("distance_km").isNull() | F.isnan("distance_km")).count() == 0
    idx = features.mode_index_table(rows).orderBy("mode_index").collect()
    counts = [r["n_rows"] for r in idx]
    assert counts == sorted(counts, reverse=True) and idx[0]["mode_index"] == 0.0


def test_probabilities_and_predictions(spark, model, split_rows):
    test = split_rows.where(F.col("split") == "test")
    out = model.transform(forest.model_inputs(test))
    p = out.select(vector_to_array("probability").alias("p"), "prediction")
    bad = p.where((F.abs(F.col("p")[0] + F.col("p")[1] - 1) > 1e-9)
                  | ((F.col("p")[1] > 0.5) != (F.col("prediction") == 1)))
    assert bad.count() == 0


def test_reload_scores_identically(spark, model, split_rows, tmp_out):
    path = forest.save_model(model, f"{tmp_out}/model")
    again = forest.load_model(spark, path)
    test = split_rows.where(F.col("split") == "test")
    a = forest.score(model, test).select("order_item_id", "p_late", "prediction").distinct()
    b = forest.score(again, test).select("order_item_id", "p_late", "prediction").distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_model_is_an_error(spark, tmp_out, base):
    with pytest.raises(FileNotFoundError):
        forest.load_model(spark, f"{tmp_out}/nothing-here")
    with pytest.raises(FileNotFoundError):
        req.score_what_if_requests(spark, base, model_path=f"{tmp_out}/nothing-here")


def test_unseen_mode_is_scored(spark, model):
    rows = spark.createDataFrame([(4, 7, 1, "Premier", 10.0, 1), (None, None, None, None, None, 0)],
                                 "days_scheduled int, category_id int, quantity int, shipping_mode string, "
                                 "distance_km double, label int")
    assert forest.score(model, rows).where(F.col("prediction").isNull()).count() == 0


def test_what_if_requests(spark, model, base):
    requests = spark.read.parquet(f"{base}/score_requests.parquet")
    out = req.score_requests(model, requests)
    assert out.count() == requests.count()
    valid = out.where(F.size("violations") == 0)
    assert valid.where(F.col("prediction").isNull() | (F.col("confidence") < 0.5)).count() == 0
    assert valid.where(F.when(F.col("prediction") == 1, F.col("p_late")).otherwise(1 - F.col("p_late"))
                       != F.col("confidence")).count() == 0
    assert out.where((F.size("violations") > 0) & F.col("verdict").isNotNull()).count() == 0


def test_trained_model_beats_chance(spark, data_dir):
    r = training.train_delay_model(spark, f"{data_dir}/sf0.001").first()
    assert r["roc_auc"] >= 0.65 and 0 <= r["accuracy"] <= 1
    assert 0.15 <= r["test_rows"] / (r["train_rows"] + r["test_rows"]) <= 0.25


def test_calibration_bands_cover_the_test_side(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    bands = training.calibration_by_score_band(spark, base).collect()
    holdout = training.holdout_metrics_by_mode(spark, base).collect()
    assert sum(r["rows"] for r in bands) == sum(r["rows"] for r in holdout)
    for r in bands:
        assert r["band_start"] <= r["mean_p_late"] <= r["band_start"] + 0.1 + 1e-12


def test_split_helpers(spark):
    df = spark.range(0, 2000)
    a, b = split_train_test(df, key="id")
    a2, b2 = split_train_test(df.repartition(5), key="id")
    assert a.count() + b.count() == 2000
    assert sorted(r[0] for r in b.collect()) == sorted(r[0] for r in b2.collect())
    r1, r2 = split_train_test(df, seed=1)
    assert r1.count() + r2.count() == 2000


def test_rows_in_one_partition_are_spread_before_a_fit(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).cast("string").alias("x")).coalesce(1)
    spread = forest.spread_rows(rows, rows_per_task=500)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 600
    assert sorted(r.id for r in spread.collect()) == list(range(5000))
    assert forest.spread_rows(rows, rows_per_task=5000) is rows
