"""Checks of the delay model: exchanged features, past quarters and alternative modes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiprisk.models import forest
from shiprisk.plans import requests, training


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_recommended_mode_is_the_best_of_all(spark, base):
    got = {r["order_item_id"]: r for r in requests.recommend_shipping_mode(spark, base).collect()}
    model = forest.load_model(spark, training.ensure_delay_model(spark, base))
    orders = spark.read.parquet(f"{base}/order_lines.parquet")
    days = {}
    for r in orders.groupBy("shipping_mode", "days_for_shipment_scheduled").count().orderBy("count", F.desc("days_for_shipment_scheduled")).collect():
        days[r[0]] = r[1]
    rows = training.split_rows(spark, base).dropDuplicates(["order_item_id"])
    own = {r["order_item_id"]: r for r in forest.score(model, rows).collect()}
    tried = {m: {r["order_item_id"]: r["p_late"] for r in forest.score(
        model, rows.withColumns({"shipping_mode": F.lit(m), "days_scheduled": F.lit(d)})).collect()} for m, d in days.items()}
    assert got.keys() == own.keys()
    for key, r in got.items():
        mine = own[key]
        options = [(mine["p_late"], False, mine["shipping_mode"], mine["days_scheduled"])]
        options += [(tried[m][key], True, m, d) for m, d in days.items() if m != mine["shipping_mode"]]
        best = min(options)
        assert tuple(r) == (key, mine["shipping_mode"], mine["p_late"], best[2], best[3], best[0])
