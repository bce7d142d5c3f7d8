"""Outcome matching and the compacted hourly table over files that arrive in any order."""

import datetime as dt
import os
import random

import pytest

from shiprisk.models import forest
from shiprisk.streaming import outcomes

T0 = dt.datetime(2026, 3, 20)
MODES = ["Standard Class", "First Class", None, "Same Day"]


def _events(n=60):
    # Made-up orders: (id, ordered, days, category, quantity, mode, km) and (id, shipped, late).
    orders = [(i, T0 + dt.timedelta(hours=i), i % 5, i % 3, 1, MODES[i % 4], 50.0 * (i % 7)) for i in range(n)]
    deliveries = [(i, T0 + dt.timedelta(hours=i, days=i % 30), int(i % 5 < 2 or i % 9 == 0)) for i in range(n)]
    return orders, deliveries


@pytest.fixture(scope="module")
def model(spark):
    orders, deliveries = _events()
    rows = spark.createDataFrame(orders, outcomes.ORDER_EVENTS).join(
        spark.createDataFrame(deliveries, outcomes.DELIVERY_EVENTS).withColumnRenamed("late_delivery_risk", "label"), "order_item_id")
    return forest.train_forest(rows, numTrees=5)


def _arrive(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_outcomes_do_not_depend_on_arrival(spark, model, tmp_out, seed):
    rng = random.Random(seed)
    orders, deliveries = _events()
    waiting, repeats = deliveries[50:], rng.sample(range(50), 10)
    rng.shuffle(orders)
    rng.shuffle(deliveries)

    def run():
        outcomes.run_outcomes(
            model, outcomes.read_event_stream(spark, f"{tmp_out}/orders", outcomes.ORDER_EVENTS, 1),
            outcomes.read_event_stream(spark, f"{tmp_out}/deliveries", outcomes.DELIVERY_EVENTS, 1), f"{tmp_out}/out", f"{tmp_out}/cp")

    _arrive(spark, f"{tmp_out}/orders", orders[:20], outcomes.ORDER_EVENTS)
    _arrive(spark, f"{tmp_out}/deliveries", [d for d in deliveries if d not in waiting], outcomes.DELIVERY_EVENTS)
    run()
    early = spark.read.parquet(f"{tmp_out}/out").count()
    assert 0 < early <= 20
    # After a restart the rest arrives, some of it for the second time.
    _arrive(spark, f"{tmp_out}/orders", orders[15:], outcomes.ORDER_EVENTS)
    _arrive(spark, f"{tmp_out}/deliveries", [d for d in deliveries if d[0] in repeats], outcomes.DELIVERY_EVENTS)
    run()
    run()
    matched = spark.read.parquet(f"{tmp_out}/out")
    assert sorted(r[0] for r in matched.select("order_item_id").collect()) == sorted({d[0] for d in deliveries} - {d[0] for d in waiting})
    scored = {r["order_item_id"]: r["prediction"] for r in
              forest.score(model, spark.createDataFrame(orders, outcomes.ORDER_EVENTS)).collect()}
    assert all(r["prediction"] == scored[r["order_item_id"]] for r in matched.collect())

    groups = {}
    for i, shipped, late in deliveries:
        if (i, shipped, late) not in waiting:
            groups.setdefault((shipped.date().replace(day=1), MODES[i % 4]), []).append((late, scored[i]))
    mean = lambda values: pytest.approx(sum(values) / len(values))
    got = outcomes.monthly_outcomes(spark, f"{tmp_out}/out").collect()
    assert len(got) == len(groups)
    for r in got:
        own = groups[r["month"], r["shipping_mode"]]
        assert (r["deliveries"], r["late_share"], r["predicted_late_share"], r["accuracy"]) == (
            len(own), mean([y for y, _ in own]), mean([p for _, p in own]), mean([y == p for y, p in own]))


def _hours(rows):
    return sorted(map(tuple, rows.collect()), key=str)
