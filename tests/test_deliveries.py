"""Open orders, returning customers and explained risks against plain readings of what they promise."""

import datetime as dt
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shiprisk.models import forest
from shiprisk.plans import deliveries, explanations, training
from tests.oracle import compare, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reorders_match_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    compare(deliveries.reorders_after_delay(spark, base), duck(base), deliveries.REORDERS_AFTER_DELAY_SQL)


def test_next_order_is_strictly_later(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    orders = [(1, 1, at(1), at(3, 5)), (1, 2, at(3, 5), at(9)), (1, 3, at(3, 6), at(3, 7)), (1, 4, at(8), at(9)), (2, 5, at(9, 1), at(9, 2))]
    got = deliveries.next_order(spark.createDataFrame(orders, "customer_id long, order_id long, placed timestamp, shipped timestamp"))
    assert {r.order_id: r.next for r in got.collect()} == {1: at(3, 6), 2: None, 3: at(8), 4: None, 5: None}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_open_orders_against_a_plain_loop(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    risk = {r.order_item_id: r.p_late for r in training.score_order_lines(spark, base).collect()}
    lines = duck(base).execute("SELECT DISTINCT ON (order_item_id) order_item_id, market, sales, days_for_shipment_scheduled, "
                               "order_date::TIMESTAMP, shipping_date::TIMESTAMP FROM order_lines").fetchall()
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for item, market, sales, days, ordered, shipped in lines:
        midnight = dt.datetime.combine(ordered.date() + dt.timedelta(1), dt.time())
        while midnight <= shipped:
            total = want[midnight.date() - dt.timedelta(1), market]
            for i, x in enumerate((1, ordered + dt.timedelta(days) < midnight, sales, risk[item])):
                total[i] += x
            midnight += dt.timedelta(1)
    got = {(r.day, r.market): [r.open_lines, r.overdue_lines, r.open_sales, r.expected_late]
           for r in deliveries.open_orders_at_risk(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_explained_risks_are_averages_over_all_sequences(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    names = explanations.EXPLAINED
    rows = training.build_training_rows(spark, base)
    typical = explanations.typical_order(rows)
    found = {r.order_item_id: r for r in explanations.explain_order_risk(spark, base).collect()}
    scores = {r.order_item_id: r.p_late for r in training.score_order_lines(spark, base).collect()}
    assert {i: r.p_late for i, r in found.items()} == scores
    assert all(sum(r[f"by_{c}"] for c in names) == pytest.approx(r.p_late - r.typical_p_late, abs=1e-9) for r in found.values())
    some = rows.dropDuplicates(["order_item_id"]).orderBy("order_item_id").limit(5).collect()
    steps = [(r.order_item_id, s, *[r[c] if s >> i & 1 else typical[c] for i, c in enumerate(names)]) for r in some for s in range(32)]
    model = forest.load_model(spark, training.ensure_delay_model(spark, base))
    made = spark.createDataFrame(steps, "item long, s int, days_scheduled int, category_id int, quantity int, shipping_mode string, distance_km double")
    risk = {(r.item, r.s): r.p_late for r in forest.score(model, made.withColumn("label", F.lit(0))).collect()}
    for r in some:
        value = [0.0] * 5
        for order in permutations(range(5)):
            s = 0
            for i in order:
                value[i] += (risk[r.order_item_id, s | 1 << i] - risk[r.order_item_id, s]) / 120
                s |= 1 << i
        assert [found[r.order_item_id][f"by_{c}"] for c in names] == pytest.approx(value, abs=1e-9)
        assert all(found[r.order_item_id][f"by_{c}"] == 0 for c in names if r[c] == typical[c])
