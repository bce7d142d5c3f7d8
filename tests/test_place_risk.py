"""Past late rates of places: nothing of an order's future may enter its features."""

import datetime as dt
import random

import pytest

from shiprisk.models.place_history import place_history
from shiprisk.operators.running import sums_before
from shiprisk.plans import place_risk
from tests.oracle import compare, duck

T0 = dt.datetime(2026, 1, 1)


def _lines(seed=1, n=400):
    # Made-up lines: one busy city, few distinct times, so that orders and shipments often coincide.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        city, state, country = rng.choice([("Lima", "L", "Peru")] * 5 + [("Lima", None, "Peru"), ("Ica", "L", "Peru"), ("Lima", "L", "Ohio")])
        ordered = T0 + dt.timedelta(days=rng.randrange(20))
        rows.append((i, rng.choice([None, 123]), city, state, country, ordered,
                     ordered + dt.timedelta(days=rng.randrange(6)), rng.randrange(2)))
    return rows + rows[:20]


SCHEMA = ("order_item_id long, order_zipcode int, order_city string, order_state string, order_country string, "
          "order_date timestamp, shipping_date timestamp, late_delivery_risk int")


def _expected(rows):
    own = {r[0]: r for r in rows}.values()
    out = set()
    for r in own:
        state = [h for h in own if h[3:5] == r[3:5] and h[6] < r[5]]
        city = [h for h in state if h[2] == r[2]]
        rate = lambda known: sum(h[7] for h in known) / len(known) if known else None
        out.add((r[0], int(r[1] is None), len(city), rate(city), len(state), rate(state)))
    return out


def test_history_equals_plain_loop(spark):
    rows = _lines()
    got = place_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 400 and set(map(tuple, got)) == _expected(rows)


def test_running_sums_cross_pieces(spark):
    rows = [("a" if i % 3 else None, i, i % 7) for i in range(3000)]
    got = sums_before(spark.createDataFrame(rows, "k string, i int, v int"), ["k"], ["i"], {"v": "before"})
    want, sums = set(), {}
    for k, i, v in rows:
        want.add((k, i, v, sums.get(k, 0)))
        sums[k] = sums.get(k, 0) + v
    assert set(map(tuple, got.collect())) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_features_match_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    compare(place_risk.place_risk_features(spark, base), duck(base), place_risk.PLACE_RISK_FEATURES_SQL)


def test_both_models_share_one_split(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = {r["model"]: r for r in place_risk.train_place_risk_model(spark, base).collect()}
    plain, placed = rows["five_features"], rows["place_risk"]
    assert plain["train_rows"] == placed["train_rows"] and plain["test_rows"] == placed["test_rows"]
    assert plain["train_rows"] + plain["test_rows"] == spark.read.parquet(f"{base}/order_lines.parquet").count()
    assert plain["roc_auc"] > 0.5 and placed["roc_auc"] > 0.5
