import datetime as dt
import random

import pytest

from shiprisk.operators import monitor


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


T = dt.datetime(2026, 9, 1, 12, 0, 0)
STATS = "doc_id string, shipping_mode string, avg_risk double, avg_distance double, order_count long, batch_time timestamp"


def test_dashboard_kpis_weighted_and_plain(spark):
    df = spark.createDataFrame([("a", "X", 1.0, 10.0, 1, T), ("b", "Y", 0.0, 20.0, 3, T)], STATS)
    r = monitor.dashboard_kpis(df).first()
    assert r["avg_risk_unweighted"] == 0.5 and r["avg_risk_weighted"] == 0.25
    assert r["total_orders"] == 4 and r["risk_text"] == "50.00%" and r["time_text"] == "12:00:00"


def test_recent_stats_total_order_and_cut(spark):
    rows = [(f"d{i:03d}", ["A", None, "B"][i % 3], 0.1, 1.0, 1, T + dt.timedelta(minutes=i // 3))
            for i in range(150)]
    df = spark.createDataFrame(rows, STATS)
    out = monitor.recent_stats(df, 100).orderBy("rank").collect()
    assert len(out) == 100 and out[0]["rank"] == 1
    assert out[0]["batch_time"] == T + dt.timedelta(minutes=49)
    assert [r["shipping_mode"] for r in out[:3]] == ["A", "B", None]
    assert monitor.latest_record(df).first()["doc_id"] == out[0]["doc_id"]


def test_hourly_rollup_drops_retried_writes(spark):
    rows = [("a", "X", 0.5, 10.0, 2, T), ("b", "X", 0.5, 10.0, 2, T), ("c", "X", 1.0, 30.0, 2, T)]
    r = monitor.hourly_rollup(spark.createDataFrame(rows, STATS)).first()
    assert (r["batches"], r["orders"], r["weighted_risk"], r["weighted_distance"]) == (2, 4, 0.75, 20.0)
    dup = monitor.duplicate_writes(spark.createDataFrame(rows, STATS)).first()
    assert dup["copies"] == 2 and dup["first_doc_id"] == "a"
