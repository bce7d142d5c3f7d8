"""Approximate and fence-based jobs against exact answers from DuckDB."""

import math

import pytest
from shiprisk.plans import orders, profiling
from shiprisk.plans.geocoding import ENRICHED_ORDERS_SQL
from shiprisk.plans.training import ensure_delay_model
from tests.oracle import duck, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, duck(base)


def test_distance_quantiles_rank_bound(spark, scale):
    base, con = scale
    for r in orders.approx_distance_quantiles_by_mode(spark, base).collect():
        mode = r["shipping_mode"]
        cond = "shipping_mode IS NULL" if mode is None else f"shipping_mode = '{mode}'"
        n = con.execute(f"SELECT count(distance_km) FROM ({ENRICHED_ORDERS_SQL}) e WHERE {cond}").fetchall()[0][0]
        assert r["n"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, p in ((r["p50"], 0.5), (r["p90"], 0.9), (r["p99"], 0.99)):
            below, upto = con.execute(
                f"SELECT count(*) FILTER (WHERE distance_km < {q!r}), count(*) FILTER (WHERE distance_km <= {q!r}) "
                f"FROM ({ENRICHED_ORDERS_SQL}) e WHERE {cond} AND distance_km IS NOT NULL").fetchall()[0]
            target = math.ceil(p * n)
            assert below + 1 - 0.01 * n <= target <= upto + 0.01 * n


def test_distinct_places_within_five_percent(spark, scale):
    base, con = scale
    exact = {r[0]: r[1:] for r in con.execute(
        "SELECT market, count(*), count(DISTINCT order_city || ', ' || order_state || ', ' || order_country), "
        "count(DISTINCT customer_id) FROM order_lines GROUP BY market").fetchall()}
    got = orders.approx_distinct_places_by_market(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, places, customers = exact[r["market"]]
        assert r["rows"] == rows
        assert abs(r["places"] - places) <= 0.05 * places
        assert abs(r["customers"] - customers) <= 0.05 * customers


def test_outliers_are_exact_for_their_fences(spark, scale):
    base, con = scale
    for r in profiling.outlier_counts(spark, base).collect():
        c = r["column"]
        want = con.execute(
            f"SELECT count(*) FROM order_lines WHERE {c} IS NOT NULL AND "
            f"(isnan({c}::VARCHAR::DOUBLE) OR {c} < {r['lower']!r} OR {c} > {r['upper']!r})").fetchall()[0][0]
        assert r["n_outliers"] == want
    rows = profiling.outlier_rows(spark, base)
    f = rows.select("lower", "upper").distinct().collect()
    assert len(f) <= 1
    if f:
        lo, hi = f[0]
        want = con.execute(f"SELECT order_item_id, sales FROM order_lines WHERE sales < {lo!r} OR sales > {hi!r}").fetchall()
        assert rows_of(rows.select("order_item_id", "sales").collect()) == rows_of(want)
