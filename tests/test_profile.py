import math
import random

import numpy as np
import pytest

from shiprisk.operators import profile


def test_null_counts_nan_and_empty_are_values(spark):
    df = spark.createDataFrame([(None, ""), (float("nan"), " "), (1.0, None)], "a double, b string")
    got = {r["column"]: r["n_null"] for r in profile.null_counts(df).collect()}
    assert got == {"a": 1, "b": 1}


def test_identical_columns_text_forms(spark):
    rows = [(1, 1.0, 1, None, None, "x", "x"), (2, 2.0, 2, None, None, "y", "Y"),
            (2, 2.0, 2, None, None, "y", "Y")]
    df = spark.createDataFrame(rows, "i int, d double, j int, n1 string, n2 double, s string, t string")
    pairs = {(r["col_a"], r["col_b"]) for r in profile.identical_columns(df).collect()}
    assert pairs == {("i", "j"), ("n1", "n2")}


def test_identical_columns_single_row_breaks(spark):
    rows = [(k, k if k != 500 else -1) for k in range(1000)]
    df = spark.createDataFrame(rows, "a long, b long")
    assert profile.identical_columns(df).count() == 0


def test_describe_nan_and_text(spark):
    df = spark.createDataFrame([(1.0, "b"), (float("nan"), "A"), (3.0, None)], "x double, s string")
    got = {r["column"]: r for r in profile.describe_columns(df).collect()}
    assert got["x"]["n"] == 3 and math.isnan(got["x"]["mean"]) and math.isnan(got["x"]["max_value"])
    assert got["x"]["min_value"] == 1.0
    assert got["s"]["min_text"] == "A" and got["s"]["max_text"] == "b" and got["s"]["mean"] is None


def test_correlation_constant_and_pairwise(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(200):
        x = rng.random()
        rows.append((x, 2 * x + rng.random() * 0.1, 5.0, None if rng.random() < 0.1 else -x))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(out) == 16
    assert out[("c", "a")] is None and out[("c", "c")] is None and out[("a", "a")] == 1.0
    assert out[("a", "b")] == pytest.approx(out[("b", "a")])
    pairs = [(a, d) for a, _, _, d in rows if d is not None]
    want = np.corrcoef([p[0] for p in pairs], [p[1] for p in pairs])[0, 1]
    assert out[("a", "d")] == pytest.approx(want, abs=1e-9)


def _counts(spark, values, name="v"):
    df = spark.createDataFrame([(v,) for v in values], f"{name} double")
    return profile.value_counts(df, [name])


def test_box_stats_interpolates(spark):
    r = profile.box_stats(_counts(spark, [1.0, 2.0, 3.0, 4.0])).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)
    assert (r["whisker_low"], r["whisker_high"], r["n_fliers"]) == (1.0, 4.0, 0)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 40)) for _ in range(3000)] + [float("nan"), None, 1e6]
    counts = _counts(spark, values)
    r = profile.exact_quantiles(counts, [0.1, 0.25, 0.5, 0.9]).first()
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    want = np.quantile(clean, [0.1, 0.25, 0.5, 0.9])
    assert r["n"] == len(clean)
    assert [r["q_0"], r["q_1"], r["q_2"], r["q_3"]] == pytest.approx(list(want))


def test_histogram_bins_sum_and_edges(spark):
    values = [0.0, 1.0, 1.0, 2.0, 10.0]
    rows = profile.histogram(_counts(spark, values)).orderBy("bin").collect()
    assert sum(r["n"] for r in rows) == 5
    assert rows[-1]["n"] >= 1 and rows[-1]["hi"] == pytest.approx(10.0)
    # Width: the smaller of Sturges (10 / (log2 5 + 1)) and Freedman-Diaconis
    # (2 * IQR * 5^(-1/3), IQR = 2 - 1), then bins = ceil(range / width).
    width = min(10 / (math.log2(5) + 1), 2 * 1.0 * 5 ** (-1 / 3))
    assert len(rows) == math.ceil(10 / width)


def test_histogram_constant_column(spark):
    rows = profile.histogram(_counts(spark, [3.0, 3.0])).collect()
    assert [(r["bin"], r["lo"], r["hi"], r["n"]) for r in rows] == [(0, 2.5, 3.5, 2)]


def test_density_matches_brute_force(spark):
    values = [1.0, 2.0, 2.0, 3.5, 7.0]
    rows = profile.density_curve(_counts(spark, values), points=5).orderBy("point").collect()
    v = np.array(values)
    h = v.std(ddof=1) * len(v) ** (-0.2)
    xs = np.linspace(v.min(), v.max(), 5)
    want = [np.exp(-0.5 * ((x - v) / h) ** 2).sum() / math.sqrt(2 * math.pi) / (len(v) * h) for x in xs]
    assert [r["x"] for r in rows] == pytest.approx(list(xs))
    assert [r["density"] for r in rows] == pytest.approx(want)


def test_density_skips_constant(spark):
    assert profile.density_curve(_counts(spark, [2.0, 2.0])).count() == 0


def test_approx_fences_rank_bound_and_outliers(spark):
    rng = random.Random(3)
    values = [rng.gauss(0, 1) for _ in range(5000)] + [50.0, -50.0]
    df = spark.createDataFrame([(v,) for v in values] + [(float("nan"),), (None,)], "v double")
    f = profile.approx_fences(df, ["v"]).first()
    s = sorted(values)
    n = len(s)
    for q, p in ((f["q1"], 0.25), (f["q3"], 0.75)):
        ranks = [i + 1 for i, x in enumerate(s) if x == q]
        assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n
    assert f["lower"] == f["q1"] - 1.5 * (f["q3"] - f["q1"])
    c = profile.outlier_counts(df, profile.approx_fences(df, ["v"])).first()
    want = sum(1 for x in values if x < c["lower"] or x > c["upper"]) + 1  # the NaN counts above
    assert c["n_outliers"] == want


def test_mismatched_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, None, 2.0), (3, float("nan"), float("nan")), (4, 1.5, 1.25)],
                               "id int, a double, b double")
    ids = sorted(r["id"] for r in profile.mismatched_rows(df, "a", "b", ["id"]).collect())
    assert ids == [2, 4]


def test_cumulative_counts_independent_of_partitioning(spark):
    rng = random.Random(5)
    values = [float(rng.randint(0, 500)) for _ in range(4000)]
    base = _counts(spark, values)
    a = {(r["value"], r["cum_before"]) for r in profile.cumulative_counts(base, 3).collect()}
    b = {(r["value"], r["cum_before"]) for r in profile.cumulative_counts(base.repartition(11), 7).collect()}
    assert a == b
    s = sorted(values)
    for v, before in a:
        assert before == sum(1 for x in s if x < v)
