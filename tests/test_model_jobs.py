"""Laws of the model jobs on the smallest tables."""

import duckdb
import pytest
from shiprisk.plans import profiling, training


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_holdout_by_mode_laws(spark, base):
    rows = training.holdout_metrics_by_mode(spark, base).collect()
    metrics = training.train_delay_model(spark, base).first()
    assert sum(r["rows"] for r in rows) == metrics["test_rows"]
    for r in rows:
        for k in ("actual_late_share", "predicted_late_share", "accuracy"):
            assert 0.0 <= r[k] <= 1.0


def test_model_reload_consistency(spark, base):
    r = training.model_reload_consistency(spark, base).first()
    assert r["rows_differ"] == 0 and r["rows_scored"] > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fences_meet_the_rank_bound(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{base}/order_lines.parquet')")
    for r in profiling.iqr_fences(spark, base).collect():
        c = r["column"]
        ok = f"{c} IS NOT NULL AND NOT isnan({c}::VARCHAR::DOUBLE)"
        n = con.execute(f"SELECT count(*) FROM order_lines WHERE {ok}").fetchall()[0][0]
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            below, upto = con.execute(
                f"SELECT count(*) FILTER (WHERE {c} < {q!r}), count(*) FILTER (WHERE {c} <= {q!r}) "
                f"FROM order_lines WHERE {ok}").fetchall()[0]
            target = -(-p * n // 1)
            # Ranks held by the value q are below+1 .. upto; one must lie near the target.
            assert below + 1 - 0.01 * n <= target <= upto + 0.01 * n
        assert r["lower"] == r["q1"] - 1.5 * r["iqr"] and r["upper"] == r["q3"] + 1.5 * r["iqr"]


def test_train_summary(spark, base):
    r = training.train_delay_model(spark, base).first()
    n = spark.read.parquet(f"{base}/order_lines.parquet").count()
    assert r["train_rows"] + r["test_rows"] == n
    assert all(0 <= r[k] <= 1 for k in ("roc_auc", "accuracy", "weighted_precision", "weighted_recall", "f1"))


def test_predicted_late_share_counts_every_line(spark, base):
    scored = training.score_order_lines(spark, base).agg({"prediction": "sum", "*": "count"}).first()
    rows = training.predicted_late_by_mode(spark, base).collect()
    assert sum(r["order_count"] for r in rows) == scored["count(1)"]
    assert round(sum(r["avg_risk"] * r["order_count"] for r in rows)) == scored["sum(prediction)"]
