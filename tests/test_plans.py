"""Physical plans: native expressions only, pruned scans, bounded windows."""

import re

import pytest

from shiprisk.plans import feed, geocoding, monitoring, orders, profiling, training


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [orders.late_share_by_mode, orders.route_late_rates, orders.top_late_destinations,
        orders.category_late_rates, geocoding.enrich_order_distances, geocoding.geocode_coverage,
        profiling.null_counts, profiling.correlation_matrix, feed.parse_order_feed,
        feed.feed_market_mode_mix, monitoring.recent_stats, training.rule_score_roc_auc,
        training.keyed_train_test_split]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(orders.late_share_by_mode(spark, f"{data_dir}/sf0.001"))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    order_scan = [s for s in scans if "late_delivery_risk" in s][0]
    assert "customer_email" not in order_scan and "product_image" not in order_scan
    assert len(order_scan.split(",")) == 7
    assert "BroadcastHashJoin" in plan


def test_outlier_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(profiling.outlier_rows(spark, f"{data_dir}/sf0.001"))
    assert "DataFilters: [isnotnull(sales" in plan


def test_dashboard_window_is_a_top_k(spark, data_dir):
    plan = _plan(monitoring.risk_by_mode(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan or "limit=100" in plan.replace(" ", "")


def test_order_level_windows_are_partitioned(spark, data_dir):
    for job in (orders.late_share_by_mode, orders.route_late_rates, feed.feed_event_lag,
                training.rule_risk_verdicts):
        plan = _plan(job(spark, f"{data_dir}/sf0.001"))
        assert "Window [" not in plan
