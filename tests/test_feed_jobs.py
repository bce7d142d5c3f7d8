"""Feed jobs checked against plain-Python readings of the same lines."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from shiprisk.functions.feed import ISO_DATETIME_PATTERN, ORDER_FIELDS, parse_orders
from shiprisk.plans import feed
from shiprisk.sources.tables import ORDER_LINES_SCHEMA

NUMBER_KINDS = {"int": (int,), "double": (int, float)}


def _field_ok(value, kind):
    if kind in ("string", "timestamp"):
        if not isinstance(value, str):
            return False
        if kind == "string":
            return True
        if re.match(ISO_DATETIME_PATTERN, value) is None:
            return False
        try:
            dt.datetime.fromisoformat(value)
        except ValueError:
            return False
        return True
    if isinstance(value, bool):
        return False
    if kind == "int":
        return isinstance(value, int) and -2**31 <= value < 2**31
    return isinstance(value, NUMBER_KINDS[kind])


def _expected_reason(text):
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    for wire, _, kind in ORDER_FIELDS:
        if wire in obj and obj[wire] is not None and not _field_ok(obj[wire], kind):
            return "bad_field"
    return None


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_rejects_match_python_reading(spark, base):
    rows = pq.read_table(f"{base}/order_feed.parquet", columns=["feed_offset", "value"]).to_pylist()
    want = {}
    for r in rows:
        reason = _expected_reason(r["value"])
        if reason:
            want[r["feed_offset"]] = reason
    got = {r["feed_offset"]: r["reason"] for r in feed.feed_rejects(spark, base).collect()}
    assert got == want


def test_json_lines_round_trip(spark, base):
    lines = feed.export_orders_json_lines(spark, base)
    orders = feed.feed_orders(spark, base)
    assert lines.count() == orders.count() == lines.select("feed_offset").distinct().count()
    again = lines.select("feed_offset", parse_orders("line").alias("p")).select("feed_offset", "p.*")
    cols = ["feed_offset"] + feed.PARSED_COLUMNS
    a = again.select(*cols).exceptAll(orders.select(*cols))
    b = orders.select(*cols).exceptAll(again.select(*cols))
    assert a.count() == 0 and b.count() == 0


def test_replay_dedup_is_idempotent(spark, base):
    once = feed.feed_replay_dedup(spark, base)
    twice = feed.collapse_replays(once)
    assert once.count() == twice.count() == once.select("feed_offset").distinct().count()


def test_ingest_quarantines_bad_lines(spark, tmp_out, data_dir):
    # A made-up export: a good line, a line with text in a number column, and
    # a line with too few fields.
    names = [f.name for f in ORDER_LINES_SCHEMA.fields]
    good = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet").limit(1)
    good.write.mode("overwrite").options(header="true", nullValue="", emptyValue='""',
                                         timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                         ignoreLeadingWhiteSpace="false",
                                         ignoreTrailingWhiteSpace="false").csv(f"{tmp_out}/csv")
    bad1 = ",".join(["x"] * len(names))
    bad2 = "1,2,3"
    with open(f"{tmp_out}/csv/part-bad.csv", "w") as fh:
        fh.write(",".join(names) + "\n" + bad1 + "\n" + bad2 + "\n")
    table = feed.load_order_export(spark, f"{tmp_out}/csv", f"{tmp_out}/out")
    assert table.count() == 1
    rejects = spark.read.parquet(f"{tmp_out}/out/rejects").collect()
    assert sorted((r["line_number"], r["line"]) for r in rejects) == [(2, bad1), (3, bad2)]
    assert all(r["file"].endswith("part-bad.csv") for r in rejects)
    assert table.schema == ORDER_LINES_SCHEMA or [f.name for f in table.schema] == names
