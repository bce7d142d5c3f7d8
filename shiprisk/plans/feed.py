"""Batch views of the raw order feed: parsing, rejects, replay collapse,
export and arrival statistics. Replayed lines repeat a whole row, so a feed
position is counted once by keeping one row per feed_offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.functions.feed import ORDER_FIELDS, to_json_line, with_malformed_count, with_order_fields
from shiprisk.session import run_dir
from shiprisk.sources import files
from shiprisk.sources.tables import ORDER_LINES_SCHEMA, read_table

PARSED_COLUMNS = [name for _, name, _ in ORDER_FIELDS]


def _feed(spark, base):
    return read_table(spark, base, "order_feed")


def parse_lines(lines: DataFrame) -> DataFrame:
    """(feed_offset, received_at, is_json, eight typed fields) per line."""
    return with_order_fields(lines.select("feed_offset", "received_at", "value")).drop("value")


def collapse_replays(lines: DataFrame) -> DataFrame:
    """One row per feed_offset. Replays are whole-row copies, so any row of a
    position represents it; the aggregation combines map-side."""
    rest = [c for c in lines.columns if c != "feed_offset"]
    return lines.groupBy("feed_offset").agg(*[F.first(c).alias(c) for c in rest]) \
        .select(*lines.columns)


# The feed parse stated in DuckDB SQL, shared by the SQL of the feed jobs.
def _json_field_sql(wire: str, kind: str) -> str:
    path = f"'$.\"{wire}\"'"
    t = f"json_type(value, {path})"
    if kind == "int":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, {path}) AS INTEGER) END")
    if kind == "double":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(value, {path})::DOUBLE END")
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(value, {path}) END"
    s = f"json_extract_string(value, {path})"
    iso = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$'"
    return (f"CASE WHEN {t} = 'VARCHAR' AND regexp_matches({s}, {iso}) THEN "
            f"CASE WHEN regexp_matches({s}, '(Z|[+-]\\d{{2}}:?\\d{{2}})$') THEN TRY_CAST({s} AS TIMESTAMPTZ) "
            f"ELSE TRY_CAST({s} AS TIMESTAMP) AT TIME ZONE 'UTC' END END")


PARSED_FEED_SQL = "SELECT feed_offset, received_at, coalesce(json_type(value) = 'OBJECT', false) AS is_json, " + ", ".join(
    f"CASE WHEN json_type(value) = 'OBJECT' THEN {_json_field_sql(w, k)} END AS {n}"
    for w, n, k in ORDER_FIELDS) + (", raw AS value FROM (SELECT feed_offset, received_at, value AS raw, "
                                 "CASE WHEN json_valid(value) THEN value END AS value FROM order_feed) f")

PARSE_ORDER_FEED_SQL = f"SELECT feed_offset, received_at, is_json, {', '.join(PARSED_COLUMNS)} FROM ({PARSED_FEED_SQL}) p"

# One row per feed position whose line is a JSON object.
FEED_ORDERS_SQL = f"SELECT DISTINCT ON (feed_offset) * FROM ({PARSED_FEED_SQL}) p WHERE is_json"


def parse_order_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row (replays kept) parsed into the eight typed fields."""
    return parse_lines(_feed(spark, base))


def feed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Parsed orders, one per feed position whose line is a JSON object.

    Lines are parsed before replays are collapsed, so the shuffle on
    feed_offset moves the typed fields rather than the raw (possibly long)
    text; replays are whole-row copies, so either order gives the same rows.
    """
    return collapse_replays(parse_lines(_feed(spark, base)).where("is_json"))


def _bad_field_sql(wire: str, name: str) -> str:
    path = f"'$.\"{wire}\"'"
    return (f"(json_type(value, {path}) IS NOT NULL AND json_type(value, {path}) <> 'NULL' "
            f"AND {name} IS NULL)")


FEED_REJECTS_SQL = f"""
SELECT feed_offset, received_at, value, CASE WHEN NOT is_json THEN 'not_json' ELSE 'bad_field' END AS reason
FROM (SELECT DISTINCT ON (feed_offset) * FROM ({PARSED_FEED_SQL}) p) t
WHERE NOT is_json OR (CASE WHEN is_json THEN ({' OR '.join(_bad_field_sql(w, n) for w, n, _ in ORDER_FIELDS)}) END)
"""


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Lines that cannot be scored as sent, with reason not_json or bad_field."""
    parsed = with_malformed_count(with_order_fields(lines.select("feed_offset", "received_at", "value")))
    reason = F.when(~F.col("is_json"), F.lit("not_json")).when(F.col("n_malformed") > 0, F.lit("bad_field"))
    return parsed.select("feed_offset", "received_at", "value", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def feed_rejects(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine unusable lines (one row per feed position) into a rejects
    table and return it."""
    out_dir = out_dir or run_dir(spark, "feed_rejects")
    # Only rejects are shuffled to collapse their replays, not the text of the whole feed.
    rejects = collapse_replays(reject_reasons(_feed(spark, base)))
    rejects.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


FEED_REPLAY_DEDUP_SQL = """
SELECT feed_offset, any_value(received_at) AS received_at, any_value(value) AS value, count(*) AS n_copies
FROM order_feed GROUP BY feed_offset
"""


def feed_replay_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per feed position with the number of copies received."""
    return _feed(spark, base).groupBy("feed_offset").agg(
        F.first("received_at").alias("received_at"), F.first("value").alias("value"),
        F.count(F.lit(1)).alias("n_copies"))


def export_orders_json_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write parsed feed orders as JSON lines and read them back, keyed by
    feed position.

    Each file line is one order in the feed's own format: the eight original
    field names, only non-NULL fields, the time as zone-less ISO-8601 UTC text;
    a stream can read the files as they are. Positions are not in the files, so
    the lines read back are matched to them by text, equal lines in any order.
    """
    out_dir = out_dir or run_dir(spark, "orders_json")
    orders = feed_orders(spark, base).select("feed_offset", to_json_line(*PARSED_COLUMNS).alias("line"))
    files.write_json_lines(orders.select(F.col("line").alias("value")), out_dir)
    back = files.read_lines(spark, out_dir).withColumnRenamed("value", "line")
    nth = F.row_number().over(Window.partitionBy("line").orderBy(F.lit(0)))
    return orders.withColumn("nth", nth).join(back.withColumn("nth", nth), ["line", "nth"]).select("feed_offset", "line")


FEED_EVENT_LAG_SQL = f"""
WITH f AS (SELECT DISTINCT ON (feed_offset) feed_offset, received_at, order_ts FROM ({PARSED_FEED_SQL}) p),
l AS (SELECT received_at, order_ts, (epoch_us(received_at) - epoch_us(order_ts)) / 1e6 AS lag FROM f)
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS lines, count(order_ts) AS lines_with_ts,
  count(*) FILTER (WHERE lag > 60) AS late_lines, count(*) FILTER (WHERE lag < 0) AS early_lines,
  max(lag) AS max_lag_seconds
FROM l GROUP BY 1
"""


def feed_event_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival day: lines, lines with an event time, and how far event
    time runs behind arrival (seconds)."""
    p = collapse_replays(parse_lines(_feed(spark, base)).select("feed_offset", "received_at", "order_ts"))
    lag = (F.unix_micros("received_at") - F.unix_micros("order_ts")) / F.lit(1e6)
    return p.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("order_ts").alias("lines_with_ts"),
        F.count_if(lag > 60).alias("late_lines"), F.count_if(lag < 0).alias("early_lines"),
        F.max(lag).alias("max_lag_seconds"))


FEED_MARKET_MODE_MIX_SQL = f"""
SELECT market, shipping_mode, count(*) AS orders,
  count(*) / sum(count(*)) OVER (PARTITION BY market) AS share_of_market
FROM ({FEED_ORDERS_SQL}) o GROUP BY market, shipping_mode
"""


def feed_market_mode_mix(spark: SparkSession, base: str) -> DataFrame:
    """Orders and share within the market per (market, mode)."""
    g = feed_orders(spark, base).groupBy("market", "shipping_mode").agg(F.count(F.lit(1)).alias("orders"))
    # The window runs over the grouped (market, mode) rows, not over orders.
    w = Window.partitionBy("market")
    return g.withColumn("share_of_market", F.col("orders") / F.sum("orders").over(w))


def ingest_order_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load an order-item CSV export with the declared schema, divert lines
    that do not fit to a rejects table, and write the typed Parquet table.

    The export is made from the order table itself (header CSV, text quoted,
    NULL as an empty field), so the loaded table must equal the source.
    """
    out_dir = out_dir or run_dir(spark, "order_export")
    files.write_csv(read_table(spark, base, "order_lines"), f"{out_dir}/csv")
    return load_order_export(spark, f"{out_dir}/csv", out_dir)


def load_order_export(spark: SparkSession, csv_path: str, out_dir: str, escaped_breaks: bool = True) -> DataFrame:
    """Typed order table from a header CSV export; bad lines go to ``rejects``
    with their file and line number.

    Two scans of the text, one per output, rather than caching the whole
    export. Both scans parse every field, so short and long lines are caught.
    Turn ``escaped_breaks`` off for exports that hold backslashes as they are.
    """
    files.csv_rejects(spark, csv_path, ORDER_LINES_SCHEMA, f"{out_dir}/line_counts") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejects")
    rows = files.read_csv(spark, csv_path, ORDER_LINES_SCHEMA, rejects_col="_corrupt", escaped_breaks=escaped_breaks)
    rows.where(F.col("_corrupt").isNull()).drop("_corrupt") \
        .write.mode("overwrite").parquet(f"{out_dir}/table")
    return spark.read.parquet(f"{out_dir}/table")


INGEST_ORDER_EXPORT_SQL = "SELECT * FROM order_lines"


FEED_RATE_BY_MINUTE_SQL = f"""
WITH f AS (SELECT DISTINCT ON (feed_offset) feed_offset, received_at FROM order_feed),
r AS (SELECT feed_offset FROM ({FEED_REJECTS_SQL}) x)
SELECT date_trunc('minute', received_at) AS minute, count(*) AS lines,
  count(r.feed_offset) AS rejected, count(r.feed_offset) / count(*) AS rejected_share
FROM f LEFT JOIN r USING (feed_offset) GROUP BY 1
"""


def feed_rate_by_minute(spark: SparkSession, base: str) -> DataFrame:
    """Feed positions received per UTC minute and the share of them that would
    be quarantined, to size triggers and notice a silent or broken source."""
    lines = _feed(spark, base).select("feed_offset", "received_at", "value")
    bad = ~F.col("is_json") | (F.col("n_malformed") > 0)
    positions = collapse_replays(with_malformed_count(with_order_fields(lines)).select(
        "feed_offset", F.date_trunc("minute", "received_at").alias("minute"), bad.alias("bad")))
    g = positions.groupBy("minute").agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("rejected"))
    return g.withColumn("rejected_share", F.col("rejected") / F.col("lines"))
