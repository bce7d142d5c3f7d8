"""Profiles of the order table used to decide which columns to keep: equal
columns, summaries, missing values, correlations, outliers and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.operators import profile
from shiprisk.sources.tables import ORDER_LINES_SCHEMA, read_table

# Numeric columns compared pairwise for redundant measures.
CORRELATION_COLUMNS = [
    "days_for_shipping_real", "days_for_shipment_scheduled", "benefit_per_order",
    "sales_per_customer", "order_item_discount", "order_item_discount_rate",
    "order_item_profit_ratio", "order_item_quantity", "sales", "product_price",
    "latitude", "longitude",
]

# Numeric columns checked for outliers and drawn as distributions.
DISTRIBUTION_COLUMNS = [
    "days_for_shipment_scheduled", "benefit_per_order", "order_item_discount_rate",
    "order_item_profit_ratio", "order_item_quantity", "sales", "product_price",
]


def _orders(spark, base):
    return read_table(spark, base, "order_lines")


def identical_columns(spark: SparkSession, base: str) -> DataFrame:
    """Column pairs holding the same text value on every row."""
    return profile.identical_columns(_orders(spark, base))


def describe_columns(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, stddev, min and max for every numeric and text column."""
    return profile.describe_columns(_orders(spark, base))


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the order table; NaN and empty text count as
    values."""
    return profile.null_counts(_orders(spark, base))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every ordered pair of twelve numeric columns over
    pairwise-complete rows, to spot redundant measures."""
    return profile.correlation_matrix(_orders(spark, base), CORRELATION_COLUMNS)


def iqr_fences(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """Approximate quartiles and k·IQR fences for the distribution columns."""
    return profile.approx_fences(_orders(spark, base), DISTRIBUTION_COLUMNS, k)


def outlier_counts(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """Rows outside the fences per column, nothing removed."""
    orders = _orders(spark, base)
    return profile.outlier_counts(orders, profile.approx_fences(orders, DISTRIBUTION_COLUMNS, k))


def outlier_rows(spark: SparkSession, base: str, column: str = "sales", k: float = 1.5) -> DataFrame:
    """Order rows whose ``column`` lies strictly outside its fences. The two
    fences are a one-row aggregate; as literals they filter the scan directly."""
    orders = _orders(spark, base)
    f = profile.approx_fences(orders, [column], k).first()
    lower, upper = F.lit(f["lower"]).cast("double"), F.lit(f["upper"]).cast("double")
    v = F.col(column)
    return orders.where(v.isNotNull() & profile.outside(v, lower, upper)).select(
        "order_item_id", column, lower.alias("lower"), upper.alias("upper"))


def _counts(spark, base):
    return profile.value_counts(_orders(spark, base), DISTRIBUTION_COLUMNS)


def histogram_bins(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histogram counts (automatic width) for the distribution columns,
    empty bins included."""
    return profile.histogram(_counts(spark, base))


def density_curve(spark: SparkSession, base: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` from min to max for each
    distribution column."""
    return profile.density_curve(_counts(spark, base), points)


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures for each distribution column: interpolated quartiles,
    whiskers and the number of points beyond them."""
    return profile.box_stats(_counts(spark, base))


# SQL stating the exact profiles ----------------------------------------------

def _not_nan_sql(c: str) -> str:
    # Through text, so that no file statistics can fold the NaN test away.
    return f"NOT isnan({c}::VARCHAR::DOUBLE)"


def _values_sql(cols: list[str]) -> str:
    parts = [f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS value FROM order_lines "
             f"WHERE {c} IS NOT NULL AND {_not_nan_sql(c)}" for c in cols]
    return " UNION ALL ".join(parts)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS \"column\", count(*) - count({f.name}) AS n_null FROM order_lines"
    for f in ORDER_LINES_SCHEMA.fields)

BOX_STATS_SQL = f"""
WITH v AS ({_values_sql(DISTRIBUTION_COLUMNS)}),
q AS (SELECT "column", count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY "column")
SELECT q."column", q.n, q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_fliers
FROM q JOIN v USING ("column") GROUP BY q."column", q.n, q1, median, q3
"""

HISTOGRAM_BINS_SQL = f"""
WITH v AS ({_values_sql(DISTRIBUTION_COLUMNS)}),
s AS (SELECT "column", count(*) AS n, min(value) AS lo, max(value) AS hi,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM v GROUP BY "column"),
w AS (SELECT *, (hi - lo) / (log2(n) + 1) AS sturges, 2 * iqr * pow(n, -1.0 / 3) AS fd FROM s),
p AS (SELECT "column", lo, hi,
        CASE WHEN hi = lo THEN 1 ELSE ceil((hi - lo) / CASE WHEN fd > 0 THEN least(fd, sturges) ELSE sturges END) END::INTEGER AS bins
      FROM w),
p2 AS (SELECT "column", bins, CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS start,
              CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / bins END AS width FROM p),
b AS (SELECT "column", least(floor((value - start) / width)::INTEGER, bins - 1) AS bin, count(*) AS n
      FROM v JOIN p2 USING ("column") GROUP BY ALL)
SELECT p2."column", g.bin::INTEGER AS bin, start + g.bin * width AS lo, start + (g.bin + 1) * width AS hi,
  coalesce(b.n, 0) AS n
FROM p2, LATERAL (SELECT unnest(range(0, p2.bins)) AS bin) g
LEFT JOIN b ON b."column" = p2."column" AND b.bin = g.bin
"""

DENSITY_CURVE_SQL = f"""
WITH v AS ({_values_sql(DISTRIBUTION_COLUMNS)}),
s AS (SELECT "column", count(*) AS n, min(value) AS lo, max(value) AS hi, stddev_samp(value) AS sd
      FROM v GROUP BY "column" HAVING count(*) >= 2 AND max(value) > min(value)),
g AS (SELECT "column", n, sd * pow(n, -0.2) AS h, unnest(range(0, 200)) AS point, lo, hi FROM s),
x AS (SELECT "column", n, h, point, lo + (hi - lo) * point / 199.0 AS x FROM g)
SELECT x."column", x.point::INTEGER AS point, x.x,
  sum(exp(-0.5 * ((x.x - v.value) / x.h) * ((x.x - v.value) / x.h))) / sqrt(2 * pi()) / (x.n * x.h) AS density
FROM x JOIN v USING ("column") GROUP BY x."column", x.point, x.x, x.n, x.h
"""


def _corr_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            ok = f"{a} IS NOT NULL AND {b} IS NOT NULL AND {_not_nan_sql(a)} AND {_not_nan_sql(b)}"
            va = f"var_samp({a}::DOUBLE) FILTER (WHERE {ok})"
            vb = f"var_samp({b}::DOUBLE) FILTER (WHERE {ok})"
            cv = f"covar_samp({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {ok})"
            if a == b:
                r = f"CASE WHEN {va} > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN {va} > 0 AND {vb} > 0 THEN "
                     f"greatest(-1.0::DOUBLE, least(1.0::DOUBLE, {cv} / sqrt({va} * {vb}))) END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM order_lines")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql(CORRELATION_COLUMNS)


def _describe_sql(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        c = f.name
        if isinstance(f.dataType, T.StringType):
            parts.append(f"SELECT '{c}' AS \"column\", count({c}) AS n, NULL::DOUBLE AS mean, "
                         f"NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, "
                         f"min({c}) AS min_text, max({c}) AS max_text FROM order_lines")
        elif isinstance(f.dataType, profile.NUMERIC_TYPES):
            parts.append(f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}::DOUBLE) AS mean, "
                         f"stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min_value, "
                         f"max({c}::DOUBLE) AS max_value, NULL AS min_text, NULL AS max_text FROM order_lines")
    return " UNION ALL ".join(parts)


def _identical_sql(names: list[str]) -> str:
    parts = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b FROM order_lines "
                         f"HAVING count(*) FILTER (WHERE {a}::VARCHAR IS DISTINCT FROM {b}::VARCHAR) = 0")
    return " UNION ALL ".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql(ORDER_LINES_SCHEMA)

IDENTICAL_COLUMNS_SQL = _identical_sql([f.name for f in ORDER_LINES_SCHEMA.fields])
