"""Profiling of wide tables: every profile is one or two scans, whatever the
number of columns, and returns a table (never prints or plots).

Order statistics are exact where the definition asks for interpolated
quartiles: values are first reduced to (column, value, count) by a combining
aggregation, then ranked with a range-partitioned running count, so neither a
hot value nor a large column is gathered into one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.session import shared_root

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _is_numeric(dt) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def _unpivot_one_row(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


# --- counts and summaries ---------------------------------------------------

def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column, n_null) for every column, from one aggregate; NaN and empty
    text are values."""
    cols = cols or df.columns
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    return _unpivot_one_row(one, [F.struct(F.lit(c).alias("column"),
                                           F.col(f"_n{i}").cast("long").alias("n_null"))
                                  for i, c in enumerate(cols)])


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of numeric and text columns. A
    NaN makes mean and stddev NaN and sorts above every number; text extremes
    follow code-point order. Numeric and text columns are summarised by two
    separate aggregations, so the numeric one stays a hash aggregate."""
    fields = [f for f in df.schema.fields if (cols is None or f.name in cols)
              and (_is_numeric(f.dataType) or isinstance(f.dataType, T.StringType))]
    numeric = [f.name for f in fields if _is_numeric(f.dataType)]
    text = [f.name for f in fields if not _is_numeric(f.dataType)]
    parts = []
    if numeric:
        # Numeric columns as (column, value) rows: one narrow aggregate with a
        # group per column, which stays in generated code however many
        # columns there are.
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("column"), F.col(f"`{name}`").cast("double").alias("v"))
            for name in numeric])))
        found = long.groupBy("column").agg(
            F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
            F.min("v").alias("min_value"), F.max("v").alias("max_value"))
        names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, numeric))).alias("column"))
        parts.append(names.join(found, "column", "left").select(  # an empty table has its columns too
            "column", F.coalesce("n", F.lit(0)).alias("n"), "mean", "stddev", "min_value", "max_value",
            F.lit(None).cast("string").alias("min_text"), F.lit(None).cast("string").alias("max_text")))
    if text:
        aggs, structs = [], []
        for i, name in enumerate(text):
            c = F.col(f"`{name}`")
            aggs += [F.count(c).alias(f"_c{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
            structs.append(F.struct(
                F.lit(name).alias("column"), F.col(f"_c{i}").cast("long").alias("n"),
                F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("stddev"),
                F.lit(None).cast("double").alias("min_value"),
                F.lit(None).cast("double").alias("max_value"),
                F.col(f"_lo{i}").alias("min_text"), F.col(f"_hi{i}").alias("max_text")))
        parts.append(_unpivot_one_row(df.agg(*aggs), structs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mismatch(a: str, b: str) -> Column:
    """True when exactly one side is NULL or the text forms differ."""
    return ~F.col(f"`{a}`").cast("string").eqNullSafe(F.col(f"`{b}`").cast("string"))


def mismatched_rows(df: DataFrame, a: str, b: str, keep: list[str]) -> DataFrame:
    return df.where(mismatch(a, b)).select(
        *keep, F.col(f"`{a}`").cast("string").alias("a_text"),
        F.col(f"`{b}`").cast("string").alias("b_text"))


def identical_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pairs (col_a, col_b), col_a first in table order, that agree on every row.

    Pass 1 fingerprints each column's text form (NULL count and two order-free
    hash sums); only pairs with equal fingerprints can be identical. Pass 2
    confirms those pairs row by row in a single aggregate.
    """
    cols = cols or df.columns
    spark = df.sparkSession
    text = {c: F.col(f"`{c}`").cast("string") for c in cols}
    # Fingerprints come from one narrow aggregation over (column, text) rows,
    # one group per column; the result has one small row per column.
    long = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("ci"), text[c].alias("t"))
                                         for i, c in enumerate(cols)])))
    h = F.xxhash64("t")
    fp = long.groupBy("ci").agg(F.count_if(F.col("t").isNull()).alias("nulls"),
                                F.bit_xor(h).alias("x"),
                                F.sum(F.when(F.col("t").isNotNull(), F.pmod(h, F.lit(1_000_003))))
                                .alias("s")).collect()
    by_index = {r["ci"]: (r["nulls"], r["x"], r["s"]) for r in fp}
    keys = {c: by_index.get(i, (0, 0, None)) for i, c in enumerate(cols)}
    candidates = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:] if keys[a] == keys[b]]
    schema = "col_a string, col_b string"
    if not candidates:
        return spark.createDataFrame([], schema)
    checks = [F.count_if(~text[a].eqNullSafe(text[b])).alias(f"_m{k}")
              for k, (a, b) in enumerate(candidates)]
    one = df.agg(*checks)
    pairs = _unpivot_one_row(one, [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                            F.col(f"_m{k}").alias("bad"))
                                   for k, (a, b) in enumerate(candidates)])
    return pairs.where(F.col("bad") == 0).select("col_a", "col_b")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, over pairwise-complete rows (both
    values non-NULL and not NaN). NULL when fewer than two such rows remain or
    a side has zero variance on them.

    One scan: rows are grouped by which columns are usable (a bitmask, at
    most 2^len(cols) groups and in practice a handful), and each group keeps
    its count, means, extremes and co-moments from Spark's mergeable
    aggregates. A pair's statistics then combine the groups whose mask holds
    both columns (the parallel-variance combination), so rows missing one
    value drop out of exactly the pairs that need it.
    """
    k = len(cols)
    valid = [F.col(f"`{c}`").isNotNull() & ~F.isnan(F.col(f"`{c}`")) for c in cols]
    x = [F.when(v, F.col(f"`{c}`").cast("double")) for c, v in zip(cols, valid)]
    mask = F.lit(0)
    for i, v in enumerate(valid):
        mask = mask + F.when(v, F.lit(1 << i)).otherwise(F.lit(0))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        aggs += [F.avg(x[i]).alias(f"m{i}"), F.min(x[i]).alias(f"lo{i}"), F.max(x[i]).alias(f"hi{i}")]
        aggs += [F.coalesce(F.covar_samp(x[i], x[j]), F.lit(0.0)).alias(f"c{i}_{j}") for j in range(i, k)]
    by_mask = df.groupBy(mask.alias("mask")).agg(*aggs)
    # One row per (mask, pair) with both columns usable: a bounded table.
    pair_rows = []
    for i in range(k):
        for j in range(i, k):
            bits = (1 << i) | (1 << j)
            pair_rows.append(F.when(F.col("mask").bitwiseAND(F.lit(bits)) == F.lit(bits), F.struct(
                F.lit(i).alias("i"), F.lit(j).alias("j"), F.col("n").alias("nk"),
                F.col(f"m{i}").alias("ma"), F.col(f"m{j}").alias("mb"),
                (F.col(f"c{i}_{j}") * (F.col("n") - 1)).alias("cab"),
                (F.col(f"c{i}_{i}") * (F.col("n") - 1)).alias("caa"),
                (F.col(f"c{j}_{j}") * (F.col("n") - 1)).alias("cbb"),
                F.col(f"lo{i}").alias("loa"), F.col(f"hi{i}").alias("hia"),
                F.col(f"lo{j}").alias("lob"), F.col(f"hi{j}").alias("hib"))))
    pairs = by_mask.select(F.explode(F.array_compact(F.array(*pair_rows))).alias("p")).select("p.*")
    centre = pairs.groupBy("i", "j").agg(
        F.sum("nk").alias("n"),
        (F.sum(F.col("nk") * F.col("ma")) / F.sum("nk")).alias("ga"),
        (F.sum(F.col("nk") * F.col("mb")) / F.sum("nk")).alias("gb"),
        F.min("loa").alias("loa"), F.max("hia").alias("hia"),
        F.min("lob").alias("lob"), F.max("hib").alias("hib"))
    da, db = F.col("ma") - F.col("ga"), F.col("mb") - F.col("gb")
    moments = pairs.select("i", "j", "nk", "ma", "mb", "cab", "caa", "cbb")
    tot = moments.join(centre, ["i", "j"]).groupBy("i", "j", "n", "loa", "hia", "lob", "hib").agg(
        F.sum(F.col("cab") + F.col("nk") * da * db).alias("cab"),
        F.sum(F.col("caa") + F.col("nk") * da * da).alias("caa"),
        F.sum(F.col("cbb") + F.col("nk") * db * db).alias("cbb"))
    spread = (F.col("n") >= 2) & (F.col("hia") > F.col("loa")) & (F.col("hib") > F.col("lob"))
    r = F.when(spread & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        spread, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cab") / F.sqrt(F.col("caa") * F.col("cbb")))))
    tot = tot.select("i", "j", r.alias("r"))
    names = F.array(*[F.lit(c) for c in cols])
    both_ways = tot.select(F.explode(F.array(
        F.struct(F.col("i").alias("a"), F.col("j").alias("b"), "r"),
        F.struct(F.col("j").alias("a"), F.col("i").alias("b"), "r"))).alias("x")).select("x.*").distinct()
    # Pairs never complete on any row still get a row, with NULL r.
    grid = df.sparkSession.range(k * k).select((F.col("id") / k).cast("int").alias("a"),
                                                 (F.col("id") % k).cast("int").alias("b"))
    out = grid.join(both_ways, ["a", "b"], "left")
    return out.select(F.get(names, F.col("a")).alias("col_a"), F.get(names, F.col("b")).alias("col_b"),
                      F.col("r").cast("double").alias("r"))


# --- value distributions ------------------------------------------------------

def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) for the non-NULL, non-NaN values of ``cols``, as double."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
        for c in cols])))
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(df: DataFrame, cols: list[str], num_partitions: int | None = None) -> DataFrame:
    """(column, value, cnt, part): repeated values combined map-side, so a value that
    fills a third of the table becomes one row. The counts are stored once, in
    ranges of (column, value) numbered by ``part``, for every later step to use."""
    shared_root(df.sparkSession)
    counts = long_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    by = [num_partitions] if num_partitions else []
    return counts.repartitionByRange(*by, "column", "value").withColumn("part", F.spark_partition_id()).checkpoint()


def cumulative_counts(counts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_before`` (rows with a smaller value in the same column) to a
    (column, value, cnt) table, via range partitioning and per-partition
    offsets rather than a single ordered window. The partitioned rows are
    checkpointed so that every later use sees the same partition ids."""
    shared_root(counts.sparkSession)
    by = [num_partitions] if num_partitions else []
    ranged = (counts.repartitionByRange(*by, "column", "value")
                    .withColumn("_pid", F.spark_partition_id())
                    .checkpoint(eager=True))
    w = (Window.partitionBy("_pid", "column").orderBy("value")
         .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_before", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
    totals = local.groupBy("_pid", "column").agg(F.sum("cnt").alias("_tot"))
    # One row per (partition, column): a bounded table.
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(
        Window.partitionBy("column").orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_pid", "column", "_off")), ["_pid", "column"])
    return out.select(*counts.columns, (F.col("_off") + F.col("_before")).alias("cum_before"))


def exact_quantiles(counts: DataFrame, probs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles (position p·(n−1) of the sorted values)
    per column of ``value_counts``: (column, n, q_0, q_1, ...). The totals of the
    ranges tell which of them hold a wanted rank; only those are counted through."""
    # One row per column and range: small.
    totals = counts.groupBy("column", "part").agg(F.sum("cnt").alias("rows"))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = totals.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    sizes = totals.groupBy("column").agg(F.sum("rows").alias("n"))
    # Target ranks: for each p the two neighbouring 0-based positions.
    targets = sizes.select("column", "n", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("qi", "p")) \
        .withColumn("pos", F.col("p") * (F.col("n") - 1)).withColumn("k_lo", F.floor("pos"))
    ends = targets.select("column", "qi", "pos", "k_lo",
                          F.explode(F.array_distinct(F.array("k_lo", F.ceil("pos")))).alias("k"))
    wanted = ranges.join(F.broadcast(ends), "column").where(
        (F.col("before") <= F.col("k")) & (F.col("k") < F.col("before") + F.col("rows"))).drop("rows")
    smaller = Window.partitionBy("column", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.join(F.broadcast(wanted.select("column", "part").distinct()), ["column", "part"], "left_semi") \
        .withColumn("inner", F.coalesce(F.sum("cnt").over(smaller), F.lit(0)))
    rank = F.col("k") - F.col("before") - F.col("inner")
    hit = inside.join(F.broadcast(wanted), ["column", "part"]).where((rank >= 0) & (rank < F.col("cnt")))
    low = F.max(F.when(F.col("k") == F.col("k_lo"), F.col("value")))
    q = hit.groupBy("column", "qi", "pos", "k_lo").agg(low.alias("low"), F.max("value").alias("high")).select(
        "column", "qi", (F.col("low") + (F.col("pos") - F.col("k_lo")) * (F.col("high") - F.col("low"))).alias("q"))
    wide = q.groupBy("column").pivot("qi", list(range(len(probs)))).agg(F.first("q"))
    return sizes.join(wide, "column", "left").select(
        "column", "n", *[F.col(str(i)).alias(f"q_{i}") for i in range(len(probs))])


def approx_fences(df: DataFrame, cols: list[str], k: float = 1.5,
                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error at most n/accuracy) and k·IQR fences
    per column: (column, q1, q3, iqr, lower, upper), one scan for all columns."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("double")
        aggs.append(F.percentile_approx(F.when(~F.isnan(v), v), [0.25, 0.75], accuracy)
                    .alias(f"_q{i}"))
    one = df.agg(*aggs)
    rows = _unpivot_one_row(one, [F.struct(F.lit(c).alias("column"),
                                           F.get(F.col(f"_q{i}"), 0).alias("q1"),
                                           F.get(F.col(f"_q{i}"), 1).alias("q3"))
                                  for i, c in enumerate(cols)])
    iqr = F.col("q3") - F.col("q1")
    return rows.select("column", "q1", "q3", iqr.alias("iqr"),
                       (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                       (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def outside(value: Column, lower: Column, upper: Column) -> Column:
    """Strictly outside the fences; NaN counts as above, NULL never counts."""
    return F.coalesce(F.isnan(value) | (value < lower) | (value > upper), F.lit(False))


def outlier_counts(df: DataFrame, fences: DataFrame) -> DataFrame:
    """Rows outside each column's fences, counted in one scan. ``fences`` has
    one row per column (a bounded table), so its values become literals."""
    fence_rows = fences.select("column", "lower", "upper").collect()
    aggs, structs = [], []
    for i, r in enumerate(fence_rows):
        v = F.col(f"`{r['column']}`").cast("double")
        lo = F.lit(r["lower"]).cast("double")
        hi = F.lit(r["upper"]).cast("double")
        aggs.append(F.count_if(outside(v, lo, hi)).alias(f"_o{i}"))
        structs.append(F.struct(F.lit(r["column"]).alias("column"), lo.alias("lower"),
                                hi.alias("upper"), F.col(f"_o{i}").cast("long").alias("n_outliers")))
    return _unpivot_one_row(df.agg(*aggs), structs)


def histogram(counts: DataFrame) -> DataFrame:
    """Equal-width bins per column with the automatic width (the smaller of the
    Sturges and Freedman-Diaconis widths): (column, bin, lo, hi, n), empty bins
    included and the maximum in the last bin."""
    stats = exact_quantiles(counts, [0.25, 0.75]).join(
        counts.groupBy("column").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax")),
        "column")
    span = F.col("vmax") - F.col("vmin")
    sturges = span / (F.log2(F.col("n").cast("double")) + 1)
    fd = 2 * (F.col("q_1") - F.col("q_0")) * F.pow(F.col("n").cast("double"), -1.0 / 3)
    width = F.when(fd > 0, F.least(fd, sturges)).otherwise(sturges)
    params = stats.select(
        "column", "vmin", "vmax",
        F.when(span == 0, F.lit(1)).otherwise(F.ceil(span / width)).cast("int").alias("bins"))
    params = params.withColumn("w", F.when(F.col("vmax") == F.col("vmin"), F.lit(1.0))
                               .otherwise((F.col("vmax") - F.col("vmin")) / F.col("bins")))
    params = params.withColumn("start", F.when(F.col("vmax") == F.col("vmin"),
                                               F.col("vmin") - 0.5).otherwise(F.col("vmin")))
    # params: one row per profiled column.
    p = F.broadcast(params)
    binned = counts.join(p, "column").withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("start")) / F.col("w")).cast("int"),
                       F.col("bins") - 1))
    per_bin = binned.groupBy("column", "bin").agg(F.sum("cnt").alias("n"))
    all_bins = params.select("column", "start", "w",
                             F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    out = all_bins.join(per_bin, ["column", "bin"], "left")
    return out.select("column", "bin",
                      (F.col("start") + F.col("bin") * F.col("w")).alias("lo"),
                      (F.col("start") + (F.col("bin") + 1) * F.col("w")).alias("hi"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def density_curve(counts: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth s·n^(−1/5) on ``points`` evenly spaced
    points from min to max: (column, point, x, density). Each distinct value is
    weighted by its count, so repeated values cost one kernel evaluation."""
    stats = counts.groupBy("column").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("cnt") * F.col("value"))).alias("s1"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    # Second pass for a numerically stable variance around the mean.
    mean = stats.select("column", (F.col("s1") / F.col("n")).alias("mu"))
    var = counts.join(F.broadcast(mean), "column").groupBy("column").agg(
        F.sum(F.col("cnt") * F.pow(F.col("value") - F.col("mu"), 2)).alias("ss"))
    params = stats.join(var, "column").where((F.col("n") >= 2) & (F.col("vmax") > F.col("vmin")))
    params = params.withColumn("h", F.sqrt(F.col("ss") / (F.col("n") - 1))
                               * F.pow(F.col("n").cast("double"), -0.2))
    params = params.where(F.col("h") > 0).select("column", "n", "vmin", "vmax", "h")
    grid = params.select("column", "n", "h", F.posexplode(F.sequence(F.lit(0), F.lit(points - 1)))
                         .alias("_i", "point"), "vmin", "vmax")
    grid = grid.select("column", "n", "h", "point",
                       (F.col("vmin") + (F.col("vmax") - F.col("vmin")) * F.col("point")
                        / F.lit(points - 1)).alias("x"))

    def kernel_sums(batches):
        sums = {}
        for rows in batches:
            for (column, low, high, h), own in rows.groupby(["column", "vmin", "vmax", "h"]):
                x = low + (high - low) * np.arange(points) / (points - 1)
                z = (x - own["value"].to_numpy()[:, None]) / h
                sums[column] = sums.get(column, 0) + own["cnt"].to_numpy() @ np.exp(-0.5 * z * z)
        for column, total in sums.items():
            yield pd.DataFrame({"column": column, "point": np.arange(points), "part_sum": total})

    # Each task returns one sum per column and grid point, however many values it read.
    sums = counts.join(F.broadcast(params), "column").select("column", "value", "cnt", "vmin", "vmax", "h") \
        .mapInPandas(kernel_sums, "column string, point int, part_sum double") \
        .groupBy("column", "point").agg(F.sum("part_sum").alias("total"))
    return sums.join(F.broadcast(grid), ["column", "point"]).select(
        "column", "point", "x", (F.col("total") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def box_stats(counts: DataFrame, k: float = 1.5) -> DataFrame:
    """Interpolated quartiles, whiskers at the farthest values within k·IQR of
    the box, and the number of values beyond the whiskers."""
    q = exact_quantiles(counts, [0.25, 0.5, 0.75]).select(
        "column", "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
        F.col("q_2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lf", F.col("q1") - k * F.col("iqr")).withColumn("uf", F.col("q3") + k * F.col("iqr"))
    j = counts.join(F.broadcast(q.select("column", "lf", "uf")), "column")
    w = j.groupBy("column").agg(
        F.min(F.when(F.col("value") >= F.col("lf"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("uf"), F.col("value"))).alias("whisker_high"),
        F.sum(F.when((F.col("value") < F.col("lf")) | (F.col("value") > F.col("uf")),
                     F.col("cnt")).otherwise(0)).alias("n_fliers"))
    return q.join(w, "column").select("column", F.col("n").cast("long").alias("n"), "q1", "median",
                                      "q3", "whisker_low", "whisker_high",
                                      F.col("n_fliers").cast("long").alias("n_fliers"))
