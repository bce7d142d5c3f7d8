"""Mixing of sources to target weights by Pareto order sampling.

Whole copies that a source's target allows for every document are certain. For the rest,
documents queue by random odds divided by their inclusion odds, and are taken from the
front; one that overruns the source's word budget is passed over, until none left fits.
Inclusion odds are relative within a source: how far the budget reaches into the queue
sets their scale, so that a document is taken with odds in proportion to its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.llm.common import store
from shiprisk.sources.tables import read_table

QUEUE_BUCKETS = 4096
SMALL_GAP = 1000  # words that single documents of fitting sizes make up


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_odds(text: str = "text") -> Column:
    """Odds that grow with the square root of the words: longer documents fill training
    sequences with fewer breaks, yet short ones keep a fair chance."""
    return F.sqrt(word_count(text))


def _source_key(source: str) -> Column:
    """Orders sources by code point with null last, and joins null to null."""
    return F.struct(F.col(source).isNull().alias("missing"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"))


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Word target per source: ``share`` of all words split by weight, where no source gets
    more than ``limit`` times its size and the excess goes to the others by weight."""
    everything = Window.orderBy("src")
    by_fill = Window.orderBy("fills_at", "src")
    sources = (sized.groupBy("src").agg(F.sum("size").alias("source_size"), F.avg("odds").alias("mean_odds"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  ((F.row_number().over(everything) - 1) % len(weights) + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * F.lit(float(limit)))
               .withColumn("fills_at", F.col("cap") / F.col("weight")))
    whole = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A source is full if sharing at its own level would still spend no more than the total.
    return (sources.withColumn("total", F.sum("source_size").over(whole) * F.lit(float(share)))
            .withColumn("open", F.sum("weight").over(by_fill.rowsBetween(1, Window.unboundedFollowing)))
            .withColumn("spent", F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, 0))
                        + F.col("fills_at") * F.coalesce("open", F.lit(0.0)))
            .withColumn("full", F.col("spent") <= F.col("total"))
            .withColumn("level", (F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(whole))
                        / F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole))
            .select("src", "source_size", "mean_odds",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def _inclusion_odds(odds: Column | None) -> Column:
    if odds is None:
        return F.lit(1.0)
    given = odds.cast("double")
    return F.when((given > 0) & (given < float("inf")), given).otherwise(1.0)


def _queue_place(seed: int, key: str) -> Column:
    """Random odds over inclusion odds, from 0 to infinity."""
    u = F.least(F.xxhash64(F.lit(seed), F.col(key)) / F.lit(2.0**64) + F.lit(0.5), F.lit(1 - 2.0**-53))
    return u / (1 - u) / (F.col("odds") / F.col("mean_odds"))


def sampling_plan(sized: DataFrame, weights: tuple[float, ...], share: float, limit: float, seed: int, key: str) -> DataFrame:
    """One row per source: its target, the copies every document gets, the runs of the queue in
    which documents up to a size get one more, and single documents that fill the last gap."""
    targets = (source_targets(sized, weights, share, limit)
               .withColumn("ratio", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
               .withColumn("certain", F.floor(F.col("ratio") + 1e-12))
               .withColumn("budget", F.greatest(F.col("target") - F.col("certain") * F.col("source_size"), F.lit(0.0))))
    targets = store(targets, "source-targets")
    queue = (sized.filter("size > 0").join(targets, "src")
             .withColumn("place", _queue_place(seed, key))
             .withColumn("bucket", F.floor((1 - 1 / (1 + F.col("place"))) * QUEUE_BUCKETS))
             .select("src", "size", "place", "bucket"))

    state = targets.select("src", F.col("budget").alias("gap"), F.lit(-1.0).alias("at"),
                           F.expr("cast(array() as array<struct<after: double, upto: double, most: double>>)").alias("runs"),
                           F.expr("cast(array() as array<double>)").alias("fill"))
    while True:
        fitting = queue.join(state, "src").filter("place > at and size <= gap and not array_contains(fill, place)")
        if fitting.isEmpty():
            return store(targets.join(state.select("src", "runs", "fill"), "src"), "sampling-plan")
        state = store(_fill_gap(queue, store(_next_run(fitting, state), "sampling-run")), "sampling-gaps")


def _next_run(fitting: DataFrame, state: DataFrame) -> DataFrame:
    """Take the documents that fit, in queue order, up to the one that overruns the gap. That
    one is passed over: the next run starts behind it."""
    # Coarse queue first: only the bucket in which the gap runs out is looked at in order.
    buckets = fitting.groupBy("src", "gap", "bucket").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("src").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = buckets.withColumn("after", F.sum("words").over(up_to))
    last = (sums.groupBy("src").agg(
        F.sum("words").alias("all_words"),
        F.min(F.when(F.col("after") > F.col("gap"), F.struct("bucket", (F.col("after") - F.col("words")).alias("before")))).alias("b"))
        .select("src", "all_words", "b.*"))
    in_order = Window.partitionBy("src").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cut = (fitting.select("src", "gap", "bucket", "place", "size").join(last.drop("all_words"), ["src", "bucket"])
           .withColumn("after", F.col("before") + F.sum("size").over(in_order))
           .groupBy("src").agg(F.min(F.when(F.col("after") > F.col("gap"), F.col("place"))).alias("cut"),
                               F.coalesce(F.max(F.when(F.col("after") <= F.col("gap"), F.col("after"))),
                                          F.first("before")).alias("spent")))
    run = F.struct(F.col("at").alias("after"), F.coalesce("cut", F.lit(float("inf"))).alias("upto"), F.col("gap").alias("most"))
    return (state.join(last.select("src", "all_words"), "src", "left").join(cut, "src", "left")
            .select("src", (F.col("gap") - F.coalesce("spent", "all_words", F.lit(0))).alias("gap"),
                    F.when(F.col("all_words").isNull(), F.col("at")).otherwise(F.coalesce("cut", F.lit(float("inf")))).alias("at"),
                    F.when(F.col("all_words").isNull(), F.col("runs")).otherwise(F.array_append("runs", run)).alias("runs"),
                    "fill"))


def _fill_gap(queue: DataFrame, state: DataFrame) -> DataFrame:
    """Close small gaps with the first document of each size behind the last run, longest first."""
    spare = (queue.join(state.filter(F.col("gap") <= SMALL_GAP), "src")
             .filter("place > at and size <= gap and not array_contains(fill, place)")
             .groupBy("src", "gap", "size").agg(F.min("place").alias("place")))
    more = spare.groupBy("src").agg(F.expr("""
        aggregate(reverse(array_sort(collect_list(struct(size, place)))),
                  named_struct('gap', first(gap), 'taken', cast(array() as array<double>)),
                  (a, s) -> if(s.size <= a.gap, named_struct('gap', a.gap - s.size, 'taken', array_append(a.taken, s.place)), a))
        """).alias("more"))
    return state.join(more, "src", "left").select(
        "src", F.coalesce("more.gap", "gap").alias("gap"), "at", "runs",
        F.when(F.col("more").isNull(), F.col("fill")).otherwise(F.concat("fill", "more.taken")).alias("fill"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
                seed: int = 17, key: str = "doc_id", text: str = "text", source: str = "source",
                odds: Column | None = None) -> DataFrame:
    """How often each document goes into a mix of ``share`` times all words.

    Sources weigh ``weights`` in turn, in code-point order with null last. Returns the columns
    of ``docs`` with ``size`` (words), ``source_size``, ``target`` (its source's words in the
    mix), ``copies`` and ``taken`` (size times copies), which replace columns of the same names.
    ``odds`` says how likely a document is to get one more copy than the certain ones, against
    others of its source; by default, and where it is null, not positive or not finite, it is 1.
    A null or empty text has size 0 and follows its queue place; rows that repeat an id share
    its place. Reruns choose the same documents; an empty table gives no rows.
    """
    sized = store(docs.select(F.col(key), _source_key(source).alias("src"), word_count(text).alias("size"),
                              _inclusion_odds(odds).alias("odds")), "sized")
    plan = sampling_plan(sized, weights, share, limit, seed, key)
    rest = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    # The documents' own columns travel as one, so that no name clashes with the plan's.
    rows = docs.select(F.struct(*rest).alias("document"), _source_key(source).alias("src"), word_count(text).alias("size"),
                       _inclusion_odds(odds).alias("odds"))
    place = _queue_place(seed, f"document.{key}")
    in_run = F.exists("runs", lambda r: (place > r["after"]) & (place < r["upto"]) & (F.col("size") <= r["most"])
                      & ((F.col("size") > 0) | (r["after"] < 0)))
    extra = in_run | ((F.col("size") > 0) & F.array_contains("fill", place))
    return (rows.join(plan, "src").withColumn("copies", F.col("certain") + extra.cast("long"))
            .select("document.*", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that a mix of 150% of the corpus takes, sources weighing 5, 2, 1 in turn
    and longer documents having better odds."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, odds=length_odds()).select(
        "doc_id", "size", "source_size", "target", "taken")
