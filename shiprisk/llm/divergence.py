"""Audit how the sources of one language differ in their words.

Every source of a language, and the language as a whole, is a distribution over the terms that
enough of its documents hold. Sources are compared by the triangular distance of their shares,
in parts per billion and in whole numbers, so the result does not depend on the order of sums.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.llm.common import slices, store, text_bytes
from shiprisk.sources.tables import read_table

# In lower-cased UTF-8: letters and everything beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
BILLION = 1_000_000_000

# Memory bounds of a task: terms counted before they are passed on, and indicator columns of
# one matrix product.
MAX_HELD_TERMS = 300_000
MAX_LEVELS = 512


def _count_terms(batches):
    """Occurrences and documents of each term by language and source, summed within the task."""
    held = defaultdict(lambda: (Counter(), Counter()))

    def passed_on():
        for (lang, source), (n, docs) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                 pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                 pa.array([docs[t] for t in n], pa.int64())], names=["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in slices(batches, "text"):
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                                      text_bytes(batch.column("text")), strict=True):
            terms = TERM.findall(text.lower())
            n, docs = held[lang, source]
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in held.values()) > MAX_HELD_TERMS:
            yield from passed_on()
    yield from passed_on()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / total), three decimal digits at a time to stay in 64 bits."""
    share, rest = np.divmod(counts + 2, totals)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + more
    return share + 1


def joint_distances(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Summed distance of every pair of columns (sources) over the rows (terms) of ``counts``.

    A source's share of a term depends on the count alone. So each (source, count) that occurs
    becomes an indicator column over the terms, and the product of these columns with their
    transpose tells for all pairs of sources at once how many terms have which two counts. Each
    entry is then priced once. Blocks with too many different counts are halved.
    """
    span = counts.max() + 1
    levels, place = np.unique(counts + np.arange(len(totals)) * span, return_inverse=True)
    if len(levels) > MAX_LEVELS and len(counts) > 1:
        half = len(counts) // 2
        return joint_distances(counts[:half], totals) + joint_distances(counts[half:], totals)
    marks = np.zeros((len(counts), len(levels)), dtype=np.float32)
    marks[np.arange(len(counts))[:, None], place.reshape(counts.shape)] = 1
    # Exact, as a block has far fewer than 2**24 terms.
    together = (marks.T @ marks).astype(np.int64)
    source = levels // span
    p = shares(levels % span, totals[source])
    priced = together * ((p[:, None] - p) ** 2 // (p[:, None] + p))
    begins = np.searchsorted(source, np.arange(len(totals)))
    return np.add.reduceat(np.add.reduceat(priced, begins, axis=0), begins, axis=1)


def _pair_distances(sources: dict[str, tuple[list[str], np.ndarray]]):
    """Per task: the distance of all pairs of sources over its share of the terms."""
    def measure(batches):
        total = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                names, totals = sources[lang]
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("counts")
                counts = np.zeros((len(own), len(names)), dtype=np.int64)
                row = np.repeat(np.arange(len(own)), pc.list_value_length(own).to_numpy())
                held = own.flatten()
                counts[row, pc.index_in(held.field("source"), value_set=pa.array(names)).to_numpy()] = held.field("n").to_numpy()
                total[lang] = total.get(lang, 0) + joint_distances(counts, totals)
        for lang, values in total.items():
            names, n = sources[lang][0], len(sources[lang][0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n * n), pa.array(np.repeat(names, n).tolist(), pa.string()),
                 pa.array(names * n, pa.string()), pa.array(values.ravel())], names=["lang", "source", "item", "value"])

    return measure


def _share(count: Column, total: Column) -> Column:
    """As ``shares``, on columns."""
    return F.call_function("div", (count + 2).cast("decimal(19,0)") * BILLION, total.cast("decimal(19,0)")) + 1


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, lang: str = "lang",
                      source: str = "source", text: str = "text") -> DataFrame:
    """Rank, for each source of a language, the other sources by distance and the terms it
    uses more than the language does.

    Terms are lower-cased runs of letters that at least ``min_docs`` documents of the language
    hold. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: part ``pair``
    has all other sources, part ``term`` the ``top_terms`` terms. Nulls count as empty texts;
    repeated rows count as often as they occur; a language without terms has distances of 0; an
    empty table gives no rows; other columns are ignored.

    Each task holds a number per pair of sources of a language, which is the size of the result.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    # Dealt by language and term, so that both groupings after it need no further shuffle.
    counted = (rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = store(counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .filter(F.col("docs") >= min_docs).drop("docs"), "terms")

    used = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", F.col("c.source").alias("source")) \
        .agg(F.sum("c.n").alias("used"))
    sizes = terms.groupBy("lang").agg(F.sum("n").alias("lang_used"), F.count("*").alias("n_terms"))
    groups = store(
        rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
        .na.fill(0).select("lang", "source", (F.col("used") + 2 * F.col("n_terms")).alias("total"),
                           (F.col("lang_used") + 2 * F.col("n_terms")).alias("lang_total")), "sources")
    known = defaultdict(list)
    for r in groups.filter("total > 0").orderBy("lang", "source").collect():
        known[r["lang"]].append((r["source"], r["total"]))
    totals = {name: ([s for s, _ in own], np.array([t for _, t in own], dtype=np.int64)) for name, own in known.items()}

    # Terms of like frequency have few different counts, so they share a block.
    distances = terms.sortWithinPartitions("lang", "n").select("lang", "counts") \
        .mapInArrow(_pair_distances(totals), "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = others.join(distances, ["lang", "source", "item"], "left").na.fill(0, ["value"])

    p, q = F.col("p"), F.col("q")
    excess = (terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("counts").alias("c"))
              .select("lang", "term", "lang_n", "c.source", "c.n").join(groups, ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"), _share(F.col("n"), F.col("total")).alias("p"),
                      _share(F.col("lang_n"), F.col("lang_total")).alias("q"))
              .filter(p > q).withColumn("value", F.call_function("div", (p - q) * (p - q), p + q)))
    best = excess.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair")).select(*columns) \
        .unionByName(best.withColumn("part", F.lit("term")).select(*columns))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances between all sources of the documents, and each one's most telling terms."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
