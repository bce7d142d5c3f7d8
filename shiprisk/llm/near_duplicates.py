"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

A document's shingle hashes fall into buckets; each bucket keeps its smallest hash as a
leading-zero count and a few mantissa bits. Bands of these registers, among documents of
about the same length, propose links; an estimate that allows for chance collisions of
registers drops the hopeless ones, and what hangs together is compared on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import WordHashes, by_shuffle, mix, slices, store, text_bytes
from shiprisk.llm.graph import components
from shiprisk.sources.tables import read_table

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MISSED = 1 / 25_000   # share of pairs just similar enough that may have no band in common
LOOSE = 0.5           # estimated similarity that keeps two documents in one comparison
MARGIN = 0.1          # what two estimates may be off together
SHARED_LEADERS = 8    # up to so many, all bands of a group choose alike
MAX_LEADERS = 1024    # per band and round
BLOCK_SHINGLES = 2_000_000  # shingles compared in one task


def shingle_set(text: bytes, hashes: WordHashes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words; a shorter text is one run."""
    h = hashes.of(text.lower().split())
    n = max(len(h) - words + 1, min(len(h), 1))
    total = np.full(n, len(h) if len(h) < words else words, dtype=np.uint64)
    for i in range(min(words, len(h))):
        total = mix(total + h[i:i + n])
    return np.unique(total)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Per bucket, leading zeros and mantissa of the smallest hash, plus one; 0 if it is empty."""
    bucket, first = np.unique(shingles >> np.uint64(64 - BUCKET_BITS), return_index=True)
    low = (shingles[first] << np.uint64(BUCKET_BITS)) >> np.uint64(11)  # 53 bits: exact as a double
    mantissa, exponent = np.frexp(low.astype(np.float64))
    bits = np.floor((2 * mantissa - 1).clip(0) * 2**MANTISSA_BITS).astype(np.int64)
    out = np.zeros(BUCKETS, dtype=np.uint16)
    out[bucket.astype(np.int64)] = ((53 - exponent) << MANTISSA_BITS) + bits + 1
    return out


# For each register, an order of its own in which it looks for a filled one to copy.
_LENDERS = np.random.default_rng(7).permuted(np.tile(np.arange(BUCKETS, dtype=np.uint16), (BUCKETS, 1)), axis=1)


def filled(regs: np.ndarray) -> np.ndarray:
    """Registers in which empty ones copy others, so that two short texts also agree in each as
    often as they are similar, and not in whole bands because of one common shingle."""
    full, empty = np.flatnonzero(regs), np.flatnonzero(regs == 0)
    if len(full) and len(empty):
        regs = regs.copy()
        regs[empty] = regs[full[_LENDERS[np.ix_(empty, full)].argmin(axis=1)]]
    return regs


def band_width(percent: int) -> int:
    """Most registers per band with which no more than ``MISSED`` of the pairs at a similarity
    of ``percent`` share none."""
    fits = [n for n in range(1, BUCKETS + 1) if (1 - (percent / 100) ** n) ** (BUCKETS // n) <= MISSED]
    if not fits or percent > 100:
        raise ValueError(f"percent must be 4 to 100, not {percent}")
    return fits[-1]


def length_classes(n_shingles: np.ndarray, percent: int) -> np.ndarray:
    """Two classes per set, often the same. Sets whose sizes allow a similarity of ``percent``
    share one; a class spans sizes up to the third power of that ratio."""
    steps = np.log(np.maximum(n_shingles, 1)) / -np.log(min(percent, 99) / 100)
    return np.floor(np.stack([steps, steps + 1 + 1e-9], axis=1) / 2).astype(np.uint64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, less the matches that chance explains.
    The chance term is HyperMinHash's approximation for sets larger than the bucket count."""
    both, either = (a > 0) & (b > 0), (a > 0) | (b > 0)
    ratio = np.maximum(n_a, n_b) / np.maximum(np.minimum(n_a, n_b), 1)
    chance = both.sum(1) * 0.16992 * 2.0 ** (1 - MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return (((a == b) & both).sum(1) - chance).clip(0) / np.maximum(either.sum(1), 1)


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: the number of shingles, a digest of their set (null if empty), its
    registers and a key per band and length class."""
    width = band_width(percent)
    count = BUCKETS // width

    def sign(batches):
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            sets = [shingle_set(t, hashes, words) for t in text_bytes(batch.column("text"))]
            regs = np.stack([registers(s) for s in sets])
            sizes = np.array([len(s) for s in sets])
            bands = np.stack([filled(r) for r in regs])[:, :count * width].reshape(len(sets), count, width)
            keys = np.broadcast_to(np.arange(count, dtype=np.uint64), bands.shape[:2])
            for i in range(width):
                keys = mix(keys + bands[:, :, i], i)
            classes = length_classes(sizes, percent)
            keys = mix(keys[:, None, :] + mix(classes)[:, :, None])
            used = np.broadcast_to((np.stack([sizes > 0, (sizes > 0) & (classes[:, 0] != classes[:, 1])], axis=1))[:, :, None],
                                   keys.shape)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array([np.int64(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).view(np.int64)) if len(s) else None
                          for s in sets], pa.int64()),
                pa.array([r.tobytes() for r in regs], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *used.sum((1, 2))]), pa.int32()),
                                         pa.array(keys[used].view(np.int64)))],
                names=["doc_id", "n_shingles", "vertex", "registers", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, n_shingles long, vertex long, registers binary, bands array<long>")


def _likely_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between members of a band, as far as their registers agree.

    Every member is compared with its band's leader. Who is close to it is done: anything
    similar to such a member is linked with the leader too. The others choose further leaders
    among themselves, more in each round, until each was close to one or led, or all that are
    left hang together. In rounds of few leaders these follow from the members alone, so a group
    of near copies has the same ones in all its bands; later ones are drawn anew per band.
    """
    loose = max(0.0, min(LOOSE, percent / 100 - 0.3))
    close = loose + (1 - percent / 100) + MARGIN
    own = classes.select("vertex", "n_shingles", "registers")

    def estimate(batches):
        for b in batches:
            if b.num_rows:
                x, y = (np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint16).reshape(-1, BUCKETS)
                        for c in ("registers", "leader_registers"))
                near = estimated_similarity(x, y, b.column("n_shingles").to_numpy(), b.column("leader_shingles").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [b.column("vertex"), b.column("leader"), pa.array(near >= loose), pa.array(near >= close), b.column("bands")],
                    names=["a", "b", "near", "done", "bands"])

    waiting = classes.select("vertex", F.explode("bands").alias("band"), F.lit(None).cast("long").alias("side"),
                             F.lit(False).alias("inside"))
    links, leaders = None, 1
    while True:
        order = F.xxhash64("vertex", F.lit(leaders), *["band"] * (leaders > SHARED_LEADERS))
        slot = F.pmod(order, F.lit(leaders)) if leaders > 1 else F.lit(0)
        led = (waiting.groupBy("band", slot.alias("slot"))
               .agg(F.min(F.when(~F.col("inside"), F.struct(order, "vertex"))).alias("least"), F.count("*").alias("n"))
               .groupBy("band").agg(F.collect_list("least.vertex").alias("leaders"), F.sum("n").alias("members"))
               .filter("members > 1").select("band", "leaders"))
        pairs = (waiting.join(by_shuffle(led), "band")
                 .select("vertex", F.explode("leaders").alias("leader"),
                         F.when(~F.array_contains("leaders", F.col("vertex")), F.struct("band", "side")).alias("band"))
                 .filter("vertex <> leader").groupBy("vertex", "leader").agg(F.collect_list("band").alias("bands")))
        both = (pairs.join(by_shuffle(own), "vertex")
                .join(by_shuffle(own.toDF("leader", "leader_shingles", "leader_registers")), "leader"))
        found = store(both.mapInArrow(estimate, "a long, b long, near boolean, done boolean, "
                                                "bands array<struct<band: long, side: long>>"), "likely-links")
        near = found.filter("near").select("a", "b")
        links = near if links is None else links.unionAll(near)
        waiting = store(_still_waiting(found), "waiting")
        if waiting.isEmpty():
            return links
        leaders = min(8 * leaders, MAX_LEADERS)


def _still_waiting(found: DataFrame) -> DataFrame:
    """Members of bands that may have links not found yet.

    Members near the same leader are on one side: they hang together already. A band with one
    side is done; in others the members of the largest side are ``inside`` and need not lead,
    as each of them meets all leaders from outside.
    """
    members = (found.select(F.col("a").alias("vertex"), "done", F.when(F.col("near"), F.col("b")).alias("leader"),
                            F.explode("bands").alias("at"))
               .groupBy("vertex", F.col("at.band").alias("band"))
               .agg(F.max("done").alias("done"), F.coalesce(F.max("at.side"), F.min("leader")).alias("side"))
               .filter("not done").select("vertex", "band", "side"))
    largest = (members.groupBy("band", "side").agg(F.count("*").alias("n")).groupBy("band")
               .agg(F.max_by("side", F.when(F.col("side").isNotNull(), F.struct("n", "side"))).alias("main"),
                    F.sum("n").alias("members"), F.count("*").alias("sides"))
               .filter("members > 1 and (sides > 1 or main is null)").select("band", "main"))
    return members.join(by_shuffle(largest), "band").select(
        "vertex", "band", "side", F.coalesce(F.col("side") == F.col("main"), F.lit(False)).alias("inside"))


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the sets into their components at a Jaccard similarity of ``percent``.

    Walks from set to set; each is compared with those not reached yet, all at once.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, dtype=np.int32)
    waiting, links, queue = np.arange(len(sets)), [], []
    flat, starts = codes, np.cumsum(sizes) - sizes
    while len(waiting):
        at = queue.pop() if queue else int(waiting[0])
        marked[own[at]] = 1
        shared = np.add.reduceat(marked[flat], starts)
        marked[own[at]] = 0
        near = 100 * shared >= percent * (sizes[waiting] + sizes[at] - shared)
        if near.any():
            reached = waiting[near].tolist()
            links += [(at, x) for x in reached if x != at]
            queue += [x for x in reached if x != at]
            waiting = waiting[~near]
            if len(waiting):
                flat = np.concatenate([own[x] for x in waiting])
                starts = np.cumsum(sizes[waiting]) - sizes[waiting]
    return links


def _confirmed(sets: DataFrame, percent: int) -> DataFrame:
    def compare(table: pa.Table) -> pa.Table:
        vertex, where = np.unique(table.column("vertex").to_numpy(), return_index=True)
        column = table.column("shingles")
        links = linked_sets([np.frombuffer(column[i].as_py(), np.uint64) for i in where.tolist()], percent)
        pairs = vertex[np.array(links, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return sets.groupBy("cluster", "block", "part").applyInArrow(compare, "a long, b long")


def _links(docs: DataFrame, classes: DataFrame, words: int, percent: int, block_shingles: int) -> DataFrame:
    """Confirmed links. A cluster too large for one task is compared in blocks first; then
    whatever is outside its largest component meets every block."""
    clusters = components(_likely_links(classes, percent))
    members = clusters.join(by_shuffle(classes.select("vertex", "n_shingles", "sample_id")), "vertex")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    members = (members.join(by_shuffle(blocks), "root")
               .select("vertex", "sample_id", F.col("root").alias("cluster"), "blocks",
                       F.pmod(F.xxhash64("vertex"), "blocks").alias("block")))
    texts = docs.join(by_shuffle(members), F.col("doc_id").eqNullSafe(F.col("sample_id"))).select(
        "text", "vertex", "cluster", "blocks", "block")

    def full_sets(batches):
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            found = [shingle_set(t, hashes, words).tobytes() for t in text_bytes(batch.column("text"))]
            own = np.array([xxhash.xxh3_64_intdigest(s) for s in found], dtype=np.uint64).view(np.int64)
            same = pa.array(own == batch.column("vertex").to_numpy())  # ids may repeat with other texts
            yield batch.set_column(0, "shingles", pa.array(found, pa.binary())).filter(same)

    sets = store(texts.mapInArrow(full_sets, "shingles binary, vertex long, cluster long, blocks long, block long"),
                 "shingle-sets")
    links = store(_confirmed(sets.withColumn("part", F.lit(0)), percent), "confirmed-links")
    large = sets.filter("blocks > 1")
    if large.isEmpty():
        return links
    parts = (large.select("vertex", "cluster").distinct().join(by_shuffle(components(links)), "vertex", "left")
             .withColumn("root", F.coalesce("root", "vertex")))
    sizes = parts.groupBy("cluster", "root").count()
    core = sizes.groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("core"))
    outside = parts.join(core, "cluster").filter("root <> core").select("vertex", "cluster")
    others = large.join(by_shuffle(outside), ["vertex", "cluster"], "left_semi").withColumn("part", F.col("block"))
    held = large.join(others.select("cluster", "part").distinct(), "cluster")
    again = held.unionByName(others.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return links.unionAll(_confirmed(again, percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` (4 to 100) or more.

    Words are compared without regard to A-Z case. Returns a row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is its own). A document with fewer words is one shingle; one without words,
    null or empty, is linked with nothing. Rows with equal texts are linked, also if they
    repeat an id; a null id never becomes a component's id unless all its members lack one.
    """
    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    signed = store(_signatures(slim, words, percent), "signatures")
    classes = signed.filter("vertex is not null").groupBy("vertex").agg(
        F.min("doc_id").alias("sample_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers"), F.first("bands").alias("bands"))
    classes = store(classes, "distinct-sets")
    linked = components(_links(slim, classes, words, percent, block_shingles))
    lowest = linked.join(by_shuffle(classes.select("vertex", "sample_id")), "vertex").groupBy("root").agg(
        F.min("sample_id").alias("component_id"))
    per_class = (classes.select("vertex", "sample_id").join(by_shuffle(linked), "vertex", "left").join(by_shuffle(lowest), "root", "left")
                 .select("vertex", F.coalesce("component_id", "sample_id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "vertex").join(by_shuffle(per_class), "vertex", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, directly or through others."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=3, percent=85)
