"""Removal of lines that recur across documents: menus, licence headers, footers.

Hashes of the distinct lines are cut into hash ranges. Each range gets a minimal perfect
hash over a compact array of fingerprints and one of document counts, and the documents'
own hashes are looked up there; no line text is joined or grouped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import free_name, mix, shard_count, slices, store, text_bytes
from shiprisk.sources.tables import read_table

SPACE = b" \t\n\x0b\x0c\r"
SLOTS_PER_KEY = 2


class LineIndex:
    """Minimal perfect hash over distinct 64-bit keys.

    Level by level, keys that fall alone into a slot own it; the others try the next level.
    The number of owned slots before a key's slot is its place in ``prints`` and ``counts``.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray, counts: np.ndarray):
        self.sizes, self.prints, self.counts = sizes, prints, counts
        self.owned = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
        self.before = np.cumsum(self.owned) - self.owned

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys, level + 1) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def fingerprints(keys: np.ndarray) -> np.ndarray:
        return (mix(keys, -1) >> np.uint64(48)).astype(np.uint16)

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "LineIndex":
        sizes, levels, rest = [], [], keys
        while len(rest):
            size = SLOTS_PER_KEY * len(rest) + 1
            slots = cls.slots(rest, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[slots]]
        index = cls(np.array(sizes, dtype=np.int64),
                    np.packbits(np.concatenate(levels)) if levels else np.zeros(0, np.uint8),
                    np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.uint32))
        at = index.places(keys)
        index.prints[at], index.counts[at] = cls.fingerprints(keys), counts
        return index

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Array position of each key; -1 for a key that no level holds."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = base + self.slots(keys[open_], level, size)
            hit = self.owned[slots]
            found[open_[hit]] = self.before[slots[hit]]
            open_, base = open_[~hit], base + size
        return found

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each key was found; 0 for a key outside the index."""
        at = self.places(keys)
        known = at >= 0
        known[known] = self.prints[at[known]] == self.fingerprints(keys[known])
        return np.where(known, self.counts[np.maximum(at, 0)] if len(self.counts) else 0, 0)


def line_keys(text: bytes, min_chars: int) -> tuple[list[bytes], np.ndarray]:
    """Lines of a text, and the hash of each line's key; 0 marks a key that is too short."""
    lines = text.split(b"\n")
    keys = [line.strip(SPACE).lower() for line in lines]
    long_enough = (k if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars)
                   else None for k in keys)
    return lines, np.fromiter((0 if k is None else xxhash.xxh3_64_intdigest(k) or 1 for k in long_enough),
                              dtype=np.uint64, count=len(lines))


def _fingerprint_blocks(docs: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """Per batch of documents and hash range: its distinct keys with their document counts,
    and which document holds which key. Counts are summed before anything is shuffled."""
    def blocks(batches):
        for batch in slices(batches, "text"):
            own = [np.unique(line_keys(t, min_chars)[1]) for t in text_bytes(batch.column("text"))]
            owner = np.repeat(np.arange(len(own), dtype=np.uint32), [len(k) for k in own])
            keys = np.concatenate(own)
            owner, keys = owner[keys > 0], keys[keys > 0]
            distinct, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            order = np.argsort(which, kind="stable")
            shard = (distinct >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            ids = batch.column("doc_id")
            edges = np.searchsorted(shard, np.arange(shards + 1))
            entries = np.concatenate([[0], np.cumsum(counts)])
            rows = [(s, a, b) for s, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
            if rows:
                held = [order[entries[a]:entries[b]] for _, a, b in rows]
                yield pa.RecordBatch.from_arrays([
                    pa.array([s for s, _, _ in rows], pa.int32()),
                    pa.array([distinct[a:b].tobytes() for _, a, b in rows], pa.binary()),
                    pa.array([counts[a:b].astype("<u4").tobytes() for _, a, b in rows], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, held)]), pa.int32()),
                                             ids.take(pa.array(owner[np.concatenate(held)])))],
                    names=["shard", "keys", "n_docs", "holders"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(blocks, f"shard int, keys binary, n_docs binary, holders array<{kind}>")


def _build_index(table: pa.Table) -> pa.Table:
    """Sum the counts of one hash range and lay its index out as arrays."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), dtype=np.uint64)
    counts = np.frombuffer(b"".join(table.column("n_docs").to_pylist()), dtype="<u4")
    distinct, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, weights=counts, minlength=len(distinct))
    index = LineIndex.build(distinct, np.minimum(total, 2**32 - 1).astype(np.uint32))
    return pa.table({"shard": pa.array([table.column("shard")[0].as_py()], pa.int32()),
                     "sizes": pa.array([index.sizes.tobytes()], pa.binary()),
                     "bits": pa.array([np.packbits(index.owned).tobytes()], pa.binary()),
                     "prints": pa.array([index.prints.tobytes()], pa.binary()),
                     "counts": pa.array([index.counts.tobytes()], pa.binary())})


def _index_first(blocks: DataFrame) -> DataFrame:
    """Blocks by hash range, each range's index in a row of its own before them. Joined to the
    blocks, an index would be copied for each, which grows with the square of the documents."""
    index = blocks.select("shard", "keys", "n_docs").groupBy("shard").applyInArrow(
        _build_index, "shard int, sizes binary, bits binary, prints binary, counts binary")
    return (blocks.unionByName(index, allowMissingColumns=True).repartition("shard")
            .sortWithinPartitions("shard", F.col("sizes").isNull()))


def _common_lines(min_docs: int):
    """Look every block's keys up in its range's index: documents with the common keys they hold."""
    def probe(batches):
        index = None
        for batch in batches:
            holders = batch.column("holders")
            for i, row in enumerate(batch.select([c for c in batch.schema.names if c != "holders"]).to_pylist()):
                if row["sizes"] is not None:
                    index = LineIndex(*(np.frombuffer(row[c], dtype=t) for c, t in (
                        ("sizes", np.int64), ("bits", np.uint8), ("prints", np.uint16), ("counts", np.uint32))))
                    continue
                keys = np.frombuffer(row["keys"], dtype=np.uint64)
                uses = np.frombuffer(row["n_docs"], dtype="<u4")
                common = np.repeat(index.documents(keys) >= min_docs, uses)
                if common.any():
                    held = np.flatnonzero(common)
                    yield pa.RecordBatch.from_arrays(
                        [holders[i].values.take(pa.array(held)), pa.array(np.repeat(keys, uses)[held].view(np.int64))],
                        names=["holder", "key"])

    return probe


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Remove from every text the lines found in at least ``min_docs`` documents.

    Lines are compared without blanks at their ends and without regard to A-Z case; keys of
    fewer than ``min_chars`` characters always stay. Returns all columns of ``docs`` with the
    remaining lines in ``text``, and ``n_lines`` and ``n_dropped`` (columns of ``docs`` with
    these names are replaced). A null or empty text is one empty line. Each row counts as a
    document, repeated rows and rows without an id too; an empty table gives no rows.
    """
    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    holder, found = free_name("holder", docs), free_name("common_keys", docs)
    blocks = store(_fingerprint_blocks(slim, shard_count(docs.sparkSession), min_chars), "line-blocks")
    common = (_index_first(blocks).mapInArrow(_common_lines(min_docs), f"holder {kind}, key long")
              .groupBy(F.col("holder").alias(holder)).agg(F.collect_set("key").alias(found)))

    rest = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    joined = (docs.select(*rest, F.col(text).cast("string").alias(text))
              .join(common, F.col(key).eqNullSafe(F.col(holder)), "left").drop(holder))

    def filtered(batches):
        for batch in slices(batches, text):
            out = []
            for body, common_keys in zip(text_bytes(batch.column(text)), batch.column(found), strict=True):
                if common_keys.is_valid:
                    lines, keys = line_keys(body, min_chars)
                    drop = np.isin(keys, common_keys.values.to_numpy().view(np.uint64))
                    out.append((b"\n".join([x for x, d in zip(lines, drop.tolist(), strict=True) if not d]),
                                len(lines), int(drop.sum())))
                else:
                    out.append((body, body.count(b"\n") + 1, 0))
            texts, n, dropped = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(n, pa.int64()), pa.array(dropped, pa.int64())], names=[*rest, text, "n_lines", "n_dropped"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return joined.mapInArrow(filtered, f"{kinds}, `{text}` string, n_lines long, n_dropped long")


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more share."""
    kept = drop_common_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
