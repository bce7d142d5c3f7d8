"""Packing of tokenized documents into training sequences of a fixed length.

Only the counts of piece lengths reach the planner, at most one per length, so a plan is
small whatever the corpus is. Pieces find their places from their rank among the pieces
of their length, which Spark computes from per-task counts.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.llm.common import slices, store
from shiprisk.llm.tokens import token_encoder
from shiprisk.sources.tables import read_table


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int,
                     key: str, text: str, with_ids: bool) -> DataFrame:
    """Token pieces of every document, each at most ``max_tokens`` long. ``task`` and
    ``nth`` number the pieces of one length within the task that made them."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    key_type = source.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        seen, task = np.zeros(max_tokens + 1, dtype=np.int64), TaskContext.get().partitionId()
        encoder = token_encoder(shared.value)
        for batch in slices(batches, "text"):
            rows, parts = [], []
            for row, ids in enumerate(encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                ids += end
                total = len(ids) // 4
                edges = [0, *range(total % max_tokens or max_tokens, total + 1, max_tokens)]
                for n, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    piece = ids[4 * a:4 * b]
                    rows.append(row)
                    parts.append((n, a, b - a, zlib.crc32(piece), task, int(seen[b - a]),
                                  *([np.frombuffer(piece, dtype="<i4")] if with_ids else [])))
                    seen[b - a] += 1
            columns = list(zip(*parts, strict=True))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int32())),
                 *(pa.array(c, k) for c, k in zip(columns, kinds, strict=False))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", *["ids"] * with_ids])

    schema = (f"doc_id {key_type}, piece int, start long, length long, ids_crc32 long, task int, nth long"
              + ", ids array<int>" * with_ids)
    return source.mapInArrow(cut, schema)


class GapIndex:
    """Piece lengths still to place, by count; finds one, two or three that fill a gap exactly."""

    def __init__(self, counts: np.ndarray):
        self.left = counts

    def pair(self, total: int, largest: int) -> list[int]:
        """Two available lengths with this sum, the larger one as large as possible."""
        low = (total + 1) // 2
        high = min(total - 1, largest)
        if high < low:
            return []
        a = self.left[low:high + 1] > 0
        b = self.left[total - high:total - low + 1][::-1] > 0
        both = a & b
        if 2 * low == total and self.left[low] < 2:
            both[0] = False
        at = np.flatnonzero(both)
        return [low + int(at[-1]), total - low - int(at[-1])] if len(at) else []

    def fill(self, gap: int) -> list[int]:
        """Lengths that fill the gap exactly: one, else two, else three; or none."""
        if self.left[gap] > 0:
            return [gap]
        if found := self.pair(gap, gap):
            return found
        for a in np.flatnonzero(self.left[:gap])[::-1]:
            a = int(a)
            if 3 * a < gap:
                break
            self.left[a] -= 1
            found = self.pair(gap - a, a)
            self.left[a] += 1
            if found:
                return [a, *found]
        return []

    def best_fit(self, gap: int) -> list[int]:
        """The longest available length that fits into the gap."""
        fits = np.flatnonzero(self.left[:gap + 1])
        return [int(fits[-1])] if len(fits) else []


def plan_sequences(counts: dict[int, int], max_tokens: int) -> list[tuple[list[int], int]]:
    """Groups of lengths that share a sequence, with how many sequences are filled so.

    Longest pieces first. A gap is closed by an exact combination if there is one; else the
    best-fitting piece goes in and the rest of the gap is tried again. A combination is used
    as often as its lengths last, so the plan's size depends on distinct lengths alone.
    """
    left = np.zeros(max_tokens + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    index, plan = GapIndex(left), []
    for longest in range(max_tokens, 0, -1):
        while left[longest] > 0:
            group, gap = [longest], max_tokens - longest
            left[longest] -= 1
            while gap:
                more = index.fill(gap) or index.best_fit(gap)
                if not more:
                    break
                for length in more:
                    left[length] -= 1
                    gap -= length
                group += more
            lengths, uses = np.unique(group, return_counts=True)
            again = int((left[lengths] // uses).min())
            left[lengths] -= again * uses
            plan.append((group, 1 + again))
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0,
                   key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Place every document's tokens into sequences of at most ``max_tokens``.

    A document is its text's token ids and ``end_id``; only a longer one is cut, and then all
    of its pieces but the first are full. Returns a row per piece: its place in the document
    (``piece``, ``start``, ``length``), a checksum of its ids, and its place in the corpus
    (``sequence_id``, ``offset``); with ``with_ids`` also the ids. A null or empty text is the
    end token alone; rows with equal ids or texts are separate documents; an empty table gives
    no rows; other columns are ignored.
    """
    pieces = store(tokenized_pieces(docs, tokenizer_file, max_tokens, end_id, key, text, with_ids), "pieces")
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    plan = plan_sequences({r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()},
                          max_tokens)

    places, used, sequence = [], {}, 0
    for group, copies in plan:
        offset = 0
        for length in sorted(set(group), reverse=True):
            uses = group.count(length)
            first = used.get(length, 0)
            places.append((length, first, uses, sequence, offset))
            used[length] = first + uses * copies
            offset += uses * length
        sequence += copies
    lengths, firsts, uses, sequences, offsets = np.array(sorted(places), dtype=np.int64).reshape(-1, 5).T
    span = 1 << 48
    starts = lengths * span + firsts

    def place(batches):
        for b in batches:
            length, rank = (b.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(starts, length * span + rank, side="right") - 1
            k = rank - firsts[at]
            kept = [c for c in b.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in kept), pa.array(sequences[at] + k // uses[at]),
                 pa.array(offsets[at] + k % uses[at] * length)], names=[*kept, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(made.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"),
                          ["length", "task"])
              .withColumn("rank", F.col("before") + F.col("nth"))
              .select(*[c for c in pieces.columns if c not in ("task", "nth")], "rank"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, packed for a model with a context of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
