"""A corpus as files of token ids, packed by Simple-8b into 64-bit words.

The top four bits of a word are its selector. It says how many ids the word holds and how
wide each is, so frequent tokens, which have small ids, take little room. Selector 0 is the
escape: a single id too wide for any other. Every ``BLOCK`` ids of a document start a new
word, whose place is kept, so a stretch of a long document can be read alone.

The files are Parquet, a row per document in ascending order of ids.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiprisk.llm.common import slices
from shiprisk.llm.tokens import TEXT_BYTES, token_encoder
from shiprisk.session import run_dir
from shiprisk.sources.tables import read_table

BLOCK = 1024

# Ids per word and bits per id, by selector.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BITS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])


def _runs(flags: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` set flags in a row begin."""
    size = 1
    while size < length:
        step = min(size, length - size)
        longer = np.zeros_like(flags)
        np.logical_and(flags[:-step], flags[step:], out=longer[:-step])
        flags, size = longer, size + step
    return flags


def encode(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for all ids, and where each begins among them. No word reaches across one of
    ``ends``, the ascending ends of blocks."""
    at = np.arange(len(ids), dtype=np.int32)
    room = np.repeat(ends.astype(np.int32), np.diff(ends, prepend=0)) - at
    selectors = np.zeros(len(ids), dtype=np.int8)
    for selector in range(1, len(COUNTS)):
        # Where a selector fits, so do all before it: they hold fewer and wider ids.
        fits = _runs(ids < 1 << BITS[selector], COUNTS[selector]) & (room >= COUNTS[selector])
        if not fits.any():
            break
        np.copyto(selectors, selector, where=fits)
    following, place, firsts = memoryview(at + COUNTS[selectors]), 0, []
    while place < len(ids):
        firsts.append(place)
        place = following[place]
    firsts = np.array(firsts, dtype=np.int64)
    chosen = selectors[firsts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        rows, lanes = np.flatnonzero(chosen == selector), np.arange(COUNTS[selector])
        held = ids[firsts[rows][:, None] + lanes].astype(np.uint64)
        words[rows] |= np.bitwise_or.reduce(held << (lanes * BITS[selector]).astype(np.uint64), axis=1)
    return words, firsts


def decode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the words, and how many each word holds."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    firsts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), dtype="<u4")
    for selector in np.unique(selectors):
        rows, lanes = np.flatnonzero(selectors == selector), np.arange(COUNTS[selector])
        shifted = words[rows][:, None] >> (lanes * BITS[selector]).astype(np.uint64)
        ids[firsts[rows][:, None] + lanes] = shifted & np.uint64((1 << int(BITS[selector])) - 1)
    return ids, counts


def ids_between(words: np.ndarray, blocks: np.ndarray, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of one document, read from the blocks that hold them."""
    first, last = start // BLOCK, -(-end // BLOCK)
    stop = blocks[last] if last < len(blocks) else len(words)
    return decode(words[blocks[first]:stop])[0][start - first * BLOCK:end - first * BLOCK]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every document, each followed by ``end_id``, below ``path``.

    Rows are ordered by id, nulls first, and rows that share an id by their texts; ``file``
    numbers the files in that order and ``start`` counts the ids before a document in its file.
    A null or empty text is the end token alone; other columns are ignored; an empty table
    gives files without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    # The row number lets many equal rows spread over several files.
    order = [F.col("doc_id"), F.xxhash64("text"), F.col("row")]
    source = (docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"),
                          F.monotonically_increasing_id().alias("row"))
              .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))

    def pack(batches):
        file, start = TaskContext.get().partitionId(), 0
        encoder = token_encoder(shared.value)
        for batch in slices(batches, "text", TEXT_BYTES):
            if not batch.num_rows:
                continue
            texts = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            sizes = np.array([len(t) // 4 + 1 for t in texts])
            ids = np.frombuffer(b"".join(t + end for t in texts), dtype="<u4")
            ends = np.cumsum(sizes)
            blocks = -(-sizes // BLOCK)
            # Of all blocks in the batch: the number within the document, and the end.
            nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            stops = np.minimum(np.repeat(ends - sizes, blocks) + (nth + 1) * BLOCK, np.repeat(ends, blocks))
            words, firsts = encode(ids, stops)
            own = np.searchsorted(firsts, ends - sizes)
            edges = [*own, len(words)]
            places = np.searchsorted(firsts, np.concatenate([[0], stops[:-1]])) - np.repeat(own, blocks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(sizes), file, dtype=np.int32)),
                 pa.array(start + ends - sizes), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *blocks]), pa.int32()), pa.array(places, pa.int32())),
                 pa.array([words[a:b].astype("<u8").tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                names=["doc_id", "file", "start", "n_tokens", "blocks", "words"])
            start += int(ends[-1])

    kind = source.schema["doc_id"].dataType.simpleString()
    source.mapInArrow(pack, f"doc_id {kind}, file int, start long, n_tokens long, blocks array<int>, words binary") \
        .write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents below ``path``: id, ``start`` (ids of all documents before it), number of
    ids and their crc32 as little-endian 32-bit integers; with ``with_ids`` also the ids."""
    files = spark.read.parquet(path)
    # One row per file.
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    rows = files.join(F.broadcast(offsets), "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "words")

    def unpack(batches):
        for batch in slices(batches, "words"):
            packed = batch.column("words").to_pylist()
            ids, counts = decode(np.frombuffer(b"".join(packed), dtype="<u8"))
            ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *(len(w) // 8 for w in packed)])]
            documents = [ids[a:b] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()),
                 pa.array([zlib.crc32(d.tobytes()) for d in documents], pa.int64()),
                 *([pa.array([d.astype("<i8") for d in documents], pa.list_(pa.int64()))] if with_ids else [])],
                names=["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids])

    kind = files.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)


def tokenized_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as token files, and what the files hold of each."""
    path = run_dir(spark, "token_files")
    write_token_files(read_table(spark, sf_dir, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path)
