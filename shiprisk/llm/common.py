"""Words, hashes and written tables shared by the corpus operators.

A word is a run of characters other than space and the controls \\t to \\r, which is
what ``bytes.split()`` yields on UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from shiprisk.session import run_dir

MAX_CACHED_WORDS = 200_000


class WordHashes(dict):
    """64-bit hashes of words, remembered because words recur."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = values ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null text is empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = batch.column(column)
        step = max(1, int(batch.num_rows * limit / max(sizes.nbytes, limit)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back: later
    stages start from those files, also after executors are lost."""
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_shuffle(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the documents, so that a join with it shuffles. Stored links
    are small as files but many times larger as a broadcast, which Spark's driver has to build."""
    return df.hint("merge")


def free_name(name: str, df: DataFrame) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name in df.columns:
        name += "_"
    return name


def shard_count(spark: SparkSession) -> int:
    """Hash ranges to cut a table of fingerprints into; follows the shuffle partitions,
    which a session sets by the size of its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
