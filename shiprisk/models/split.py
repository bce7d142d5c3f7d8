"""Repeatable train/test assignment by a hash of a key.

The side of a row depends only on its key and the seed, never on partitioning
or row order, so reruns and other engines agree and repeats of a key stay on
one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_bucket(key, seed: int = 42, buckets: int = 100) -> Column:
    """First 8 hex digits of md5("<seed>:<key>") as an unsigned int, mod buckets."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, 8), 16, 10)
    return F.pmod(h.cast("long"), F.lit(buckets))


def keyed_split(df: DataFrame, key: str, train_pct: int = 80, seed: int = 42,
                out_col: str = "split") -> DataFrame:
    return df.withColumn(out_col, F.when(key_bucket(key, seed) < train_pct, F.lit("train"))
                         .otherwise(F.lit("test")))


def fold_of(key: str, folds: int, seed: int = 42) -> Column:
    """Cross-validation fold from a second hash of the key (independent of the
    train/test bucket)."""
    return key_bucket(key, seed + 1, folds).cast("int")


def split_train_test(df: DataFrame, weights=(0.8, 0.2), seed: int = 42,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Train and test sides. With ``key`` the side follows a hash of the key
    (repeatable across runs and engines); without it ``randomSplit`` is used,
    whose result depends on the input's partitioning."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    pct = int(round(100 * weights[0] / sum(weights)))
    marked = keyed_split(df, key, pct, seed, "_side")
    return (marked.where(F.col("_side") == "train").drop("_side"),
            marked.where(F.col("_side") == "test").drop("_side"))
