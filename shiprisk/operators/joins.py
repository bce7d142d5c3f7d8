"""Join helpers: size-checked broadcast lookups and the positional zip join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.session import shared_root

# Largest lookup (rows) shipped to every executor; beyond it the join shuffles
# and adaptive execution splits skewed partitions of the large side.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``small`` marked for broadcast when it has at most ``max_rows``
    rows, else unchanged.

    The side is first checkpointed to the shared checkpoint folder, so it is
    computed once for both the count and the join, and the join plan starts
    from stored rows rather than from the lineage that derived them.
    """
    shared_root(small.sparkSession)
    stored = small.checkpoint(eager=True)
    n = stored.count()
    return F.broadcast(stored) if n <= max_rows else stored


def lookup_join(big: DataFrame, lookup: DataFrame, big_key: str, lookup_key: str,
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join of ``big`` to a key-unique ``lookup``; every row of ``big`` is
    kept once and misses get NULL lookup columns."""
    side = checked_broadcast(lookup, max_rows)
    joined = big.join(side, big[big_key] == side[lookup_key], "left")
    return joined.drop(side[lookup_key]) if big_key != lookup_key else joined


def with_positions(df: DataFrame, order_cols: list[str], position_col: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position under the total order ``order_cols``.

    Rows are range-partitioned and sorted on the order, each partition numbers
    its rows, and a small table of per-partition counts gives every partition
    its offset. The numbered rows are checkpointed to the shared checkpoint
    folder, so the counts and the rows come from one materialised layout even
    if a task is retried. No step gathers the rows into one task, and the
    result does not depend on how ``df`` was partitioned. Rows equal in
    ``order_cols`` are interchangeable, so their relative positions may vary
    between runs.
    """
    shared_root(df.sparkSession)
    by = [num_partitions] if num_partitions else []
    # A row id taken before the exchange breaks ties, so that a run of equal
    # keys (say, many copies of one row) is spread over several ranges
    # instead of landing in one task. Equal rows are interchangeable, so the
    # tie order does not change the result.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    order = list(order_cols) + ["_tie"]
    ranged = (keyed.repartitionByRange(*by, *order)
                   .sortWithinPartitions(*order)
                   .drop("_tie")
                   .withColumn("_rid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    ranged = (ranged.withColumn("_pid", F.shiftright("_rid", 33))
                    .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is over a bounded table.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = ranged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return (out.withColumn(position_col, F.col("_offset") + F.col("_local") + 1)
               .drop("_rid", "_pid", "_local", "_offset"))


def zip_join(left: DataFrame, right: DataFrame, left_order: list[str], right_order: list[str],
             position_col: str = "position") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` under the
    explicit total orders; rows beyond the shorter side are dropped."""
    lp = with_positions(left, left_order, position_col)
    rp = with_positions(right, right_order, position_col)
    return lp.join(rp, position_col, "inner")
