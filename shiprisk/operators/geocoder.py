"""Resolve new places with a geocoding web service.

Only places the lookup does not hold yet are requested. The places are spread
over the executors and each task keeps a small pool of concurrent requests
(five by default), so the request rate grows with the cluster while every
place is asked once per run. Replies are stored as rows of the same shape as
the stored-replies table and merged into the lookup with
``shiprisk.operators.geo.merge_replies``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A fetch function takes the place text and returns (http_status, body text).
Fetch = Callable[[str], tuple[int | None, str | None]]

REPLY_ROWS_SCHEMA = "place string, requested_at timestamp, http_status int, body string"


def places_to_fetch(places: DataFrame, lookup: DataFrame, place_col: str = "place_key") -> DataFrame:
    """Distinct non-NULL places that have no point in the lookup yet."""
    known = lookup.where(F.col("lat").isNotNull()).select(F.col("place").alias(place_col))
    wanted = places.select(place_col).where(F.col(place_col).isNotNull()).distinct()
    return wanted.join(known, place_col, "left_anti")


def fetch_replies(places: DataFrame, fetch: Fetch, concurrency: int = 5,
                  place_col: str = "place_key", partitions: int | None = None) -> DataFrame:
    """Call ``fetch`` once per place, ``concurrency`` calls at a time per task;
    a failing call is stored as a reply with NULL status and body."""

    def call(place: str) -> tuple:
        try:
            status, body = fetch(place)
        except Exception:  # a failed request is a reply without content
            status, body = None, None
        return place, pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)), status, body

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                rows = list(pool.map(call, batch[place_col].tolist()))
                yield pd.DataFrame(rows, columns=["place", "requested_at", "http_status", "body"]) \
                    .astype({"http_status": "Int32"})

    todo = places.select(place_col)
    if partitions:
        todo = todo.repartition(partitions)
    return todo.mapInPandas(run, REPLY_ROWS_SCHEMA)


def with_reply_ids(replies: DataFrame, first_id: int) -> DataFrame:
    """Number new replies after the largest id already stored."""
    return replies.withColumn("reply_id", F.lit(first_id) + F.monotonically_increasing_id())
