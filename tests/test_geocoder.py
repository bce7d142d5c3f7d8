import json

from pyspark.sql import functions as F

from shiprisk.operators import geo
from shiprisk.operators.geocoder import fetch_replies, places_to_fetch, with_reply_ids


def fake_service(place):
    """A made-up geocoder: places starting with X fail, others get a point
    derived from their text."""
    if place.startswith("X"):
        return 503, '{"statusCode": 503}'
    lon, lat = float(len(place)), float(ord(place[0]) % 90)
    return 200, json.dumps({"features": [{"geometry": {"coordinates": [lon, lat]}}]})


def broken_service(place):
    raise TimeoutError("no answer")


def test_only_new_places_are_fetched_and_merged(spark, tmp_out):
    places = spark.createDataFrame([("A, S, C",), ("B, S, C",), ("B, S, C",), ("X, S, C",), (None,)],
                                   "place_key string")
    lookup = spark.createDataFrame([("A, S, C", 1.0, 2.0)], "place string, lat double, lon double")
    todo = places_to_fetch(places, lookup)
    assert sorted(r[0] for r in todo.collect()) == ["B, S, C", "X, S, C"]
    replies = with_reply_ids(fetch_replies(todo, fake_service, concurrency=5, partitions=2), 1000).persist()
    assert sorted(r["place"] for r in replies.collect()) == ["B, S, C", "X, S, C"]
    merged = geo.merge_replies(replies, tmp_out)
    got = {r["place"]: r["lat"] for r in merged.collect()}
    assert got == {"B, S, C": float(ord("B") % 90), "X, S, C": None}
    assert replies.where(F.col("http_status") == 503).count() == 1


def test_failed_calls_are_stored_as_empty_replies(spark):
    todo = spark.createDataFrame([("Q, S, C",)], "place_key string")
    r = fetch_replies(todo, broken_service).first()
    assert r["place"] == "Q, S, C" and r["http_status"] is None and r["body"] is None
