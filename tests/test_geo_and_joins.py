import datetime as dt

from pyspark.sql import functions as F

from shiprisk.operators import geo
from shiprisk.operators.joins import with_positions, zip_join

T0 = dt.datetime(2026, 12, 1)


def _reply(i, place, minutes, status, lon=None, lat=None, body=None):
    if body is None and lon is not None:
        body = '{"features": [{"geometry": {"coordinates": [%s, %s]}}]}' % (lon, lat)
    return (i, place, T0 + dt.timedelta(minutes=minutes), status, body)


REPLY_SCHEMA = "reply_id long, place string, requested_at timestamp, http_status int, body string"


def _replies(spark):
    rows = [
        _reply(1, "A, S, C", 0, 429, body='{"statusCode": 429}'),
        _reply(2, "A, S, C", 5, 200, 10.0, 20.0),
        _reply(3, "A, S, C", 9, 200, 11.0, 21.0),
        _reply(4, "B, S, C", 1, 200, 1.0, 2.0),
        _reply(5, "B, S, C", 8, 500, body=None),
        _reply(6, "D, S, C", 2, 200, body='{"features": []}'),
        _reply(7, "E, S, C", 3, 200, body='{"features": [{"geometry": {"coord'),
    ]
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_resolved_places_latest_success(spark):
    got = {r["place"]: (r["dest_lat"], r["dest_lon"]) for r in geo.resolved_places(_replies(spark)).collect()}
    assert got == {"A, S, C": (21.0, 11.0), "B, S, C": (2.0, 1.0)}


def test_attach_coordinates_keeps_every_row(spark):
    orders = spark.createDataFrame(
        [(1, "A", "S", "C"), (2, "A", "S", "C"), (3, "Z", "S", "C"), (4, "A", None, "C"), (5, " A", "S", "C")],
        "id int, order_city string, order_state string, order_country string")
    out = geo.attach_coordinates(orders, geo.resolved_places(_replies(spark))).orderBy("id").collect()
    assert [r["id"] for r in out] == [1, 2, 3, 4, 5]
    assert [r["dest_lat"] for r in out] == [21.0, 21.0, None, None, None]
    assert out[3]["place_key"] is None


def test_unresolved_places_last_status(spark):
    orders = spark.createDataFrame(
        [("A", "S", "C"), ("D", "S", "C"), ("D", "S", "C"), ("Q", "S", "C")],
        "order_city string, order_state string, order_country string")
    lookup = geo.place_lookup(orders, _replies(spark))
    got = {r["place_key"]: (r["order_rows"], r["n_replies"], r["last_status"])
           for r in geo.unresolved_places(lookup, _replies(spark)).collect()}
    assert got == {"D, S, C": (2, 1, 200), "Q, S, C": (1, 0, None)}


def test_merged_replies_do_not_depend_on_batches_or_replays(spark, tmp_out):
    replies, late = _replies(spark), F.col("reply_id") > 3
    def rows(lookup):
        return {tuple(r) for r in lookup.collect()}
    one = rows(geo.merge_replies(replies, f"{tmp_out}/one"))
    # Parts that share days and places, in any order and some again.
    for part in (~late, F.col("reply_id") % 2 == 0, late, late, F.lit(True)):
        replayed = geo.merge_replies(replies.where(part), f"{tmp_out}/replayed")
    assert one == rows(replayed)
    places = {r[0]: r for r in one}
    # A later failure never erases a stored point.
    assert places["B, S, C"][1:3] == (2.0, 1.0) and places["B, S, C"][5] == 2
    assert places["D, S, C"][1] is None and places["D, S, C"][3] is None
    assert geo.merge_replies(replies.limit(0), f"{tmp_out}/none").count() == 0


def test_zip_join_independent_of_partitioning(spark):
    left = spark.range(0, 500).select((F.col("id") % 250).alias("k"), (F.col("id") * 2).alias("v"))
    right = spark.range(0, 480).select((F.col("id") % 240).alias("k2"), F.col("id").alias("w"))
    a = zip_join(left, right, ["k", "v"], ["k2", "w"]).select("position", "k", "v", "k2")
    b = zip_join(left.repartition(13), right.repartition(3), ["k", "v"], ["k2", "w"]).select("position", "k", "v", "k2")
    assert a.count() == 480
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("x"))
    rows = with_positions(df, ["x"]).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 1001))
    assert all(r["position"] == r["x"] + 1 for r in rows)


def test_positions_spread_a_hot_key(spark):
    # A third of the rows are copies of one key.
    hot = spark.range(0, 3000).select(F.lit(7).alias("x"))
    rest = spark.range(0, 6000).select((F.col("id") + 100).alias("x"))
    df = hot.unionByName(rest)
    out = with_positions(df, ["x"], num_partitions=6)
    per_part = out.where("x = 7").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_part) > 1
    rows = out.collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 9001))
    assert all((r["x"] == 7) == (r["position"] <= 3000) for r in rows)


def test_lookup_above_broadcast_bound_still_joins(spark):
    orders = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("A")).otherwise(F.concat(F.lit("P"), (F.col("id") % 50).cast("string")))
        .alias("order_city"), F.lit("S").alias("order_state"), F.lit("C").alias("order_country"), "id")
    lookup = geo.resolved_places(_replies(spark))
    small = geo.attach_coordinates(orders, lookup)
    shuffled = geo.attach_coordinates(orders, lookup, max_broadcast_rows=0)
    assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().sparkPlan().toString()
    assert shuffled.count() == 3000
    assert sorted(map(tuple, small.select("id", "dest_lat").collect())) == \
        sorted(map(tuple, shuffled.select("id", "dest_lat").collect()))


def test_variants_match_only_what_they_can_mean(spark):
    # Made-up places: spellings of one place, a city in two states, Unicode blanks.
    places = [("Lima", "Lima", "Peru")] * 2 + [("lima", "LIMA", "Peru"), ("Ica", "I", "Peru"), ("Ica", "J", "Peru"), ("Oslo", "O", "Norway")] \
        + [(" LIMA ", "lima ", "peru"), ("lima", None, "PERU"), ("ICA", None, "Peru"), ("Ica", "K", "Peru"), ("Lima", "Lima", None),
           ("Öslo", "O", "Norway"), ("oslo", None, "Norway\n")]
    orders = spark.createDataFrame(places, "order_city string, order_state string, order_country string")
    body = '{"features": [{"geometry": {"coordinates": [%d, 1]}}]}'
    known = ["Lima, Lima, Peru", "lima, LIMA, Peru", "Ica, I, Peru", "Ica, J, Peru", "Oslo, O, Norway"]
    replies = spark.createDataFrame([(i, p, dt.datetime(2026, 1, 1), 200, body % i) for i, p in enumerate(known)],
                                    "reply_id long, place string, requested_at timestamp, http_status int, body string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in geo.match_variants(orders, replies).collect()}
    lima, none = (1, 1, "Lima, Lima, Peru", 1.0, 0.0), (None, None, None)
    assert got == {places[6]: lima, places[7]: lima, places[8]: (1, 2, *none), places[9]: (1, 0, *none), places[10]: (1, 0, *none),
                   places[11]: (1, 0, *none), places[12]: (1, 1, "Oslo, O, Norway", 1.0, 4.0)}
