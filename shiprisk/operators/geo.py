"""Destination places, geocoder replies and distance enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.geo import haversine_km, place_key
from shiprisk.functions.geocode import parse_reply
from shiprisk.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from shiprisk.session import path_exists, shared_root

PLACE_PARTS = ("order_city", "order_state", "order_country")

# Characters that Unicode counts as white space.
WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def with_place_key(df: DataFrame, parts=PLACE_PARTS, name: str = "place_key") -> DataFrame:
    return df.withColumn(name, place_key(*parts))


def distinct_locations(orders: DataFrame, parts=PLACE_PARTS) -> DataFrame:
    """One row per distinct (city, state, country) as stored, NULL parts
    included, with its key and the number of order rows carrying it."""
    return (orders.groupBy(*parts).agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(*parts, place_key(*parts).alias("place_key"), "n_rows"))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Every stored reply with (is_json, n_features, lat, lon)."""
    p = parse_reply("http_status", "body")
    return replies.select("reply_id", "place", "requested_at", "http_status",
                          p.getField("is_json").alias("is_json"),
                          p.getField("n_features").alias("n_features"),
                          p.getField("lat").alias("lat"), p.getField("lon").alias("lon"))


def resolved_places(replies: DataFrame) -> DataFrame:
    """Key-unique lookup (place, dest_lat, dest_lon) from the latest successful
    reply per place (by requested_at, then reply_id). Places that never
    succeeded are absent."""
    # Only HTTP 200 replies can succeed; the status test reaches the scan, so
    # failed requests are never parsed.
    ok = parse_replies(replies.where(F.col("http_status") == 200)).where(F.col("lat").isNotNull())
    best = F.max_by(F.struct("lat", "lon"), F.struct("requested_at", "reply_id"))
    return (ok.groupBy("place").agg(best.alias("_p"))
              .select("place", F.col("_p.lat").alias("dest_lat"), F.col("_p.lon").alias("dest_lon")))


def attach_coordinates(orders: DataFrame, lookup: DataFrame,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add place_key, dest_lat and dest_lon to every order row, matching by key;
    a NULL or unknown key keeps the row with NULL coordinates."""
    keyed = with_place_key(orders)
    return lookup_join(keyed, lookup, "place_key", "place", max_broadcast_rows)


def enrich_distances(orders: DataFrame, replies: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Orders with destination coordinates and store-to-destination distance_km."""
    out = attach_coordinates(orders, resolved_places(replies), max_broadcast_rows)
    return out.withColumn("distance_km",
                          haversine_km("latitude", "longitude", "dest_lat", "dest_lon"))


def place_lookup(orders: DataFrame, replies: DataFrame,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per distinct non-NULL place key of the orders: coordinates (or
    NULLs), the number of order rows and whether the place resolved. The
    orders are reduced to their places before any join, so each place is
    resolved once however many rows carry it."""
    places = (with_place_key(orders).where(F.col("place_key").isNotNull())
              .groupBy("place_key").agg(F.count(F.lit(1)).alias("order_rows")))
    joined = lookup_join(places, resolved_places(replies), "place_key", "place", max_broadcast_rows)
    return joined.select("place_key", "dest_lat", "dest_lon", "order_rows",
                         F.col("dest_lat").isNotNull().alias("resolved"))


def geocode_coverage(enriched: DataFrame) -> DataFrame:
    """Resolved and failed order rows (not places) and their percentages."""
    agg = enriched.agg(F.count(F.lit(1)).alias("order_rows"),
                       F.count("dest_lat").alias("resolved_rows"))
    return agg.select(
        "order_rows", "resolved_rows",
        (F.col("order_rows") - F.col("resolved_rows")).alias("failed_rows"),
        F.try_divide(F.col("resolved_rows") * 100.0, F.col("order_rows")).alias("resolved_pct"),
        F.try_divide((F.col("order_rows") - F.col("resolved_rows")) * 100.0,
                     F.col("order_rows")).alias("failed_pct"))


def unresolved_places(lookup: DataFrame, replies: DataFrame) -> DataFrame:
    """Places of ``lookup`` without coordinates, with reply count and the status
    of the latest reply."""
    per_place = replies.groupBy("place").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.max_by("http_status", F.struct("requested_at", "reply_id")).alias("last_status"))
    missing = lookup.where(~F.col("resolved")).select("place_key", "order_rows")
    out = missing.join(per_place, missing.place_key == per_place.place, "left")
    return out.select("place_key", "order_rows",
                      F.coalesce("n_replies", F.lit(0)).cast("long").alias("n_replies"),
                      "last_status")


def merge_replies(replies: DataFrame, path: str) -> DataFrame:
    """Merge replies into the place lookup kept under ``path`` and return the lookup.

    The store holds the parsed replies, each once: replies merged before are left out by their
    id, and new ones are only ever added. So any split of the replies, merged in any order and
    again after a failure, gives the same lookup. Per place the newest success (by requested_at,
    then reply_id) supplies the point; a failure never erases one.
    """
    spark, parsed = replies.sparkSession, parse_replies(replies)
    stored = spark.read.schema(parsed.schema).parquet
    new = parsed.join(stored(path).select("reply_id"), "reply_id", "left_anti") if path_exists(spark, path) else parsed
    new.write.mode("append").parquet(path)
    success = F.when(F.col("lat").isNotNull(), F.struct("requested_at", "reply_id", "lat", "lon"))
    places = stored(path).groupBy("place").agg(
        F.max(success).alias("success"), F.max("requested_at").alias("last_attempt_at"), F.count(F.lit(1)).alias("attempts"))
    return places.select("place", "success.lat", "success.lon", F.col("success.requested_at").alias("last_success_at"),
                         "last_attempt_at", "attempts")


def match_variants(orders: DataFrame, replies: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """For every destination without coordinates, the resolved place that its text means.

    Texts are alike when they differ only in case and white space. A destination with a state
    means the place alike in all parts, one without a state the only place alike in city and
    country. With several such places none is chosen. Of stored spellings of one place the most
    frequent supplies the answer. Candidates are reduced to one row per text before the join,
    so no pairs arise.
    """
    shared_root(orders.sparkSession)
    alike = {f"like_{part}": F.trim(F.regexp_replace(F.lower(part), WHITE_SPACE, " ")) for part in PLACE_PARTS}
    places = lookup_join(distinct_locations(orders), resolved_places(replies), "place_key", "place", max_broadcast_rows) \
        .withColumns(alike).checkpoint()
    best = F.min_by(F.struct("place_key", "dest_lat", "dest_lon"), F.struct(-F.col("n_rows"), F.col("place_key")))
    exact = places.where(F.col("dest_lat").isNotNull()).groupBy(*alike).agg(best.alias("found"), F.lit(1).cast("long").alias("n_places"))
    stateless = exact.groupBy("like_order_city", "like_order_country").agg(
        F.first("found").alias("found"), F.count(F.lit(1)).alias("n_places")).withColumn("like_order_state", F.lit(None).cast("string"))
    options = exact.unionByName(stateless).withColumnRenamed("like_order_state", "state")
    matched = places.where(F.col("dest_lat").isNull()).drop("dest_lat", "dest_lon").join(
        options.withColumnsRenamed({"like_order_city": "city", "like_order_country": "country"}),
        (F.col("like_order_city") == F.col("city")) & (F.col("like_order_country") == F.col("country"))
        & F.col("like_order_state").eqNullSafe(F.col("state")), "left")
    sure = lambda field: F.when(F.col("n_places") == 1, F.col(f"found.{field}"))
    return matched.select(*PLACE_PARTS, F.col("n_rows").alias("order_rows"), F.coalesce("n_places", F.lit(0)).alias("n_places"),
                          sure("place_key").alias("matched_place_key"), sure("dest_lat").alias("dest_lat"),
                          sure("dest_lon").alias("dest_lon"))
