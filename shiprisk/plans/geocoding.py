"""Destination places: keys, stored geocoder replies, the place lookup and the
distance enrichment every order report builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.operators import geo
from shiprisk.operators.joins import zip_join
from shiprisk.session import run_dir
from shiprisk.sources import files
from shiprisk.sources.tables import read_table

# Stored replies with the point of the first feature (lat, lon) when usable.
PARSED_REPLIES_SQL = """
SELECT reply_id, place, requested_at, http_status,
  (body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') AS is_json,
  CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.features') = 'ARRAY'
       THEN json_array_length(body, '$.features')::INTEGER END AS n_features,
  CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
        AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.features[0].geometry.coordinates') = 'ARRAY'
        AND json_array_length(body, '$.features[0].geometry.coordinates') >= 2
        AND json_type(body, '$.features[0].geometry.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(body, '$.features[0].geometry.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN 1 END AS usable,
  body
FROM (SELECT reply_id, place, requested_at, http_status,
             CASE WHEN json_valid(body) THEN body END AS body FROM geocode_replies) g
"""

PARSE_GEOCODE_REPLIES_SQL = f"""
SELECT reply_id, place, http_status, is_json, n_features,
  CASE WHEN usable = 1 THEN json_extract(body, '$.features[0].geometry.coordinates[1]')::DOUBLE END AS lat,
  CASE WHEN usable = 1 THEN json_extract(body, '$.features[0].geometry.coordinates[0]')::DOUBLE END AS lon
FROM ({PARSED_REPLIES_SQL}) r
"""

# Latest successful reply per place.
RESOLVED_PLACES_SQL = f"""
SELECT place, lat AS dest_lat, lon AS dest_lon FROM (
  SELECT place, lat, lon, row_number() OVER (PARTITION BY place ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM ({PARSE_GEOCODE_REPLIES_SQL}) p JOIN geocode_replies g USING (reply_id, place, http_status)
  WHERE lat IS NOT NULL) t
WHERE rn = 1
"""

# Every order row with place_key, destination point and distance_km.
ENRICHED_ORDERS_SQL = f"""
SELECT e.*, 2 * 6371.0 * atan2(sqrt(a), sqrt(greatest(0.0, 1.0 - a))) AS distance_km FROM (
  SELECT k.*, r.dest_lat, r.dest_lon,
    pow(sin(radians(r.dest_lat - k.latitude) / 2), 2)
      + cos(radians(k.latitude)) * cos(radians(r.dest_lat))
        * pow(sin(radians(r.dest_lon - k.longitude) / 2), 2) AS a
  FROM (SELECT o.*, o.order_city || ', ' || o.order_state || ', ' || o.order_country AS place_key
        FROM order_lines o) k
  LEFT JOIN ({RESOLVED_PLACES_SQL}) r ON k.place_key = r.place) e
"""


def _orders(spark, base):
    return read_table(spark, base, "order_lines")


def _replies(spark, base):
    return read_table(spark, base, "geocode_replies")


def enriched_orders(spark: SparkSession, base: str) -> DataFrame:
    """order_lines with place_key, dest_lat, dest_lon and distance_km."""
    return geo.enrich_distances(_orders(spark, base), _replies(spark, base))


DISTINCT_LOCATIONS_SQL = """
SELECT order_city, order_state, order_country,
  order_city || ', ' || order_state || ', ' || order_country AS place_key, count(*) AS n_rows
FROM order_lines GROUP BY order_city, order_state, order_country
"""


def distinct_locations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct destination triples with their row counts, so each place is
    geocoded once."""
    return geo.distinct_locations(_orders(spark, base))


def parse_geocode_replies(spark: SparkSession, base: str) -> DataFrame:
    """Every stored reply as (is_json, n_features, lat, lon)."""
    return geo.parse_replies(_replies(spark, base)).select(
        "reply_id", "place", "http_status", "is_json", "n_features", "lat", "lon")


GEOCODE_DESTINATIONS_SQL = f"""
SELECT k.place_key, r.dest_lat, r.dest_lon, k.order_rows, r.dest_lat IS NOT NULL AS resolved
FROM (SELECT order_city || ', ' || order_state || ', ' || order_country AS place_key, count(*) AS order_rows
      FROM order_lines GROUP BY 1 HAVING place_key IS NOT NULL) k
LEFT JOIN ({RESOLVED_PLACES_SQL}) r ON k.place_key = r.place
"""


def geocode_destinations(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Resolve every distinct destination place once and write the lookup, as a
    Parquet table keyed by place_key and as a header CSV file set."""
    out_dir = out_dir or run_dir(spark, "place_lookup")
    lookup = geo.place_lookup(_orders(spark, base), _replies(spark, base))
    lookup.write.mode("overwrite").parquet(f"{out_dir}/parquet")
    saved = spark.read.parquet(f"{out_dir}/parquet")
    files.write_csv(saved.select("place_key", "dest_lat", "dest_lon"), f"{out_dir}/csv")
    return saved


ENRICH_ORDER_DISTANCES_SQL = f"""
SELECT order_item_id, order_id, place_key, dest_lat, dest_lon, distance_km FROM ({ENRICHED_ORDERS_SQL}) e
"""


def enrich_order_distances(spark: SparkSession, base: str) -> DataFrame:
    """Every order line with its destination point and great-circle distance."""
    return enriched_orders(spark, base).select(
        "order_item_id", "order_id", "place_key", "dest_lat", "dest_lon", "distance_km")


GEOCODE_COVERAGE_SQL = f"""
SELECT count(*) AS order_rows, count(dest_lat) AS resolved_rows, count(*) - count(dest_lat) AS failed_rows,
  100.0 * count(dest_lat) / count(*) AS resolved_pct, 100.0 * (count(*) - count(dest_lat)) / count(*) AS failed_pct
FROM ({ENRICHED_ORDERS_SQL}) e
"""


def geocode_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of order rows (not places) with resolved coordinates."""
    return geo.geocode_coverage(enriched_orders(spark, base))


UNRESOLVED_PLACES_SQL = f"""
SELECT d.place_key, d.order_rows, coalesce(g.n_replies, 0) AS n_replies, g.last_status
FROM ({GEOCODE_DESTINATIONS_SQL}) d
LEFT JOIN (SELECT place, count(*) AS n_replies,
                  arg_max(http_status, epoch_us(requested_at)::HUGEINT * 100000000000 + reply_id) AS last_status
           FROM geocode_replies GROUP BY place) g ON d.place_key = g.place
WHERE NOT d.resolved
"""


def unresolved_places(spark: SparkSession, base: str) -> DataFrame:
    """Places without coordinates, the order rows they affect and the last answer."""
    lookup = geo.place_lookup(_orders(spark, base), _replies(spark, base))
    return geo.unresolved_places(lookup, _replies(spark, base))


PLACE_LOOKUP_UPSERT_SQL = f"""
WITH p AS (SELECT r.*, g.requested_at FROM ({PARSE_GEOCODE_REPLIES_SQL}) r JOIN geocode_replies g USING (reply_id))
SELECT place,
  max_by(lat, CASE WHEN lat IS NOT NULL THEN epoch_us(requested_at)::HUGEINT * 100000000000 + reply_id END) AS lat,
  max_by(lon, CASE WHEN lat IS NOT NULL THEN epoch_us(requested_at)::HUGEINT * 100000000000 + reply_id END) AS lon,
  max(CASE WHEN lat IS NOT NULL THEN requested_at END) AS last_success_at,
  max(requested_at) AS last_attempt_at, count(*) AS attempts
FROM p GROUP BY place
"""


def place_lookup_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge the stored replies into the place lookup; those merged before change nothing."""
    return geo.merge_replies(_replies(spark, base), out_dir or run_dir(spark, "place_lookup_upsert"))


def export_place_lookup_csv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the place lookup as header CSV (no index column) and read it back
    with a declared schema."""
    out_dir = out_dir or run_dir(spark, "place_lookup_csv")
    lookup = geo.place_lookup(_orders(spark, base), _replies(spark, base)) \
        .select("place_key", "dest_lat", "dest_lon")
    files.write_csv(lookup, out_dir)
    return files.read_csv(spark, out_dir, "place_key string, dest_lat double, dest_lon double")


EXPORT_PLACE_LOOKUP_CSV_SQL = f"SELECT place_key, dest_lat, dest_lon FROM ({GEOCODE_DESTINATIONS_SQL}) d"


MATCH_PLACE_VARIANTS_SQL = f"""
WITH places AS (
  SELECT order_city, order_state, order_country, place_key, n_rows, dest_lat, dest_lon,
    trim(regexp_replace(lower(order_city), '{geo.WHITE_SPACE}', ' ', 'g')) AS city,
    trim(regexp_replace(lower(order_state), '{geo.WHITE_SPACE}', ' ', 'g')) AS state,
    trim(regexp_replace(lower(order_country), '{geo.WHITE_SPACE}', ' ', 'g')) AS country
  FROM ({DISTINCT_LOCATIONS_SQL}) d LEFT JOIN ({RESOLVED_PLACES_SQL}) r ON d.place_key = r.place),
pairs AS (
  SELECT u.order_city, u.order_state, u.order_country, u.n_rows, r.place_key, r.dest_lat, r.dest_lon, r.state,
    row_number() OVER (PARTITION BY u.order_city, u.order_state, u.order_country ORDER BY r.n_rows DESC, r.place_key) AS nth
  FROM places u LEFT JOIN places r ON r.dest_lat IS NOT NULL AND r.city = u.city AND r.country = u.country
    AND (u.state IS NULL OR r.state = u.state)
  WHERE u.dest_lat IS NULL)
SELECT order_city, order_state, order_country, any_value(n_rows) AS order_rows, count(DISTINCT state) AS n_places,
  CASE WHEN count(DISTINCT state) = 1 THEN max(place_key) FILTER (WHERE nth = 1) END AS matched_place_key,
  CASE WHEN count(DISTINCT state) = 1 THEN max(dest_lat) FILTER (WHERE nth = 1) END AS dest_lat,
  CASE WHEN count(DISTINCT state) = 1 THEN max(dest_lon) FILTER (WHERE nth = 1) END AS dest_lon
FROM pairs GROUP BY order_city, order_state, order_country
"""


def match_place_variants(spark: SparkSession, base: str) -> DataFrame:
    """The resolved place that each unresolved destination text means, if only one can be meant."""
    return geo.match_variants(_orders(spark, base), _replies(spark, base))


POSITIONAL_ZIP_JOIN_SQL = f"""
SELECT l.position, l.order_item_id, l.shipping_mode, r.place_key, r.dest_lat, r.dest_lon
FROM (SELECT row_number() OVER (ORDER BY order_item_id, shipping_mode) AS position, order_item_id, shipping_mode
      FROM order_lines) l
JOIN (SELECT row_number() OVER (ORDER BY order_item_id, shipping_mode) AS position, place_key, dest_lat, dest_lon
      FROM ({ENRICHED_ORDERS_SQL}) e) r USING (position)
"""


def positional_zip_join(spark: SparkSession, base: str) -> DataFrame:
    """Pair order rows with separately computed coordinates by position under
    the same explicit total order (order_item_id, shipping_mode)."""
    orders = _orders(spark, base)
    left = orders.select("order_item_id", "shipping_mode")
    right = geo.enrich_distances(orders, _replies(spark, base)).select(
        F.col("order_item_id").alias("r_id"), F.col("shipping_mode").alias("r_mode"),
        "place_key", "dest_lat", "dest_lon")
    out = zip_join(left, right, ["order_item_id", "shipping_mode"], ["r_id", "r_mode"])
    return out.select("position", "order_item_id", "shipping_mode", "place_key", "dest_lat", "dest_lon")
