"""Reading stored geocoder replies.

A successful reply is a JSON object whose ``features`` array lists candidate
points; the first feature is the answer and its ``geometry.coordinates`` are
written longitude first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiprisk.functions.feed import is_json_object

REPLY_SCHEMA = "struct<features: array<variant>>"


def _number(feature: Column, path: str) -> Column:
    """The JSON number at ``path``; NULL for any other type."""
    v = F.try_variant_get(feature, path, "variant")
    return F.when(F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(feature, path, "double"))


def parse_reply(status, body) -> Column:
    """Struct (is_json, n_features, lat, lon) of one stored reply.

    lat and lon come from the first feature when the HTTP status is 200 and
    its coordinates start with two numbers; otherwise both are NULL.
    """
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    ok = is_json_object(b)
    features = F.from_json(b, REPLY_SCHEMA).getField("features")
    lon, lat = (_number(F.get(features, 0), f"$.geometry.coordinates[{i}]") for i in (0, 1))
    usable = ok & (s == 200) & lon.isNotNull() & lat.isNotNull()
    return F.struct(
        ok.alias("is_json"),
        F.when(ok & features.isNotNull(), F.size(features)).cast("int").alias("n_features"),
        F.when(usable, lat).alias("lat"),
        F.when(usable, lon).alias("lon"),
    )
