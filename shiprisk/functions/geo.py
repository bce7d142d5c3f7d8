"""Place keys and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def place_key(city, state, country) -> Column:
    """``"city, state, country"`` exactly as stored; NULL when any part is NULL.

    ``concat`` (unlike ``concat_ws``) propagates NULL, so a missing state gives
    a missing key rather than a shortened one.
    """
    return F.concat(_col(city), F.lit(", "), _col(state), F.lit(", "), _col(country))


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; NULL when any input is NULL.

    ``1 - a`` is clamped at zero so that rounding near antipodes cannot make
    the square root NaN; the clamp keeps NULL inputs NULL.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(0.0), F.lit(1.0) - a)))
