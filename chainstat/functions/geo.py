"""Great-circle geometry on latitude/longitude pairs held as two DOUBLE columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
FEET_PER_METER = 3.28084

# Compass point names clockwise from north, for 4, 8 and 16 sectors.
COMPASS_POINTS = {
    4: ["N", "E", "S", "W"],
    8: ["N", "NE", "E", "SE", "S", "SW", "W", "NW"],
    16: ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
         "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"],
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_meters(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def distance_feet(lat1, lon1, lat2, lon2) -> Column:
    return distance_meters(lat1, lon1, lat2, lon2) * F.lit(FEET_PER_METER)


def bearing_degrees(lat1, lon1, lat2, lon2) -> Column:
    """Initial great-circle bearing from point 1 to point 2, in [0, 360)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    y = F.sin(dl) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    return F.pmod(F.degrees(F.atan2(y, x)) + F.lit(360.0), F.lit(360.0))


def cardinal_direction(degrees, points: int = 8) -> Column:
    """Compass point of a bearing: sectors centred on N, lower bound inclusive.

    360 counts as N; a bearing outside [0, 360] or NULL gives NULL.
    """
    if points not in COMPASS_POINTS:
        raise ValueError(f"points must be 4, 8 or 16, not {points!r}")
    names = COMPASS_POINTS[points]
    width = 360.0 / points
    d = _col(degrees).cast("double")
    idx = F.pmod(F.floor((d + F.lit(width / 2)) / F.lit(width)), F.lit(points)).cast("int")
    label = F.get(F.array(*[F.lit(n) for n in names]), idx)
    return F.when((d >= 0) & (d <= 360), label)
