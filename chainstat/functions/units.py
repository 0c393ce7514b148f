"""Unit conversions and small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors as used throughout the warehouse (note: a mile is taken as 1609 m).
FEET_PER_METER = 3.28084
METERS_PER_FOOT = 0.3048
FEET_PER_MILE = 5280.0
METERS_PER_MILE = 1609.0
MPH_PER_MPS = 2.23694


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def meters_to_feet(c) -> Column:
    return _col(c) * F.lit(FEET_PER_METER)


def feet_to_meters(c) -> Column:
    return _col(c) * F.lit(METERS_PER_FOOT)


def feet_to_miles(c) -> Column:
    return _col(c) / F.lit(FEET_PER_MILE)


def meters_to_miles(c) -> Column:
    return _col(c) / F.lit(METERS_PER_MILE)


def kelvin_to_fahrenheit(c) -> Column:
    return (_col(c) - F.lit(273.15)) * F.lit(1.8) + F.lit(32.0)


def mps_to_mph(c) -> Column:
    return _col(c) * F.lit(MPH_PER_MPS)


def zero_as_null(c, scale: int = 0) -> Column:
    """Round, and treat a rounded zero as 'not recorded'."""
    r = F.round(_col(c), scale)
    return F.when(r != 0, r)


def percent(numerator, denominator) -> Column:
    """numerator / denominator x 100, or 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(numerator).cast("double") * 100.0, _col(denominator).cast("double")),
                      F.lit(0.0))
