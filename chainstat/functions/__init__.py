"""Column expressions shared by the jobs: geometry, units, labels, times and keys.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from chainstat.functions.geo import bearing_degrees, cardinal_direction, distance_feet, distance_meters
from chainstat.functions.keys import surrogate_key
from chainstat.functions.labels import (
    hole_result, layout_type, play_order, score_display, sentence_case, split_first, split_second,
    zone_name,
)
from chainstat.functions.times import date_parts, iso_utc, localize, minutes_between
from chainstat.functions.units import (
    feet_to_meters, feet_to_miles, kelvin_to_fahrenheit, meters_to_feet, meters_to_miles, mps_to_mph,
    percent, zero_as_null,
)

__all__ = [
    "bearing_degrees", "cardinal_direction", "distance_feet", "distance_meters",
    "hole_result", "layout_type", "play_order", "score_display", "sentence_case", "split_first",
    "split_second", "zone_name", "date_parts", "iso_utc", "localize", "minutes_between", "feet_to_meters", "feet_to_miles",
    "kelvin_to_fahrenheit", "meters_to_feet", "meters_to_miles", "mps_to_mph", "percent", "zero_as_null", "surrogate_key",
]
