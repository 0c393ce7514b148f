"""Custom courses matched with the catalogued course whose holes lie at the same places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainstat.functions import distance_meters
from chainstat.functions.geo import EARTH_RADIUS_M
from chainstat.operators import keep_one

MATCH_METERS = 5.0
SPOT = ("tee_latitude", "tee_longitude", "target_latitude", "target_longitude")


def _position(lat: str, lon: str) -> list[Column]:
    """Metres from the centre of the earth along three axes: close places have close values at any longitude."""
    p, m = F.radians(lat), F.radians(lon)
    return [F.lit(EARTH_RADIUS_M) * axis for axis in (F.cos(p) * F.cos(m), F.cos(p) * F.sin(m), F.sin(p))]


def _cells(df: DataFrame, reach: float) -> DataFrame:
    """A row for each cube, four times as wide as the match distance, that lies within reach of the tee."""
    for name, value in zip("xyz", _position("tee_latitude", "tee_longitude")):
        sides = [F.floor((value + side) / (4 * MATCH_METERS)) for side in ((-reach, reach) if reach else (0.0,))]
        df = df.withColumn(name, F.explode(F.array_distinct(F.array(*sides))))
    return df


def course_spots(course_holes: DataFrame) -> DataFrame:
    """The distinct places of a tee and its target on each course."""
    key = F.coalesce("course_id", "course_name").alias("course_key")
    return course_holes.select(key, *SPOT).dropna().distinct()


def match_custom_courses(course_holes: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Per custom course, the catalogued course that most of its spots fit, and how many do.

    A spot fits a course that has a spot whose tee and target are both at most 5 m away.
    """
    spots = course_spots(course_holes).join(dim_course.select("course_key", "is_custom"), "course_key")
    custom = spots.where("is_custom").drop("is_custom")
    known = spots.where("not is_custom").select(
        F.col("course_key").alias("matched_course_key"), *[F.col(c).alias(f"known_{c}") for c in SPOT],
        *[F.col(c) for c in SPOT[:2]])
    known = _cells(known, 0.0).drop(*SPOT[:2])
    near = [distance_meters(f"{end}_latitude", f"{end}_longitude", f"known_{end}_latitude", f"known_{end}_longitude")
            <= MATCH_METERS for end in ("tee", "target")]
    # The margin outweighs rounding in the axes, far below a millimetre.
    fits = (_cells(custom, MATCH_METERS + 0.001).join(known, ["x", "y", "z"]).where(near[0] & near[1])
            .select("course_key", *SPOT, "matched_course_key").distinct()
            .groupBy("course_key", "matched_course_key").agg(F.count("*").alias("matched_spots")))
    best = keep_one(fits, ["course_key"], [F.col("matched_spots").desc(), F.col("matched_course_key")])
    counts = custom.groupBy("course_key").agg(F.count("*").alias("spots"))
    return (dim_course.where("is_custom").select("course_key").join(counts, "course_key", "left")
            .join(best, "course_key", "left")
            .select("course_key", F.coalesce("spots", F.lit(0)).cast("bigint").alias("spots"), "matched_course_key",
                    F.coalesce("matched_spots", F.lit(0)).cast("bigint").alias("matched_spots")))


__all__ = ["course_spots", "match_custom_courses"]
