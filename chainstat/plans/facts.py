"""Facts: scorecards, rounds, played holes and throws.

A round row carries the array of its played holes, each with the card's hole
attributes taken by position from the same card row, its throws (origin,
destination, type, made-from band) and its throwing statistics. Hole, throw and
statistic tables are ``inline`` views of that array, so building them costs
no shuffle and no join on (card, hole number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainstat.functions import (
    cardinal_direction, hole_result, iso_utc, kelvin_to_fahrenheit, meters_to_miles, minutes_between,
    mps_to_mph, play_order, score_display, zero_as_null, zone_name,
)
from chainstat.plans.dimensions import team_type


def fct_scorecard(cards: DataFrame) -> DataFrame:
    """One row per card that has a layout key, with duration, travel and weather in imperial units."""
    w = F.col("weather")
    miles = F.round(meters_to_miles("total_distance"), 2)
    return cards.where(F.col("layout_key").isNotNull()).select(
        "scorecard_id", "layout_key", "start_date", "end_date",
        minutes_between("start_date", "end_date").cast("bigint").alias("duration_minutes"),
        (F.col("starting_hole_index") + 1).alias("starting_hole"),
        F.col("custom_name").alias("scorecard_name"),
        F.when(miles != 0, miles).alias("miles_travelled"),
        F.when(F.col("step_count") != 0, F.col("step_count")).alias("step_count"),
        "floors_ascended", "floors_descended",
        F.round(kelvin_to_fahrenheit(w["temperature"])).alias("temperature"),
        cardinal_direction(w["wind"]["direction"], 8).alias("wind_direction"),
        F.round(mps_to_mph(w["wind"]["speed"])).alias("wind_speed"),
        w["humidity"].alias("humidity_percent"),
        w["cloudCoverPercent"].alias("cloud_cover_percent"),
        "is_finished", "is_deleted", "is_public", "version",
    )


def _sum_field(arr: Column, field: str) -> Column:
    """Sum of a struct field over an array, ignoring NULLs; NULL if none is set."""
    vals = F.filter(F.transform(arr, lambda x: x[field].cast("bigint")), lambda v: v.isNotNull())
    return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0).cast("bigint"), lambda acc, v: acc + v))


def _throw_array(ht: Column, par: Column) -> Column:
    """Throws of one hole with origin, destination, type, result at stake, feet and made-from band.

    Built in two passes so that zone names and the fairway count are computed
    once per throw and the classification reads them as plain fields.
    """
    def zones(t: Column, i: Column) -> Column:
        return F.struct(
            (i + 1).alias("throw_number"),
            F.coalesce(zone_name(F.get(ht, i - 1)["landingZone"]), F.lit("Tee Pad")).alias("throw_from"),
            zone_name(t["landingZone"]).alias("throw_to"),
            F.size(F.filter(F.slice(ht, 1, i), lambda x: x["landingZone"] == "center")).alias("fairway_k"),
            zero_as_null(t["distance"] * F.lit(3.28084)).alias("distance_ft"))

    def classify(z: Column) -> Column:
        frm, to, feet, n = z["throw_from"], z["throw_to"], z["distance_ft"], z["throw_number"]
        ttype = (F.when(frm == "Tee Pad", "Teeshot").when(frm == "Out of Bounds", "Penalty")
                 .when(frm == "Off Fairway", "Scramble").when(frm.isin("Circle 1", "Circle 2"), "Putt")
                 .when((frm == "Fairway") & (par - z["fairway_k"] >= 4), "Fairway")
                 .when(frm == "Fairway", "Approach"))
        made = F.when(to == "Basket",
                      F.when((frm == "Circle 1") & (feet < 11), "Tap In")
                      .when((frm == "Circle 1") & (feet < 22), "C1 Middle")
                      .when(frm == "Circle 1", "C1 Long")
                      .when((frm == "Circle 2") & (feet < 44), "C2 Short")
                      .when((frm == "Circle 2") & (feet < 55), "C2 Middle")
                      .when(frm == "Circle 2", "C2 Long")
                      .otherwise(frm))
        return F.struct(n.alias("throw_number"), frm.alias("throw_from"), to.alias("throw_to"),
                        ttype.alias("throw_type"), hole_result(n, par).alias("throw_for"),
                        feet.alias("distance_ft"), made.alias("made_from"))
    return F.transform(F.transform(ht, zones), classify)


STAT_NAMES = ["fairway_hits", "fairway_attempts", "gir_c2", "gir_c1", "parked", "c1_putts_made",
              "c1_putts_attempted", "c1x_putts_made", "c1x_putts_attempted", "c2_putts_made",
              "c2_putts_attempted"]


def _throw_stats(tarr: Column, par: Column) -> Column:
    """Throwing statistics of one played hole (NULL counts when no throw was recorded)."""
    def count(pred) -> Column:
        return F.size(F.filter(tarr, lambda t: F.coalesce(pred(t), F.lit(False))))

    def drive(t):
        return t["throw_type"].isin("Teeshot", "Fairway", "Approach")

    def safe(t):
        return ~t["throw_to"].isin("Out of Bounds", "Off Fairway")

    def green(t):
        return t["throw_to"].isin("Circle 2", "Circle 1", "Basket")

    def hit(t):
        n = t["throw_number"]
        return (((par <= 3) & (n == 1) & safe(t))
                | ((par == 4) & (n == 1) & drive(t) & safe(t))
                | ((par == 4) & (n == 2) & drive(t) & green(t))
                | ((par >= 5) & n.between(1, 2) & drive(t) & safe(t))
                | ((par >= 5) & (n == 3) & drive(t) & green(t)))

    def attempt(t):
        n = t["throw_number"]
        return (((par <= 3) & (n == 1)) | ((par == 4) & n.between(1, 2) & drive(t))
                | ((par >= 5) & n.between(1, 3) & drive(t)))

    def early(t):
        return t["throw_number"] < par

    def frm(t):
        return t["throw_from"]

    def to(t):
        return t["throw_to"]

    def made(t):
        return t["made_from"]

    dists = F.filter(F.transform(tarr, lambda t: t["distance_ft"]), lambda v: v.isNotNull())
    zones = F.filter(F.transform(tarr, lambda t: t["made_from"]), lambda v: v.isNotNull())
    fields = [
        count(hit), count(attempt),
        count(lambda t: early(t) & (frm(t).isin("Circle 2", "Circle 1") | (to(t) == "Basket"))),
        count(lambda t: early(t) & ((frm(t) == "Circle 1") | (to(t) == "Basket"))),
        count(lambda t: early(t) & (made(t) == "Tap In")),
        count(lambda t: (frm(t) == "Circle 1") & (to(t) == "Basket")),
        count(lambda t: frm(t) == "Circle 1"),
        count(lambda t: (frm(t) == "Circle 1") & (to(t) == "Basket") & (made(t) != "Tap In")),
        count(lambda t: (frm(t) == "Circle 1") & ~F.equal_null(made(t), F.lit("Tap In"))),
        count(lambda t: (frm(t) == "Circle 2") & (to(t) == "Basket")),
        count(lambda t: frm(t) == "Circle 2"),
    ]
    has = F.size(tarr) > 0
    cols = [F.when(has, f).alias(n) for f, n in zip(fields, STAT_NAMES)]
    return F.struct(has.alias("has_throwing_stats"), *cols,
                    F.get(dists, F.size(dists) - 1).alias("distance_made_from"),
                    F.get(zones, F.size(zones) - 1).alias("zone_made_from"))


ROUND_CONTEXT = ("course_key", "layout_key", "course_name", "layout_name", "start_date", "is_finished",
                 "is_deleted", "starting_hole_index", "hole_count", "created_at", "updated_at")


def round_base(cards: DataFrame, throws: bool = True) -> DataFrame:
    """One row per round on a card with a layout, with its played-hole array.

    A round needs at least one hole score and one participant. The competitor
    is the single player, or the team of its sorted distinct players. Most of the
    work goes into each hole's throws and their statistics; ``throws=False`` leaves them out.
    """
    c = cards.where(F.col("layout_key").isNotNull()).withColumn("card_par", _sum_field(F.col("holes"), "hole_par"))
    rows = c.select(*ROUND_CONTEXT, "scorecard_id", "card_par", "holes", F.explode("entries").alias("e"))
    e = F.col("e")
    ids = F.array_sort(F.array_distinct(F.filter(
        F.concat(F.coalesce(F.transform(e["players"], lambda p: p["objectId"]), F.array().cast("array<string>")),
                 F.coalesce(F.transform(e["users"], lambda p: p["objectId"]), F.array().cast("array<string>"))),
        lambda x: x.isNotNull())))
    rows = rows.where((F.size(e["holeScores"]) > 0) & (F.size(ids) > 0)).withColumn("member_ids", ids)
    # A column of its own, so that it is counted once for a round and not once for each of its holes.
    rows = rows.withColumn("n_played", F.size(F.filter(
        e["holeScores"], lambda hs, i: (hs["strokes"] > 0) & F.get(F.col("holes"), i).isNotNull())))
    starting_hole = F.col("starting_hole_index") + 1

    def hole_row(hs: Column, i: Column) -> Column:
        h = F.get(F.col("holes"), i)
        par = h["hole_par"]
        thrown = [_throw_array(F.coalesce(hs["holeThrows"], F.array().cast(
            "array<struct<landingZone:string,distance:double>>")), par).alias("throws")] if throws else []
        return F.struct(
            (i + 1).alias("hole_number"), h["hole_version"].alias("hole_version"),
            hs["strokes"].alias("strokes"), par.alias("par"),
            (hs["strokes"] - par).alias("hole_score"),
            score_display(hs["strokes"] - par).alias("hole_score_display"),
            hole_result(hs["strokes"], par).alias("hole_result"),
            play_order(i + 1, starting_hole, "n_played").alias("play_order"),
            h["hole_distance"].alias("hole_distance"),
            F.when(h.isNotNull(), F.lit(True)).alias("_has_hole"),
            *thrown)

    played = F.filter(F.transform(e["holeScores"], hole_row),
                      lambda p: (p["strokes"] > 0) & p["_has_hole"].isNotNull())
    if throws:
        # statistics read the finished throw array of each hole, so it is built once
        played = F.transform(played, lambda p: p.withField("stats", _throw_stats(p["throws"], p["par"])))
    strokes = _sum_field(e["holeScores"], "strokes")
    members = F.size("member_ids")
    return rows.select(
        e["objectId"].alias("entry_id"), "scorecard_id",
        F.when(members == 1, F.col("member_ids")[0]).otherwise(F.array_join("member_ids", "_")).alias("competitor_id"),
        F.when(members == 1, F.lit("Singles")).otherwise(team_type(members)).alias("round_format"),
        e["startingScore"].alias("starting_score"),
        strokes.alias("round_strokes"),
        F.col("card_par").alias("round_par"),
        (e["startingScore"] + strokes - F.col("card_par")).alias("round_score"),
        e["roundRating"].alias("round_rating"),
        iso_utc(e["updatedAt"]).alias("entry_updated_at"),
        iso_utc(e["createdAt"]).alias("entry_created_at"),
        "member_ids", *ROUND_CONTEXT, played.alias("played"),
    ).withColumn("round_score_display", score_display("round_score"))


FCT_ROUND_COLUMNS = ["entry_id", "scorecard_id", "competitor_id", "round_format", "starting_score",
                     "round_strokes", "round_par", "round_score", "round_score_display", "round_rating"]


def fct_round(base: DataFrame) -> DataFrame:
    return base.select(*FCT_ROUND_COLUMNS)


def played_holes(base: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per played hole (strokes > 0) of each round."""
    return base.select("entry_id", *extra, F.inline("played"))


FCT_ROUND_HOLE_COLUMNS = ["entry_id", "hole_number", "hole_version", "strokes", "par", "hole_score",
                          "hole_score_display", "hole_result", "play_order"]


def fct_round_hole(base: DataFrame) -> DataFrame:
    return played_holes(base).select(*FCT_ROUND_HOLE_COLUMNS)


FCT_THROW_COLUMNS = ["entry_id", "hole_number", "throw_number", "throw_from", "throw_to", "throw_type",
                     "throw_for", "distance_ft", "made_from"]


def fct_throw(base: DataFrame) -> DataFrame:
    return (played_holes(base).select("entry_id", "hole_number", F.inline("throws"))
            .select(*FCT_THROW_COLUMNS))


def throwing_stats(base: DataFrame) -> DataFrame:
    """Per played hole: fairway, greens in regulation, parked, circle putting, made-from."""
    return played_holes(base).select("entry_id", "hole_number", "par", "stats.*")


__all__ = ["fct_scorecard", "round_base", "fct_round", "played_holes", "fct_round_hole", "fct_throw",
           "throwing_stats"] 
