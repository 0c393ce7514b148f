"""Analytics marts and dashboard queries: wide hole and round tables, round search.

The wide ``rounds`` table pivots hole strokes and results into 27 columns and
sums throwing statistics with array functions over each round's played holes:
one pass, no shuffle, instead of a group-by per pivot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainstat.functions import date_parts, percent
from chainstat.operators import ordinal
from chainstat.plans.facts import STAT_NAMES
from chainstat.plans.warehouse import Warehouse

MAX_HOLES = 27


def _context(wh: Warehouse, df: DataFrame) -> DataFrame:
    """Attach course, layout and competitor names (dimension joins; AQE picks the strategy)."""
    course = wh.dim_course.select("course_key", F.col("course_name").alias("dim_course_name"))
    layout = wh.dim_layout.select("layout_key", F.col("layout_name").alias("dim_layout_name"),
                                  F.col("layout_full_name").alias("course_layout_name"),
                                  F.col("hole_count").alias("layout_hole_count"))
    return (df.join(course, "course_key", "left").join(layout, "layout_key", "left")
            .join(wh.competitors(), "competitor_id", "left"))


def hole_results(wh: Warehouse) -> DataFrame:
    """One row per played hole on a non-deleted card, with context, score and throwing statistics."""
    base = wh.base.where(~F.col("is_deleted")).select(
        "entry_id", "scorecard_id", "start_date", "course_key", "layout_key", "competitor_id",
        F.inline("played"))
    return _context(wh, base).select(
        "scorecard_id", F.col("start_date").alias("scorecard_date"), F.col("entry_id").alias("round_sk"),
        F.col("course_key").alias("course_sk"), F.col("dim_course_name").alias("course_name"),
        F.col("layout_key").alias("layout_sk"), "course_layout_name",
        F.col("competitor_id").alias("competitor_sk"), "competitor_name",
        F.col("hole_version").alias("hole_sk"), "hole_number", F.col("par").alias("hole_par"),
        F.col("strokes").alias("hole_strokes"), "hole_score", "hole_score_display", "hole_result",
        F.round(F.round("hole_distance") * F.lit(3.28084)).alias("hole_distance"), F.col("stats.has_throwing_stats").alias("has_throwing_stats"),
        *[F.col(f"stats.{s}").alias(s) for s in STAT_NAMES],
        F.col("stats.distance_made_from").alias("distance_made_from"),
        F.col("stats.zone_made_from").alias("zone_made_from"))


TALLIES = [("aces", ["Ace"]), ("eagles", ["Eagle"]), ("birdies", ["Birdie"]), ("pars", ["Par"]),
           ("bogeys", ["Bogey"]), ("doubles", ["Double Bogey"]), ("triples", ["Triple Bogey"]),
           ("quads_plus", ["Quadruple Bogey+"])]


def _count(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, lambda p: F.coalesce(pred(p), F.lit(False))))


def _sum(arr: Column, value) -> Column:
    vals = F.filter(F.transform(arr, lambda p: value(p).cast("bigint")), lambda v: v.isNotNull())
    return F.aggregate(vals, F.lit(0).cast("bigint"), lambda acc, v: acc + v)


def round_columns(played: Column) -> list[Column]:
    """Per-round aggregates over the played-hole array: nines, pivots, tallies, stat totals."""
    def at(k: int, field: str) -> Column:
        hit = F.filter(played, lambda p: p["hole_number"] == k)
        return F.get(hit, 0)[field]

    cols = [
        F.when(_count(played, lambda p: p["hole_number"].between(1, 9)) > 0,
               _sum(F.filter(played, lambda p: p["hole_number"].between(1, 9)), lambda p: p["hole_score"])
               ).alias("front_9"),
        F.when(_count(played, lambda p: p["hole_number"].between(10, 18)) > 0,
               _sum(F.filter(played, lambda p: p["hole_number"].between(10, 18)), lambda p: p["hole_score"])
               ).alias("back_9"),
        F.size(played).alias("holes_played"),
    ]
    cols += [at(k, "strokes").alias(f"hole_{k}") for k in range(1, MAX_HOLES + 1)]
    cols += [at(k, "hole_result").alias(f"result_{k}") for k in range(1, MAX_HOLES + 1)]
    cols += [_count(played, lambda p, names=names: p["hole_result"].isin(*names)).cast("bigint").alias(n)
             for n, names in TALLIES]
    cols += [_sum(played, lambda p, s=s: p["stats"][s]).alias(s) for s in STAT_NAMES]
    return cols


def rounds(wh: Warehouse) -> DataFrame:
    """One wide row per round on a finished card."""
    base = wh.base.where(F.col("is_finished"))
    df = _context(wh, base)
    return df.select(
        F.col("entry_id").alias("round_sk"), F.col("competitor_id").alias("player_sk"),
        F.col("competitor_full_name").alias("player"), "username",
        F.col("is_account").alias("is_account_user"), F.col("course_key").alias("course_sk"),
        F.col("dim_course_name").alias("course_name"), F.col("layout_key").alias("layout_sk"),
        "course_layout_name", F.col("dim_layout_name").alias("layout_name"),
        F.col("layout_hole_count").alias("hole_count"), F.col("round_format").alias("format"),
        F.col("start_date").alias("date"), *date_parts("start_date"), F.col("round_strokes").alias("strokes"),
        F.col("round_par").alias("par"), F.col("round_score").alias("score"),
        F.col("round_score_display").alias("score_display"), F.round("round_rating").alias("rating"),
        "starting_score", *round_columns(F.col("played")),
        F.col("entry_created_at").alias("created_date"), F.col("entry_updated_at").alias("updated_date"))


def _as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, date):
        return F.lit(value).cast("date").cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def search_base(wh: Warehouse, competitors: Sequence[str] = (), courses: Sequence[str] = (),
                layouts: Sequence[str] = (), formats: Sequence[str] = (), months: int | None = None,
                as_of=None, limit: int = 500) -> DataFrame:
    """Finished rounds filtered by optional lists and a months window, newest first, top ``limit``.

    An empty list means no filter; filters combine with AND. The months window
    keeps rounds on or after ``as_of`` minus ``months`` calendar months; without
    ``as_of`` (no finished rounds, so no latest date) there is no window.
    """
    df = wh.finished
    for col, values in (("competitor_id", competitors), ("course_key", courses),
                        ("layout_key", layouts), ("round_format", formats)):
        if values:
            df = df.where(F.col(col).isin(list(values)))
    if months is not None and as_of is not None:
        since = F.add_months(_as_timestamp(as_of).cast("date"), -int(months)).cast("timestamp_ntz")
        df = df.where(F.col("start_date") >= since)
    order = [F.col("start_date").desc_nulls_last(), F.col("round_rating").desc_nulls_last(),
             F.col("entry_id").asc_nulls_last()]
    top = df.orderBy(*order).limit(limit)
    # At most ``limit`` rows reach this single-partition window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


SEARCH_COLUMNS = ["rank", "entry_id", "start_date", "competitor_id", "course_key", "layout_key", "round_format",
                  "round_strokes", "round_score", "round_rating"]


def search_rounds(wh: Warehouse, **filters) -> DataFrame:
    return search_base(wh, **filters).select(*SEARCH_COLUMNS)


def rounds_summary(found: DataFrame) -> DataFrame:
    """One summary row over a search result (rows of ``search_base``).

    Each round's played-hole array is tallied in place, then one global
    aggregate (partial per task, final on one row) sums the rounds.
    """
    names = [("aces", "Ace"), ("eagles", "Eagle"), ("birdies", "Birdie"), ("pars", "Par"), ("bogeys", "Bogey"),
             ("doubles", "Double Bogey"), ("triples", "Triple Bogey"), ("quads", "Quadruple Bogey+")]
    p = F.col("played")
    per_round = found.select(
        "round_rating", "round_score", F.size(p).alias("_holes"),
        F.array_max(F.transform(p, lambda h: h["hole_number"])).alias("_widest"),
        *[_count(p, lambda h, name=name: h["hole_result"] == name).alias(n) for n, name in names])
    out = per_round.agg(
        F.count("*").alias("rounds"), F.avg("round_rating").alias("mean_rating"),
        F.avg("round_score").alias("mean_score"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n, _ in names],
        F.sum("_holes").alias("_holes"), F.max("_widest").alias("_widest"))
    return out.select(
        F.col("rounds").cast("bigint"), "mean_rating", "mean_score",
        *[F.col(n).cast("bigint") for n, _ in names],
        percent("birdies", "_holes").alias("birdie_pct"), percent("pars", "_holes").alias("par_pct"),
        percent("bogeys", "_holes").alias("bogey_pct"),
        F.greatest(F.coalesce(F.col("_widest"), F.lit(0)), F.lit(18)).cast("int").alias("card_width"))


def round_percentages(wh: Warehouse) -> DataFrame:
    """Per finished round: putting and fairway percentages of attempts, GIR and parked per hole played."""
    base = wh.finished.select("entry_id", "competitor_id", "start_date", *round_columns(F.col("played")))
    return base.select(
        "entry_id", "competitor_id", "start_date", "holes_played",
        percent("fairway_hits", "fairway_attempts").alias("fairway_pct"),
        percent("c1_putts_made", "c1_putts_attempted").alias("c1_pct"),
        percent("c1x_putts_made", "c1x_putts_attempted").alias("c1x_pct"),
        percent("c2_putts_made", "c2_putts_attempted").alias("c2_pct"),
        percent("gir_c2", "holes_played").alias("gir_c2_pct"),
        percent("gir_c1", "holes_played").alias("gir_c1_pct"),
        percent("parked", "holes_played").alias("parked_pct"))


def filter_options(wh: Warehouse, courses: Sequence[str] = ()) -> DataFrame:
    """Sorted distinct choices for the search filters."""
    fin = wh.finished.select("competitor_id", "course_key", "layout_key")
    players = (fin.select("competitor_id").distinct().join(wh.competitors(), "competitor_id")
               .select(F.lit("player").alias("kind"), F.col("competitor_name").alias("value")))
    course_names = (fin.select("course_key").distinct().join(wh.dim_course, "course_key")
                    .select(F.lit("course").alias("kind"), F.col("course_name").alias("value")))
    lay = fin.select("layout_key", "course_key").distinct()
    if courses:
        lay = lay.where(F.col("course_key").isin(list(courses)))
    layout_names = (lay.join(wh.dim_layout.select("layout_key", "layout_name"), "layout_key")
                    .select(F.lit("layout").alias("kind"), F.col("layout_name").alias("value")))
    allv = players.unionByName(course_names).unionByName(layout_names).where(F.col("value").isNotNull()).distinct()
    # Position within the kind in byte order, numbered in two levels over 3-character prefixes (a
    # prefix orders like the whole text), so no single task numbers every name of a kind.
    numbered = ordinal(allv, ["kind"], F.substring("value", 1, 3), [F.col("value")], name="ordinal")
    return numbered.select("kind", "value", F.col("ordinal").cast("int"))


__all__ = ["hole_results", "rounds", "search_base", "search_rounds", "rounds_summary", "round_percentages",
           "filter_options"]
