"""Player, course and hole statistics over finished rounds.

Inputs are rounds on finished, non-deleted cards (``Warehouse.finished``) with
their played-hole arrays. Round order is (start_date, entry_id). Statistics
within one round (nines, turkeys, bounce-backs, bogeyless) are array functions
on the round row; statistics across rounds are group-bys with partial
aggregation, or windows where order matters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainstat.functions import percent
from chainstat.operators import Running, keep_one, ordinal, running_aggregates

ROUND_ORDER = ("start_date", "entry_id")


def _count(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, lambda p: F.coalesce(pred(p), F.lit(False))))


def _holes(fin: DataFrame, *extra: str) -> DataFrame:
    return fin.select("entry_id", "competitor_id", "layout_key", "start_date", *extra, F.inline("played"))


def _day(c: str = "start_date") -> Column:
    return F.to_date(c)


def player_rating_history(fin: DataFrame, n: int = 20) -> DataFrame:
    """Mean of each competitor's last ``n`` rated rounds, at each day's last rated round.

    Rated rounds are numbered per competitor in round order and summed as
    running totals (exact decimals), both in two levels (``running_aggregates``),
    so a competitor with a large share of all rounds is spread over its days.
    The mean over the last ``n`` is the difference of the running total at the
    round and ``n`` rounds earlier, found by an equi-join on (competitor, number).
    """
    rated = fin.where(F.col("round_rating").isNotNull()).select(
        "competitor_id", "entry_id", "start_date", F.col("round_rating").cast("decimal(38,12)").alias("_r"))
    order = [F.col(c).asc_nulls_first() for c in ROUND_ORDER]
    run = running_aggregates(rated, ["competitor_id"], _day(), order, [
        Running("_seq", "sum", F.lit(1).cast("bigint")), Running("_total", "sum", F.col("_r"))])
    last = keep_one(run.withColumn("rating_date", _day()), ["competitor_id", "rating_date"],
                    [F.col("start_date").desc_nulls_last(), F.col("entry_id").desc()])
    earlier = run.select(F.col("competitor_id").alias("_c"), (F.col("_seq") + n).alias("_at"),
                         F.col("_total").alias("_before"))
    j = last.join(earlier, (F.col("competitor_id") == F.col("_c")) & (F.col("_seq") == F.col("_at")), "left")
    rounds = F.least(F.col("_seq"), F.lit(n))
    mean = (F.col("_total") - F.coalesce(F.col("_before"), F.lit(0))) / rounds
    return j.select("competitor_id", "rating_date", mean.cast("double").alias("rating"),
                    rounds.cast("int").alias("rounds"))


def rating_history_wide(history: DataFrame, competitors: Sequence[str]) -> DataFrame:
    """Rating history of chosen competitors as one row per date and one column per competitor.

    The competitors are listed explicitly, so the pivot needs no pass to find
    its columns and the column set is known before the data is read.
    """
    return (history.where(F.col("competitor_id").isin(list(competitors)))
            .groupBy("rating_date").pivot("competitor_id", list(competitors)).agg(F.first("rating"))
            .orderBy("rating_date"))


def _round_tallies(fin: DataFrame) -> DataFrame:
    p = F.col("played")
    return fin.select(
        "*",
        _count(p, lambda h: h["strokes"] == 1).alias("r_aces"),
        _count(p, lambda h: (h["hole_score"] <= -1) & (h["strokes"] != 1)).alias("r_birdies"),
        F.size(p).alias("r_holes"),
        (_count(p, lambda h: h["hole_score"] > 0) == 0).alias("r_bogeyless"))


def monthly_summary(fin: DataFrame, history: DataFrame) -> DataFrame:
    """Per competitor and month: rating and change, rounds, ratings, new layout records, aces, shares."""
    order = [F.col(c).asc_nulls_first() for c in ROUND_ORDER]
    r = running_aggregates(_round_tallies(fin), ["competitor_id", "layout_key"], _day(), order,
                           [Running("_prev_best", "min", F.col("round_score"), inclusive=False)])
    r = r.withColumn("month", F.date_format("start_date", "yyyy-MM"))
    monthly = r.groupBy("competitor_id", "month").agg(
        F.count("*").alias("rounds"), F.avg("round_rating").alias("mean_rating"),
        F.max("round_rating").alias("best_rating"),
        F.count_if(F.col("round_score") < F.col("_prev_best")).alias("new_records"),
        F.sum("r_aces").cast("bigint").alias("aces"),
        percent(F.sum("r_birdies"), F.sum("r_holes")).alias("birdie_pct"),
        F.count_if("r_bogeyless").alias("bogeyless_rounds"))
    hist = (history.withColumn("month", F.date_format("rating_date", "yyyy-MM"))
            .groupBy("competitor_id", "month").agg(F.max_by("rating", "rating_date").alias("rating")))
    out = monthly.join(hist, ["competitor_id", "month"], "left")
    prev = Window.partitionBy("competitor_id").orderBy("month")
    return out.select("competitor_id", "month", "rating",
                      (F.col("rating") - F.lag("rating").over(prev)).alias("rating_change"),
                      "rounds", "mean_rating", "best_rating", F.col("new_records").cast("bigint"), "aces",
                      "birdie_pct", F.col("bogeyless_rounds").cast("bigint"))


def course_records(fin: DataFrame, attributes: DataFrame | None = None, top: int = 100) -> DataFrame:
    """Best score, best rating and rounds per (layout, competitor, format); the ``top`` by rounds."""
    rec = fin.groupBy("layout_key", "competitor_id", "round_format").agg(
        F.min("round_score").alias("best_score"), F.max("round_rating").alias("best_rating"),
        F.count("*").alias("rounds"))
    best = rec.orderBy(F.col("rounds").desc(), "layout_key", "competitor_id", "round_format").limit(top)
    if attributes is None:
        return best.select("*", F.lit(None).cast("string").alias("state"),
                           F.lit(None).cast("boolean").alias("is_retired"))
    attrs = attributes.select(F.col("layout_id").alias("layout_key"), "state", "is_retired")
    return best.join(attrs, "layout_key", "left").select(
        "layout_key", "competitor_id", "round_format", "best_score", "best_rating", "rounds", "state",
        "is_retired")


def _division_shares(fin: DataFrame, bands: DataFrame) -> DataFrame:
    """Per competitor, the percentage of rated rounds in each rating division.

    Rounds are first counted by whole rating, so what is matched with the divisions is a few hundred
    counts for each competitor, whatever their rounds and however many divisions there are.
    """
    counts = (fin.where(F.col("round_rating").isNotNull()).groupBy("competitor_id", F.round("round_rating").alias("rating"))
              .agg(F.count("*").alias("n")).groupBy("competitor_id").agg(F.collect_list(F.struct("rating", "n")).alias("counts")))
    every = bands.agg(F.array_sort(F.collect_list(F.struct("division", "min_rating", "max_rating")))).scalar()
    total = lambda found: F.aggregate(found, F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"])

    def share(band: Column, counts: Column) -> Column:
        inside = F.filter(counts, lambda c: (c["rating"] >= F.coalesce(band["min_rating"], c["rating"]))
                          & (c["rating"] <= F.coalesce(band["max_rating"], c["rating"])))
        return F.struct(band["division"].alias("k"), percent(total(inside), total(counts)).alias("v"))

    return counts.withColumn("bands", every).select("competitor_id", F.map_from_entries(
        F.transform("bands", lambda band: share(band, F.col("counts")))).alias("division_pct"))


def player_stats(fin: DataFrame, bands: DataFrame) -> DataFrame:
    """Career statistics per competitor; ``bands`` holds the rating divisions (division, min_rating, max_rating)."""
    holes = _holes(fin).groupBy("competitor_id").agg(
        F.count("*").alias("holes"), F.sum("strokes").cast("bigint").alias("strokes"))
    rating = F.col("round_rating")
    per = fin.groupBy("competitor_id").agg(
        F.count("*").alias("rounds"), F.count_distinct("course_key").alias("courses"),
        F.avg("round_score").alias("mean_score"), F.avg(rating).alias("mean_rating"),
        F.median(rating).alias("median_rating"), F.max(rating).alias("best_rating"),
        F.min(rating).alias("worst_rating"), F.stddev_samp(rating).alias("rating_stddev"))
    every = bands.agg(F.array_sort(F.collect_list("division"))).scalar()
    unrated = F.map_from_entries(F.transform("divisions", lambda d: F.struct(d.alias("k"), F.lit(0.0).alias("v"))))
    return per.join(holes, "competitor_id", "left").join(_division_shares(fin, bands), "competitor_id", "left").withColumn("divisions", every).select(
        "competitor_id", "rounds", F.coalesce("holes", F.lit(0)).cast("bigint").alias("holes"),
        F.coalesce("strokes", F.lit(0)).cast("bigint").alias("strokes"), F.col("courses").cast("bigint"),
        "mean_score", "mean_rating", "median_rating", "best_rating", "worst_rating", "rating_stddev",
        F.coalesce("division_pct", unrated).alias("division_pct"))


STAT_METRICS = ["rounds", "holes", "strokes", "courses", "mean_score", "mean_rating", "median_rating",
                "best_rating", "worst_rating", "rating_stddev"]


def player_stats_summary(stats: DataFrame, competitors: Sequence[str] | None = None) -> DataFrame:
    """Career statistics as a long (metric, competitor, value) table for the chosen competitors."""
    casted = stats.select("competitor_id", *[F.col(m).cast("double") for m in STAT_METRICS])
    long = casted.unpivot("competitor_id", STAT_METRICS, "metric", "value")
    if competitors is None:
        return long.select("metric", "competitor_id", "value")
    spark = stats.sparkSession
    wanted = spark.createDataFrame([(c,) for c in dict.fromkeys(competitors)], "competitor_id string")
    # every chosen competitor gets one row per metric, found or not
    grid = wanted.select("competitor_id", F.explode(F.array(*[F.lit(m) for m in STAT_METRICS])).alias("metric"))
    return (grid.join(long, ["competitor_id", "metric"], "left")
            .select("metric", "competitor_id", "value"))


def _bounce_pairs(p: Column) -> tuple[Column, Column]:
    """(holes after a hole over par, bounce-backs among them) of one round's played array."""
    over = F.transform(F.filter(p, lambda h: h["hole_score"] > 0), lambda h: h["hole_number"])
    after = F.filter(p, lambda h: F.array_contains(over, h["hole_number"] - 1))
    return F.size(after), _count(after, lambda h: h["hole_score"] < 0)


def _nine(p: Column, lo: int, hi: int) -> Column:
    nine = F.filter(p, lambda h: h["hole_number"].between(lo, hi))
    total = F.aggregate(nine, F.lit(0).cast("bigint"), lambda acc, h: acc + F.coalesce(h["hole_score"], F.lit(0)))
    return F.when(F.size(F.array_distinct(F.transform(nine, lambda h: h["hole_number"]))) == hi - lo + 1, total)


def course_stats(fin: DataFrame, layouts: DataFrame, courses: DataFrame) -> DataFrame:
    """Per layout: size, par, rounds, players, score spread, best nines, aces, result shares, rates."""
    p = F.col("played")
    after, bounced = _bounce_pairs(p)
    r = fin.select(
        "layout_key", "competitor_id", "round_par", "round_score",
        _nine(p, 1, 9).alias("front_9"), _nine(p, 10, 18).alias("back_9"),
        _count(p, lambda h: h["strokes"] == 1).alias("aces"),
        _count(p, lambda h: h["hole_result"] == "Birdie").alias("birdies"),
        _count(p, lambda h: h["hole_result"] == "Bogey").alias("bogeys"),
        F.size(p).alias("holes"), (_count(p, lambda h: h["hole_score"] > 0) == 0).alias("bogeyless"),
        after.alias("after_over"), bounced.alias("bounced"))
    agg = r.groupBy("layout_key").agg(
        F.median("round_par").alias("par"), F.count("*").alias("rounds"),
        F.count_distinct("competitor_id").alias("players"), F.min("round_score").alias("best_score"),
        F.avg("round_score").alias("mean_score"), F.max("round_score").alias("worst_score"),
        F.min("front_9").alias("best_front_9"), F.min("back_9").alias("best_back_9"),
        F.sum("aces").cast("bigint").alias("aces"),
        percent(F.sum("birdies"), F.sum("holes")).alias("birdie_pct"),
        percent(F.sum("bogeys"), F.sum("holes")).alias("bogey_pct"),
        percent(F.count_if("bogeyless"), F.count("*")).alias("bogeyless_pct"),
        percent(F.sum("bounced"), F.sum("after_over")).alias("bounce_back_pct"))
    dims = (layouts.select("layout_key", "course_key", "hole_count")
            .join(courses.select("course_key", "difficulty"), "course_key", "left"))
    return agg.join(dims, "layout_key", "left").select(
        "layout_key", "hole_count", "difficulty", F.col("par").cast("double"), "rounds", "players",
        "best_score", "mean_score", "worst_score", "best_front_9", "best_back_9", "aces", "birdie_pct",
        "bogey_pct", "bogeyless_pct", "bounce_back_pct")


def course_rounds(fin: DataFrame, k: int = 20) -> DataFrame:
    """The best ``k`` rounds per layout by score, then rating (ties share a rank)."""
    w = Window.partitionBy("layout_key").orderBy(F.col("round_score").asc(), F.col("round_rating").desc_nulls_last())
    p = F.col("played")
    top_hole = F.array_max(F.transform(p, lambda h: h["hole_number"]))
    strokes = F.transform(F.sequence(F.lit(1), top_hole), lambda n: F.coalesce(
        F.get(F.filter(p, lambda h: h["hole_number"] == n), 0)["strokes"], F.lit(0)))
    ranked = (fin.where(F.col("round_score").isNotNull())
              .withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k))
    return ranked.select("layout_key", F.col("rank").cast("int"), "entry_id", "competitor_id", "start_date",
                         "round_score", "round_rating",
                         F.coalesce(strokes, F.array().cast("array<int>")).alias("hole_strokes"))


def hole_statistics(fin: DataFrame) -> DataFrame:
    """Per layout and hole: modal par, plays, mean score and difficulty rank (1 = hardest)."""
    agg = _holes(fin).groupBy("layout_key", "hole_number").agg(
        F.mode("par", deterministic=True).alias("par"), F.count("*").alias("plays"),
        F.avg("hole_score").alias("mean_score"))
    w = Window.partitionBy("layout_key").orderBy(F.col("mean_score").desc_nulls_last())
    return agg.select("layout_key", "hole_number", F.col("par").cast("int"), "plays", "mean_score",
                      F.dense_rank().over(w).cast("int").alias("difficulty"))


BUCKETS = [("eagle_plus", lambda s: s <= -2), ("birdie", lambda s: s == -1), ("par", lambda s: s == 0),
           ("bogey", lambda s: s == 1), ("double", lambda s: s == 2), ("triple_plus", lambda s: s >= 3)]


def hole_result_distribution(fin: DataFrame) -> DataFrame:
    s = F.col("hole_score")
    agg = _holes(fin).groupBy("layout_key", "hole_number").agg(
        F.count("*").alias("plays"), *[F.count_if(f(s)).alias(n) for n, f in BUCKETS])
    return agg.select("layout_key", "hole_number", "plays", *[F.col(n).cast("bigint") for n, _ in BUCKETS],
                      *[percent(n, "plays").alias(f"{n}_pct") for n, _ in BUCKETS])


PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def rating_percentiles(fin: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate rating percentiles per layout (mergeable sketch, so hot layouts aggregate map-side)."""
    agg = fin.where(F.col("round_rating").isNotNull()).groupBy("layout_key").agg(
        F.percentile_approx("round_rating", PERCENTILES, accuracy).alias("_v"),
        F.count("*").alias("rated_rounds"))
    return agg.select("layout_key", "rated_rounds",
                      F.posexplode("_v").alias("_i", "value")).select(
        "layout_key", F.get(F.array(*[F.lit(p) for p in PERCENTILES]), F.col("_i")).alias("p"), "value",
        "rated_rounds")


def head_to_head(fin: DataFrame) -> DataFrame:
    """Per pair of competitors who played the same card: meetings, wins, ties, strokes, means.

    The result is defined per pair that met, so every meeting is a row: rounds
    are paired by an equi-join on the card (one round per competitor and card,
    the smallest entry id), then summed per pair with partial aggregation. The
    join lets adaptive execution split a card with very many entries over
    several tasks instead of building it as one array in one task.
    """
    r = fin.where(F.col("round_score").isNotNull()).select(
        "scorecard_id", "competitor_id", "entry_id", "round_score", "round_strokes", "round_rating")
    one = keep_one(r, ["scorecard_id", "competitor_id"], [F.col("entry_id")])
    side = ["competitor_id", "entry_id", "round_score", "round_strokes", "round_rating"]
    left = one.select(F.col("scorecard_id").alias("_card"), F.struct(*side).alias("a"))
    right = one.select(F.col("scorecard_id").alias("_card_b"), F.struct(*side).alias("b"))
    pairs = left.join(right, (F.col("_card") == F.col("_card_b"))
                      & (F.col("a.competitor_id") < F.col("b.competitor_id"))).select(
        F.struct(F.col("a"), F.col("b")).alias("m"))
    a, b = F.col("m.a"), F.col("m.b")
    agg = pairs.groupBy(a["competitor_id"].alias("player_a"), b["competitor_id"].alias("player_b")).agg(
        F.count("*").alias("meetings"),
        F.count_if(a["round_score"] < b["round_score"]).alias("a_wins"),
        F.count_if(b["round_score"] < a["round_score"]).alias("b_wins"),
        F.count_if(a["round_score"] == b["round_score"]).alias("ties"),
        F.sum(a["round_strokes"]).cast("bigint").alias("a_strokes"),
        F.sum(b["round_strokes"]).cast("bigint").alias("b_strokes"),
        F.avg(a["round_score"]).alias("a_mean_score"), F.avg(b["round_score"]).alias("b_mean_score"),
        F.avg(a["round_rating"]).alias("a_mean_rating"), F.avg(b["round_rating"]).alias("b_mean_rating"))
    return agg.select("player_a", "player_b", "meetings", F.col("a_wins").cast("bigint"),
                      F.col("b_wins").cast("bigint"), F.col("ties").cast("bigint"),
                      percent("a_wins", "meetings").alias("a_win_pct"), "a_strokes", "b_strokes",
                      "a_mean_score", "b_mean_score", "a_mean_rating", "b_mean_rating")


def power_scores(fin: DataFrame, mode: str = "best", min_rounds: int = 1, max_rounds: int | None = None) -> DataFrame:
    """Sum of a competitor's best (or worst, mode 'sour') score on each hole of a layout."""
    if mode not in ("best", "sour"):
        raise ValueError("mode must be 'best' or 'sour'")
    pick = F.min if mode == "best" else F.max
    counts = fin.groupBy("competitor_id", "layout_key").agg(F.count("*").alias("rounds"))
    counts = counts.where(F.col("rounds") >= min_rounds)
    if max_rounds is not None:
        counts = counts.where(F.col("rounds") <= max_rounds)
    per_hole = (_holes(fin).groupBy("competitor_id", "layout_key", "hole_number")
                .agg(pick("hole_score").alias("v")))
    per_layout = per_hole.groupBy("competitor_id", "layout_key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("hole_number", F.col("v").cast("int"))))
                           ).alias("hole_scores"),
        F.sum("v").cast("bigint").alias("power_score"), F.count("*").cast("int").alias("holes"))
    return counts.join(per_layout, ["competitor_id", "layout_key"], "left").select(
        "competitor_id", "layout_key", "rounds", F.coalesce("holes", F.lit(0)).alias("holes"), "power_score",
        F.coalesce("hole_scores", F.create_map().cast("map<int,int>")).alias("hole_scores"))


def _group_col(by: str) -> Column:
    if by == "layout":
        return F.col("layout_key")
    if by == "player":
        return F.col("competitor_id")
    raise ValueError("by must be 'layout' or 'player'")


def turkeys(fin: DataFrame, by: str = "layout") -> DataFrame:
    """Three birdies (or better) in a row, per starting hole 1-16 and in total."""
    p = F.col("played")
    birdies = F.transform(F.filter(p, lambda h: h["hole_score"] <= -1), lambda h: h["hole_number"])
    starts = F.filter(F.sequence(F.lit(1), F.lit(16)), lambda s: F.array_contains(birdies, s)
                      & F.array_contains(birdies, s + 1) & F.array_contains(birdies, s + 2))
    rows = fin.select(_group_col(by).alias("group_key"), F.explode(starts).alias("start_hole"))
    agg = rows.groupBy("group_key", "start_hole").agg(F.count("*").alias("turkeys"))
    return agg.select("group_key", F.col("start_hole").cast("int"), "turkeys",
                      F.sum("turkeys").over(Window.partitionBy("group_key")).alias("total"))


def bounce_backs(fin: DataFrame, by: str = "layout") -> DataFrame:
    """Holes under par right after a hole over par, per hole 2-18 and in total."""
    p = F.col("played")
    over = F.transform(F.filter(p, lambda h: h["hole_score"] > 0), lambda h: h["hole_number"])
    hits = F.transform(F.filter(p, lambda h: (h["hole_score"] < 0) & h["hole_number"].between(2, 18)
                                & F.array_contains(over, h["hole_number"] - 1)), lambda h: h["hole_number"])
    rows = fin.select(_group_col(by).alias("group_key"), F.explode(hits).alias("hole_number"))
    agg = rows.groupBy("group_key", "hole_number").agg(F.count("*").alias("bounce_backs"))
    return agg.select("group_key", F.col("hole_number").cast("int"), "bounce_backs",
                      F.sum("bounce_backs").over(Window.partitionBy("group_key")).alias("total"))


STREAKS = [
    ("birdie_run", lambda s: s < 0, False), ("par_run", lambda s: s == 0, False),
    ("bogey_run", lambda s: s > 0, False), ("bogey_free", lambda s: s <= 0, True),
    ("double_free", lambda s: s < 2, True), ("triple_free", lambda s: s < 3, True),
]


def hole_streaks(fin: DataFrame, scope: str = "total", as_of: dt.date | str | None = None) -> DataFrame:
    """Longest runs of birdies (or better), pars and bogeys (or worse); current and longest
    bogey-free, double-free and triple-free runs. Runs continue across rounds in
    round order, then play order (hole number breaks ties). ``scope`` is 'total'
    (per competitor), 'course' (per competitor and course) or 'hole' (per
    competitor, layout and hole number). With ``as_of``, rounds that started after
    that day don't count, so current runs are those of that day.
    """
    if as_of is not None:
        fin = fin.where(F.col("start_date").cast("date") <= F.lit(str(as_of)).cast("date"))
    scopes = {"total": F.lit("total"), "course": F.col("course_key"),
              "hole": F.concat_ws("#", F.col("layout_key"), F.col("hole_number").cast("string"))}
    if scope not in scopes:
        raise ValueError("scope must be 'total', 'course' or 'hole'")
    h = _holes(fin, "course_key").withColumn("scope_key", scopes[scope])
    order = [F.col("start_date").asc_nulls_first(), F.col("entry_id"), F.col("play_order").asc_nulls_first(),
             F.col("hole_number")]
    keys = ["competitor_id", "scope_key"]
    h = ordinal(h, keys, _day(), order)
    s = F.col("hole_score")
    # a run ends at the last hole that broke it: the running maximum of the positions of breaking holes
    breaks = [Running(f"_brk_{name}", "max", F.when(~F.coalesce(cond(s), F.lit(False)), F.col("_seq")))
              for name, cond, _ in STREAKS]
    h = running_aggregates(h, keys, _day(), order, breaks)
    for name, _, _ in STREAKS:
        h = h.withColumn(name, F.col("_seq") - F.coalesce(F.col(f"_brk_{name}"), F.lit(0)))
    aggs = [F.max(name).cast("bigint").alias(f"longest_{name}") for name, _, _ in STREAKS]
    aggs += [F.max_by(name, "_seq").cast("bigint").alias(f"current_{name}") for name, _, cur in STREAKS if cur]
    out = h.groupBy("competitor_id", "scope_key").agg(*aggs)
    return out.select("competitor_id", F.lit(scope).alias("scope"), "scope_key",
                      "longest_birdie_run", "longest_par_run", "longest_bogey_run",
                      "current_bogey_free", "longest_bogey_free", "current_double_free", "longest_double_free",
                      "current_triple_free", "longest_triple_free")


def golden_birdie_tracker(fin: DataFrame, n: int = 10) -> DataFrame:
    agg = _holes(fin).groupBy("competitor_id", "layout_key", "hole_number").agg(
        F.count("*").alias("plays"), F.count_if(F.col("hole_score") == -1).alias("birdies"))
    b = F.col("birdies")
    status = (F.when(b >= n, "Golden Birdie").when(b == n - 1, "One Birdie Away")
              .otherwise("More Than One Birdie Away"))
    return agg.select("competitor_id", "layout_key", "hole_number", "plays", F.col("birdies").cast("bigint"),
                      status.alias("status"))


def golden_birdie_stats(fin: DataFrame, n: int = 10) -> DataFrame:
    """Per layout and hole: plays, birdie rate, golden birdies earned and rounds needed."""
    h = _holes(fin).withColumn("_birdie", (F.col("hole_score") == -1).cast("int"))
    order = [F.col(c).asc_nulls_first() for c in ROUND_ORDER]
    h = running_aggregates(h, ["competitor_id", "layout_key", "hole_number"], _day(), order, [
        Running("_play", "sum", F.lit(1).cast("bigint")), Running("_running", "sum", F.col("_birdie"))])
    earned = (h.where((F.col("_birdie") == 1) & (F.col("_running") == n))
              .select("layout_key", "hole_number", "competitor_id", "_play"))
    per_hole = h.groupBy("layout_key", "hole_number").agg(
        F.count("*").alias("plays"), percent(F.sum("_birdie"), F.count("*")).alias("birdie_rate"))
    gold = earned.groupBy("layout_key", "hole_number").agg(
        F.count("*").alias("golden"), F.avg("_play").alias("mean_rounds_needed"),
        F.min("_play").cast("bigint").alias("fewest_rounds_needed"))
    return per_hole.join(gold, ["layout_key", "hole_number"], "left").select(
        "layout_key", "hole_number", "plays", "birdie_rate",
        F.coalesce("golden", F.lit(0)).cast("bigint").alias("golden"), "mean_rounds_needed",
        "fewest_rounds_needed")


PRIOR_ROUNDS = 5  # so many rounds at the general level are added to each layout


def estimate_missing_ratings(fin: DataFrame) -> DataFrame:
    """A rating for every unrated singles round, learned from the rated ones.

    It is the layout's mean rating, drawn toward the general one where rounds are few, less so much
    for each stroke a hole by which the round lies above the layout's usual score. Scores count the
    holes that were played, so partial rounds compare with whole ones.
    """
    holes = F.size("played")
    total = F.aggregate("played", F.lit(0).cast("bigint"), lambda acc, h: acc + F.coalesce(h["hole_score"].cast("bigint"), F.lit(0).cast("bigint")))
    singles = fin.where(F.col("round_format") == "Singles").select(
        "entry_id", "layout_key", "round_score", "round_rating", F.when(holes > 0, total / holes).alias("a_hole"))
    rated = singles.where(F.col("round_rating").isNotNull())
    general = rated.agg(F.struct(F.avg("round_rating").alias("rating"), F.avg("a_hole").alias("a_hole"))).scalar()
    prior = lambda name: (F.sum(name) + PRIOR_ROUNDS * F.first(F.col("general.rating" if name == "round_rating" else "general.a_hole"))) / (F.count(name) + PRIOR_ROUNDS)
    layouts = rated.withColumn("general", general).groupBy("layout_key").agg(prior("round_rating").alias("level"), prior("a_hole").alias("usual"))
    slope = (rated.join(layouts, "layout_key").agg(F.regr_slope(F.col("round_rating") - F.col("level"), F.col("a_hole") - F.col("usual")))).scalar()
    unrated = singles.where(F.col("round_rating").isNull()).join(layouts, "layout_key", "left").withColumns({"general": general, "slope": slope})
    above = F.col("a_hole") - F.coalesce("usual", "general.a_hole")
    return unrated.select("entry_id", "layout_key", "round_score",
                          (F.coalesce("level", "general.rating") + F.coalesce(F.col("slope") * above, F.lit(0.0))).alias("predicted"))
