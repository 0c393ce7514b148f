"""Job entry points: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``. One
warehouse is built per session and folder and shared by all jobs, so the JSON
parse and deduplication run once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstat.plans import corrections, custom_courses, incremental, insights, marts, pipeline, quality, staging, strength
from chainstat.plans.warehouse import Warehouse
from chainstat.session import scratch_path
from chainstat.sources import export, pages
from chainstat.sources import raw as rawsrc
from chainstat.streaming import ingest

_WAREHOUSES: dict[tuple[str, str], tuple[frozenset[str], Warehouse]] = {}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The shared warehouse of this session and table folder.

    Its heavy layers are written once for each state of the raw table: files that arrive or go start a new one.
    """
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    raw, overrides = read_table(spark, tables_dir, "card_loads"), read_table(spark, tables_dir, "hole_overrides")
    files = frozenset(raw.inputFiles()) | frozenset(overrides.inputFiles())
    known, wh = _WAREHOUSES.get(key, (None, None))
    if known != files:
        wh = Warehouse(spark, raw, overrides=overrides)
        _WAREHOUSES[key] = files, wh
    return wh


# staging
def parse_scorecards(spark, tables_dir):
    """Header fields of every raw row that parses as a scorecard, repeats kept."""
    return staging.parse_scorecards(read_table(spark, tables_dir, "card_loads"))


def dedupe_scorecards(spark, tables_dir):
    """One row per scorecard after merging per-account copies and keeping the first load."""
    return warehouse(spark, tables_dir).cards.select(*staging.DEDUPED_COLUMNS)


def score_corrections(spark, tables_dir):
    """Stroke counts that changed after a scorecard was first saved."""
    return corrections.score_corrections(read_table(spark, tables_dir, "card_loads"))


def course_holes(spark, tables_dir):
    """Every hole of every card, with fallback coordinates, direction and version strings."""
    return warehouse(spark, tables_dir).course_holes.select(*staging.COURSE_HOLE_COLUMNS)


def round_entries(spark, tables_dir):
    """Every entry (round) of every card."""
    return warehouse(spark, tables_dir).round_entries


def hole_scores(spark, tables_dir):
    """Every hole score of every entry, unplayed holes included."""
    return warehouse(spark, tables_dir).hole_scores


def participants(spark, tables_dir):
    """Guests and accounts of every scored entry, with split names."""
    return warehouse(spark, tables_dir).participants


def scorecard_entries(spark, tables_dir):
    """Entry by hole by participant rows, keeping entries without scores or participants."""
    return warehouse(spark, tables_dir).scorecard_entries


def throws(spark, tables_dir):
    """Every recorded throw, once per entry whatever the team size."""
    return warehouse(spark, tables_dir).throws


# resolution and dimensions
def canonical_tee_ids(spark, tables_dir):
    """Stable tee ids: versions at the same spot of a course share the best version's id."""
    return warehouse(spark, tables_dir).canonical_tee_ids


def canonical_target_ids(spark, tables_dir):
    """Stable target ids: versions at the same spot of a course share the best version's id."""
    return warehouse(spark, tables_dir).canonical_target_ids


def canonical_hole_ids(spark, tables_dir):
    """Stable hole ids: each version takes the id of the best version that reaches it in three matches."""
    return warehouse(spark, tables_dir).canonical_hole_ids


def dim_course(spark, tables_dir):
    """Courses keyed by id (or name for custom courses) with their most used spelling."""
    return warehouse(spark, tables_dir).dim_course


def match_custom_courses(spark, tables_dir):
    """Custom courses with the catalogued course whose holes lie at the same places."""
    wh = warehouse(spark, tables_dir)
    return custom_courses.match_custom_courses(wh.course_holes, wh.dim_course)


def dim_layout(spark, tables_dir):
    """Layouts with their course, layout type and usual hole count."""
    return warehouse(spark, tables_dir).dim_layout


def dim_hole(spark, tables_dir):
    """Hole versions with their attributes and length in feet."""
    return warehouse(spark, tables_dir).dim_hole


def dim_tee(spark, tables_dir):
    """Tee versions with their stable id, status, type and position."""
    return warehouse(spark, tables_dir).dim_tee


def dim_target(spark, tables_dir):
    """Target versions with their stable id, type, basket model and position."""
    return warehouse(spark, tables_dir).dim_target


def dim_player(spark, tables_dir):
    """Players (guests and accounts) with names and, for guests, the account that added them."""
    return warehouse(spark, tables_dir).dim_player


def dim_team(spark, tables_dir):
    """Teams: sets of two or more players who scored as one entry."""
    return warehouse(spark, tables_dir).dim_team


def brg_player_team(spark, tables_dir):
    """Which players belong to which team."""
    return warehouse(spark, tables_dir).brg_player_team


# facts
def fct_scorecard(spark, tables_dir):
    """Cards with a layout: duration, travel, weather in imperial units and flags."""
    return warehouse(spark, tables_dir).fct_scorecard


def fct_round(spark, tables_dir):
    """Rounds with competitor, format, strokes, par and score."""
    return warehouse(spark, tables_dir).fct_round


def fct_round_hole(spark, tables_dir):
    """Played holes of every round with score, result name and play order."""
    return warehouse(spark, tables_dir).fct_round_hole


def fct_throw(spark, tables_dir):
    """Throws of played holes with origin, destination, type, result at stake and distance band."""
    return warehouse(spark, tables_dir).fct_throw


def throwing_stats(spark, tables_dir):
    """Per played hole: fairway, green-in-regulation, parked and putting counts."""
    return warehouse(spark, tables_dir).throwing_stats


# marts and dashboard
def hole_results(spark, tables_dir):
    """The wide per-hole table of cards that are not deleted."""
    return marts.hole_results(warehouse(spark, tables_dir))


def rounds(spark, tables_dir):
    """The wide per-round table of finished cards."""
    return marts.rounds(warehouse(spark, tables_dir))


def latest_start(wh: Warehouse):
    """The latest round date in the data: the default 'today' of date-window searches."""
    return wh.finished.agg(F.max("start_date")).first()[0]


def search_rounds(spark, tables_dir, months: int = 24, **filters):
    """The dashboard search: newest finished rounds within a months window, filtered, at most 500."""
    wh = warehouse(spark, tables_dir)
    return marts.search_rounds(wh, months=months, as_of=filters.pop("as_of", None) or latest_start(wh), **filters)


def rounds_summary(spark, tables_dir, months: int = 24, **filters):
    """Counts, means and result shares over the rounds a search finds."""
    wh = warehouse(spark, tables_dir)
    found = marts.search_base(wh, months=months, as_of=filters.pop("as_of", None) or latest_start(wh), **filters)
    return marts.rounds_summary(found)


def round_percentages(spark, tables_dir):
    """Per finished round: fairway and putting percentages, green-in-regulation and parked rates."""
    return marts.round_percentages(warehouse(spark, tables_dir))


def filter_options(spark, tables_dir, courses=()):
    """Sorted choices for the search filters."""
    return marts.filter_options(warehouse(spark, tables_dir), courses)


# player, course and hole statistics
def _fin(spark, tables_dir):
    """Rounds on finished, non-deleted cards: the input of the statistics on scores."""
    return warehouse(spark, tables_dir).finished_scores


def player_rating_history(spark, tables_dir, n: int = 20):
    """Each competitor's rolling mean rating at each day's last rated round."""
    return insights.player_rating_history(_fin(spark, tables_dir), n)


def monthly_summary(spark, tables_dir, n: int = 20):
    """Per competitor and month: rating and change, rounds, records, aces and shares."""
    fin = _fin(spark, tables_dir)
    return insights.monthly_summary(fin, insights.player_rating_history(fin, n))


def course_records(spark, tables_dir, top: int = 100):
    """Best score, best rating and rounds per layout, competitor and format; the 100 most played."""
    return insights.course_records(_fin(spark, tables_dir), read_table(spark, tables_dir, "layout_attributes"), top)


def player_stats(spark, tables_dir):
    """Career statistics per competitor, with shares of rounds per rating division."""
    return insights.player_stats(_fin(spark, tables_dir), read_table(spark, tables_dir, "rating_bands"))


def player_stats_summary(spark, tables_dir, competitors=None):
    """Career statistics as (metric, competitor, value) rows."""
    return insights.player_stats_summary(player_stats(spark, tables_dir), competitors)


def course_stats(spark, tables_dir):
    """Per layout: size, par, rounds, players, score spread, best nines and result rates."""
    wh = warehouse(spark, tables_dir)
    return insights.course_stats(wh.finished_scores, wh.dim_layout, wh.dim_course)


def course_rounds(spark, tables_dir, k: int = 20):
    """The best rounds of each layout by score, then rating, with strokes by hole."""
    return insights.course_rounds(_fin(spark, tables_dir), k)


def hole_statistics(spark, tables_dir):
    """Per layout and hole: usual par, plays, mean score and difficulty rank."""
    return insights.hole_statistics(_fin(spark, tables_dir))


def hole_result_distribution(spark, tables_dir):
    """Per layout and hole: counts and shares of each score bucket."""
    return insights.hole_result_distribution(_fin(spark, tables_dir))


def rating_percentiles(spark, tables_dir):
    """Approximate rating percentiles per layout."""
    return insights.rating_percentiles(_fin(spark, tables_dir))


def head_to_head(spark, tables_dir):
    """Meetings, wins, ties and means for every pair of competitors who shared a card."""
    return insights.head_to_head(_fin(spark, tables_dir))


def power_scores(spark, tables_dir, mode: str = "best", min_rounds: int = 1, max_rounds=None):
    """Per competitor and layout, the sum of their best score on each hole."""
    return insights.power_scores(_fin(spark, tables_dir), mode, min_rounds, max_rounds)


def turkeys(spark, tables_dir, by: str = "layout"):
    """Three birdies in a row, per starting hole and in total, by layout or competitor."""
    return insights.turkeys(_fin(spark, tables_dir), by)


def bounce_backs(spark, tables_dir, by: str = "layout"):
    """Holes under par right after a hole over par, per hole and in total."""
    return insights.bounce_backs(_fin(spark, tables_dir), by)


def hole_streaks(spark, tables_dir, scope: str = "total", as_of=None):
    """Longest and current runs of birdies, pars, bogeys and bogey-, double- and triple-free holes."""
    return insights.hole_streaks(_fin(spark, tables_dir), scope, as_of)


def golden_birdie_tracker(spark, tables_dir, n: int = 10):
    """Birdies per competitor, layout and hole against a golden-birdie threshold."""
    return insights.golden_birdie_tracker(_fin(spark, tables_dir), n)


def golden_birdie_stats(spark, tables_dir, n: int = 10):
    """Per layout and hole: golden birdies earned, birdie rate and plays needed."""
    return insights.golden_birdie_stats(_fin(spark, tables_dir), n)


def estimate_missing_ratings(spark, tables_dir):
    """Ratings for unrated singles rounds from a per-layout line of rating on score."""
    return insights.estimate_missing_ratings(_fin(spark, tables_dir))


def player_strength(spark, tables_dir, root: str | None = None):
    """Expected strokes a hole of every competitor, allowing for the holes they played."""
    root = root or scratch_path(spark, "strength")

    def store(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(pipeline.write_version(df, f"{root}/{name}"))
    return strength.player_strength(_fin(spark, tables_dir), store)


def strokes_gained(spark, tables_dir):
    """Strokes that every competitor gains on the field with each type of throw."""
    return strength.strokes_gained(warehouse(spark, tables_dir).finished)


# raw table: selection, snapshots, loads, inspection
def select_user_scorecards(spark, tables_dir):
    """For each roster user, the current cards they created or played on."""
    return rawsrc.select_user_scorecards(read_table(spark, tables_dir, "card_loads"),
                                         read_table(spark, tables_dir, "roster"))


def _run_time(raw: DataFrame) -> datetime:
    """A run time one day after the newest load, so snapshot names follow the data."""
    return raw.agg(F.max("loaded_at")).first()[0] + timedelta(days=1)


def land_snapshots(spark, tables_dir, root: str | None = None, run_time: datetime | None = None):
    """Write each user's selected cards as one snapshot per user and run."""
    raw = read_table(spark, tables_dir, "card_loads")
    selected = rawsrc.select_user_scorecards(raw, read_table(spark, tables_dir, "roster"), with_text=True)
    return rawsrc.land_snapshots(selected, root or scratch_path(spark, "snapshots"), run_time or _run_time(raw))


def load_latest_snapshots(spark, tables_dir, root: str | None = None):
    """Treat the raw table as the snapshot store; append each user's newest snapshot to a raw table."""
    root = root or scratch_path(spark, "load")
    store = read_table(spark, tables_dir, "card_loads")
    return rawsrc.load_snapshots(rawsrc.newest_snapshots(store), f"{root}/raw", f"{root}/rejects")


def ingest_new_snapshots(spark, tables_dir, root: str | None = None):
    """Stream the raw rows into a fresh raw table (run twice: the second run must add nothing)."""
    root = root or scratch_path(spark, "ingest")
    source = f"{tables_dir.rstrip('/')}/card_loads.parque[t]"
    for _ in range(2):
        ingest.ingest_new_snapshots(spark, source, f"{root}/raw", f"{root}/rejects", f"{root}/checkpoint",
                                    base_path=tables_dir)
    return ingest.read_loaded(spark, f"{root}/raw")


def validate_raw_documents(spark, tables_dir, root: str | None = None):
    """The first problem, if any, that keeps each raw row from being a scorecard; such rows are quarantined under ``root``."""
    raw = read_table(spark, tables_dir, "card_loads")
    rawsrc.quarantine(raw, f"{root or scratch_path(spark, 'validate')}/quarantine")
    return rawsrc.validate_raw_documents(raw)


def load_report(spark, tables_dir):
    """Raw rows per user and snapshot file, plus the table total."""
    return rawsrc.load_report(read_table(spark, tables_dir, "card_loads"))


def raw_counts(spark, tables_dir):
    """Raw rows by user, by card creation date and by snapshot file and load time."""
    return rawsrc.raw_counts(read_table(spark, tables_dir, "card_loads"))


def latest_raw(spark, tables_dir, n: int = 10):
    """The most recently loaded raw rows."""
    return rawsrc.latest_raw(read_table(spark, tables_dir, "card_loads"), n)


def raw_fields(spark, tables_dir, user: str | None = None):
    """JSON fields, array positions included, pulled from raw documents of one user or all."""
    return rawsrc.raw_fields(read_table(spark, tables_dir, "card_loads"), user)


# whole-warehouse jobs and checks
def build_warehouse(spark, tables_dir, root: str | None = None):
    """Write every staging, dimensional and analytics table and report their sizes."""
    return pipeline.build_warehouse(warehouse(spark, tables_dir), root or scratch_path(spark, "build"))


def weekly_refresh(spark, tables_dir, root: str | None = None, run_time: datetime | None = None):
    """The scheduled run: select, land, load the newest snapshots, rebuild, check."""
    raw = read_table(spark, tables_dir, "card_loads")
    return pipeline.weekly_refresh(spark, raw, read_table(spark, tables_dir, "roster"),
                                   read_table(spark, tables_dir, "hole_overrides"),
                                   root or scratch_path(spark, "weekly"), run_time or _run_time(raw))


def incremental_upsert(spark, tables_dir, root: str | None = None, cut=None):
    """Merge rounds from all loads into rounds built from loads before a cut (80% of loads by default)."""
    raw = read_table(spark, tables_dir, "card_loads")
    if cut is None:
        cut = raw.agg(F.percentile_approx("loaded_at", 0.8, 10000)).first()[0]
    target, source = pipeline.round_versions(raw, cut, read_table(spark, tables_dir, "hole_overrides"))
    root = root or scratch_path(spark, "rounds")
    first = pipeline.write_version(target, root)
    merged = pipeline.incremental_upsert(spark.read.parquet(first), source, ["entry_id"], "updated_at")
    return spark.read.parquet(pipeline.write_version(merged, root))


def incremental_refresh(spark, tables_dir, root: str | None = None, since: datetime | None = None):
    """Write the dimensions and facts from loads before a time (a year before the newest), then bring them up to date with the rest."""
    raw = read_table(spark, tables_dir, "card_loads")
    root = root or scratch_path(spark, "incremental")
    since = since or raw.agg(F.max("loaded_at") - F.expr("interval 365 days")).first()[0]
    incremental.write_tables(raw.where(F.col("loaded_at") < F.lit(since)), f"{root}/before")
    return incremental.update_tables(spark, raw.where(F.col("loaded_at") >= F.lit(since)), f"{root}/before", f"{root}/after")


def check_unique(spark, tables_dir):
    """Key values that occur more than once in the warehouse."""
    return quality.check_unique(warehouse(spark, tables_dir))


def check_not_null(spark, tables_dir):
    """Null counts of the warehouse's required columns."""
    return quality.check_not_null(warehouse(spark, tables_dir))


def check_relationship(spark, tables_dir):
    """Child keys without a parent across the warehouse's relationships."""
    return quality.check_relationship(warehouse(spark, tables_dir))


def quality_report(spark, tables_dir):
    """One failure count per check of every kind."""
    return quality.quality_report(warehouse(spark, tables_dir))


def hole_geometry(spark, tables_dir):
    """Length and compass direction of every hole version."""
    return staging.hole_geometry(warehouse(spark, tables_dir).course_holes)


# stored tournament-site pages
def _pages(spark, tables_dir):
    """The stored tournament-site pages."""
    return read_table(spark, tables_dir, "scraped_pages")


def event_listings(spark, tables_dir):
    """Events listed on stored event-search pages."""
    return pages.event_listings(_pages(spark, tables_dir))


def course_listings(spark, tables_dir):
    """Courses listed on stored course-directory pages."""
    return pages.course_listings(_pages(spark, tables_dir))


def course_details(spark, tables_dir):
    """Course names from stored course pages."""
    return pages.course_details(_pages(spark, tables_dir))


def division_results(spark, tables_dir):
    """Rows of every results table on stored event pages."""
    return pages.division_results(_pages(spark, tables_dir))


def event_results(spark, tables_dir):
    """Per event, the rows of its first usable results table."""
    return pages.event_results(_pages(spark, tables_dir))


def event_details(spark, tables_dir):
    """Per event page: name, dates, location, state, divisions and courses."""
    return pages.event_details(_pages(spark, tables_dir))


def player_ratings(spark, tables_dir):
    """Player names and ratings from stored player pages."""
    return pages.player_ratings(_pages(spark, tables_dir))


def player_history(spark, tables_dir):
    """Event history rows from stored player pages."""
    return pages.player_history(_pages(spark, tables_dir)).drop("_row")


def live_round_scores(spark, tables_dir):
    """Rows of stored live score pages with event, division and round."""
    return pages.live_round_scores(_pages(spark, tables_dir))


def event_standings(spark, tables_dir):
    """Final standings of every event division from the score pages of its rounds."""
    return pages.event_standings(_pages(spark, tables_dir))


def refresh_event_results(spark, tables_dir):
    """Results of every event division after a later crawl of the event pages, with what changed."""
    return pages.refresh_event_results(_pages(spark, tables_dir), read_table(spark, tables_dir, "event_page_updates"))


def event_divisions(spark, tables_dir):
    """Which main divisions have round-one scores for each event."""
    return pages.event_divisions(pages.live_round_scores(_pages(spark, tables_dir)))


def member_profiles(spark, tables_dir):
    """Roster users with a member number, with their rating and event history."""
    return pages.member_profiles(read_table(spark, tables_dir, "roster"), _pages(spark, tables_dir))


def course_index(spark, tables_dir):
    """Courses named on event pages with their events and date span."""
    return pages.course_index(_pages(spark, tables_dir))


def crawl_summary(spark, tables_dir):
    """Counts of what was extracted from the stored pages."""
    return pages.crawl_summary(read_table(spark, tables_dir, "roster"), _pages(spark, tables_dir))


def export_member_records(spark, tables_dir, root: str | None = None):
    """Export member profiles, event and course listings and player history as CSV and JSON lines."""
    p = _pages(spark, tables_dir)
    tables = {"member_profiles": pages.member_profiles(read_table(spark, tables_dir, "roster"), p),
              "event_listings": pages.event_listings(p), "course_listings": pages.course_listings(p),
              "player_history": pages.player_history(p).drop("_row")}
    return export.export_tables(tables, root or scratch_path(spark, "export"))
