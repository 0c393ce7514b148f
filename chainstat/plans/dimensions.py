"""Dimensions: courses, layouts, holes, tees, targets, players and teams.

Holes, tees and targets come from the hole versions in use (``staging.hole_uses``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstat.functions import iso_utc, layout_type, sentence_case
from chainstat.operators import keep_one, survivor
from chainstat.plans import staging
from chainstat.plans.resolution import canonical_target_ids, canonical_tee_ids


def dim_course(cards: DataFrame) -> DataFrame:
    """One row per course key (id, else trimmed name); the most used spelling survives."""
    c = cards.where(F.col("course_key").isNotNull())
    variants = (c.groupBy("course_key", "course_name", "difficulty")
                .agg(F.count_distinct("scorecard_id").alias("_cards"), F.max("start_date").alias("_last"),
                     F.max("course_id").alias("course_id")))
    totals = variants.groupBy("course_key").agg(F.sum("_cards").alias("cards"))
    best = keep_one(variants, ["course_key"], [
        F.col("_cards").desc(), F.col("_last").desc_nulls_last(),
        F.col("course_name").asc_nulls_last(), F.col("difficulty").asc_nulls_last()])
    return (best.join(totals, "course_key")
            .select("course_key", "course_id", "course_name",
                    sentence_case("difficulty", dash_to_space=True).alias("difficulty"),
                    F.col("course_id").isNull().alias("is_custom"), F.col("cards").cast("bigint")))


def dim_layout(cards: DataFrame) -> DataFrame:
    """One row per layout key (id, else full name) with type and modal hole count."""
    c = cards.where(F.col("layout_key").isNotNull())
    variants = (c.groupBy("layout_key", "course_key", "layout_name", "layout_full_name")
                .agg(F.count("*").alias("_cards"), F.max("start_date").alias("_last"),
                     F.max("layout_id").alias("layout_id")))
    best = keep_one(variants, ["layout_key"], [
        F.col("_cards").desc(), F.col("_last").desc_nulls_last(),
        F.col("layout_full_name").asc_nulls_last(), F.col("course_key").asc_nulls_last(),
        F.col("layout_name").asc_nulls_last()])
    holes = c.groupBy("layout_key").agg(F.mode("hole_count", deterministic=True).alias("hole_count"))
    return (best.join(holes, "layout_key")
            .select("layout_key", "layout_id", "course_key", "layout_name", "layout_full_name",
                    layout_type("layout_name").alias("layout_type"), F.col("hole_count").cast("int"),
                    F.col("layout_id").isNull().alias("is_custom")))


def dim_hole(uses: DataFrame) -> DataFrame:
    """One row per hole version; distance rounded in metres, then converted to whole feet."""
    attrs = ["hole_id", "hole_name", "hole_number", "hole_par", "hole_direction", "dogleg_count",
             "tee_version", "target_version", "hole_metres"]
    best = survivor(uses, ["hole_version"], attrs, cards=F.sum("hole_cards"))
    return best.select("hole_version", "hole_id", "hole_name", "hole_number", F.col("hole_par").alias("par"),
                       F.round(F.col("hole_metres") * F.lit(3.28084)).alias("distance_ft"),
                       F.col("hole_direction").alias("direction"), "dogleg_count", "tee_version",
                       "target_version")


def dim_tee(uses: DataFrame, canonical: DataFrame | None = None) -> DataFrame:
    canonical = canonical if canonical is not None else canonical_tee_ids(uses)
    attrs = ["tee_status", "tee_type", "tee_latitude", "tee_longitude"]
    best = survivor(uses, ["tee_version"], attrs, cards=F.sum("tee_cards"))
    return (best.join(canonical, "tee_version", "left")
            .select("tee_version", F.col("canonical_tee_id").alias("tee_id"),
                    sentence_case("tee_status").alias("tee_status"), sentence_case("tee_type").alias("tee_type"),
                    F.col("tee_latitude").alias("latitude"), F.col("tee_longitude").alias("longitude")))


def dim_target(uses: DataFrame, canonical: DataFrame | None = None) -> DataFrame:
    canonical = canonical if canonical is not None else canonical_target_ids(uses)
    attrs = ["target_status", "target_type", "basket_type", "basket_manufacturer", "target_latitude",
             "target_longitude"]
    best = survivor(uses, ["target_version"], attrs, cards=F.sum("target_cards"))
    return (best.join(canonical, "target_version", "left")
            .select("target_version", F.col("canonical_target_id").alias("target_id"),
                    sentence_case("target_status").alias("target_status"),
                    sentence_case("target_type").alias("target_type"), "basket_type", "basket_manufacturer",
                    F.col("target_latitude").alias("latitude"), F.col("target_longitude").alias("longitude")))


PLAYER_ATTRS = ["full_name", "first_name", "last_name", "display_name", "username", "is_account", "is_deleted"]
FAR_FUTURE = "9999-12-31 00:00:00"


def dim_player(cards: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """One row per player; a guest links to the creator of their earliest card if that is a player.

    ``players`` lists all players by player_id where ``cards`` holds only some of the cards.
    """
    parts = staging.participants(cards, extra=("start_date", "created_by_user_id"))
    best = (parts.groupBy("player_id", *PLAYER_ATTRS)
            .agg(F.count_distinct("scorecard_id").alias("_cards"), F.max("start_date").alias("_last")))
    best = keep_one(best, ["player_id"], [F.col("_cards").desc(), F.col("_last").desc_nulls_last(),
                                          F.col("display_name").asc_nulls_last(),
                                          *[F.col(a).asc_nulls_last() for a in PLAYER_ATTRS]])
    first_card = parts.groupBy("player_id").agg(F.min_by(
        "created_by_user_id", F.struct(F.coalesce("start_date", F.lit(FAR_FUTURE).cast("timestamp_ntz")), "scorecard_id")).alias("_creator"))
    known = (players or best).select(F.col("player_id").alias("_creator"), F.lit(True).alias("_known"))
    creators = first_card.join(known, "_creator", "left").select(
        "player_id", F.when(F.col("_known"), F.col("_creator")).alias("_creator"))
    return (best.join(creators, "player_id", "left")
            .select("player_id", *PLAYER_ATTRS,
                    F.when(~F.col("is_account"), F.col("_creator")).alias("created_by_player_id")))


def entry_teams(cards: DataFrame) -> DataFrame:
    """Per scored entry: its distinct sorted member ids and member names (within the card row)."""
    rows = staging.entry_rows(cards, extra=("start_date",)).where(F.col("e.holeScores").isNotNull())
    parts = F.filter(staging.participant_array(F.col("e")), lambda p: p["player_id"].isNotNull())
    ids = F.array_sort(F.array_distinct(F.transform(parts, lambda p: p["player_id"])))
    names = F.array_sort(F.array_distinct(F.transform(
        parts, lambda p: F.coalesce(p["first_name"], p["display_name"]))))
    return rows.select("scorecard_id", F.col("e.objectId").alias("entry_id"), "start_date",
                       iso_utc(F.col("e.updatedAt")).alias("entry_updated_at"),
                       ids.alias("member_ids"), names.alias("member_names"))


def team_type(members) -> F.Column:
    m = F.col(members) if isinstance(members, str) else members
    return F.when(m == 2, "Doubles").when(m == 3, "Triples").when(m > 3, "Team")


def dim_team(cards: DataFrame, with_members: bool = False) -> DataFrame:
    """One row per set of two or more players who scored as one entry."""
    teams = (entry_teams(cards).where(F.size("member_ids") >= 2)
             .withColumn("team_id", F.array_join("member_ids", "_")))
    best = keep_one(teams, ["team_id"], [F.col("entry_updated_at").desc_nulls_last(),
                                         F.col("start_date").desc_nulls_last(),
                                         F.col("scorecard_id"), F.col("entry_id")])
    out = best.select("team_id", F.array_join("member_names", " + ").alias("team_name"),
                      team_type(F.size("member_ids")).alias("team_type"),
                      F.size("member_ids").alias("members"), "member_ids")
    return out if with_members else out.drop("member_ids")


def brg_player_team(teams_with_members: DataFrame, players: DataFrame) -> DataFrame:
    """Exact membership: one row per (team, member) whose member is a known player."""
    members = teams_with_members.select("team_id", F.explode("member_ids").alias("player_id"))
    return members.join(players.select("player_id"), "player_id", "left_semi").select("team_id", "player_id")
