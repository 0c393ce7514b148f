"""The warehouse: every layer as a lazily built, optionally materialized DataFrame.

Expensive shared layers (deduplicated cards, hole versions, rounds with their
played holes) are written once as Parquet under the session's checkpoint folder
and read back, which cuts the lineage to the JSON parse and lets every later
query prune nested columns at the scan. Everything else stays a lazy plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstat.plans import dimensions, facts, resolution, staging
from chainstat.session import scratch_path


class Warehouse:
    def __init__(self, spark: SparkSession, raw: DataFrame, overrides: DataFrame | None = None,
                 keep: str = "first", materialize: bool = True, root: str | None = None):
        self.spark = spark
        self.raw = raw
        self.overrides = overrides
        self.keep = keep
        self.materialize = materialize
        self._root = root

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = scratch_path(self.spark, "warehouse")
        return self._root

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # staging
    @cached_property
    def cards(self) -> DataFrame:
        return self._store(staging.dedupe_cards(self.raw, keep=self.keep), "cards")

    @property
    def course_holes(self) -> DataFrame:
        return staging.course_holes(self.cards, extra=("created_at", "start_date", "course_name"))

    @cached_property
    def hole_uses(self) -> DataFrame:
        """The hole versions in use (materialized): what all dimensions and ids of holes, tees and targets are read from."""
        return self._store(staging.hole_uses(self.cards), "hole_uses")

    @property
    def parsed(self) -> DataFrame:
        return staging.parse_scorecards(self.raw)

    @property
    def round_entries(self) -> DataFrame:
        return staging.round_entries(self.cards)

    @property
    def hole_scores(self) -> DataFrame:
        return staging.hole_scores(self.cards)

    @property
    def participants(self) -> DataFrame:
        return staging.participants(self.cards).select(*staging.PARTICIPANT_COLUMNS)

    @property
    def scorecard_entries(self) -> DataFrame:
        return staging.scorecard_entries(self.cards)

    @property
    def throws(self) -> DataFrame:
        return staging.throws(self.cards)

    # resolution
    @cached_property
    def canonical_tee_ids(self) -> DataFrame:
        return resolution.canonical_tee_ids(self.hole_uses)

    @cached_property
    def canonical_target_ids(self) -> DataFrame:
        return resolution.canonical_target_ids(self.hole_uses)

    @cached_property
    def canonical_hole_ids(self) -> DataFrame:
        return resolution.canonical_hole_ids(self.hole_uses, self.overrides)

    # dimensions
    @cached_property
    def dim_course(self) -> DataFrame:
        return self._store(dimensions.dim_course(self.cards), "dim_course")

    @cached_property
    def dim_layout(self) -> DataFrame:
        return self._store(dimensions.dim_layout(self.cards), "dim_layout")

    @cached_property
    def dim_hole(self) -> DataFrame:
        return dimensions.dim_hole(self.hole_uses)

    @cached_property
    def dim_tee(self) -> DataFrame:
        return dimensions.dim_tee(self.hole_uses, self.canonical_tee_ids)

    @cached_property
    def dim_target(self) -> DataFrame:
        return dimensions.dim_target(self.hole_uses, self.canonical_target_ids)

    @cached_property
    def dim_player(self) -> DataFrame:
        return self._store(dimensions.dim_player(self.cards), "dim_player")

    @cached_property
    def teams(self) -> DataFrame:
        return self._store(dimensions.dim_team(self.cards, with_members=True), "dim_team")

    @property
    def dim_team(self) -> DataFrame:
        return self.teams.drop("member_ids")

    @property
    def brg_player_team(self) -> DataFrame:
        return dimensions.brg_player_team(self.teams, self.dim_player)

    # facts
    @cached_property
    def fct_scorecard(self) -> DataFrame:
        return facts.fct_scorecard(self.cards)

    @cached_property
    def base(self) -> DataFrame:
        """Rounds with context and played-hole arrays (materialized)."""
        return self._store(facts.round_base(self.cards), "round_base")

    @property
    def fct_round(self) -> DataFrame:
        return facts.fct_round(self.base)

    @property
    def fct_round_hole(self) -> DataFrame:
        return facts.fct_round_hole(self.base)

    @property
    def fct_throw(self) -> DataFrame:
        return facts.fct_throw(self.base)

    @property
    def throwing_stats(self) -> DataFrame:
        return facts.throwing_stats(self.base)

    @cached_property
    def scores(self) -> DataFrame:
        """The rounds of ``base`` with the scores of their played holes, but without throws (materialized)."""
        return self._store(facts.round_base(self.cards, throws=False), "round_scores")

    @property
    def finished(self) -> DataFrame:
        """Rounds on finished, non-deleted cards, with their throws."""
        return self.base.where(F.col("is_finished") & ~F.col("is_deleted"))

    @property
    def finished_scores(self) -> DataFrame:
        """Rounds on finished, non-deleted cards: the input of every statistic on scores."""
        return self.scores.where(F.col("is_finished") & ~F.col("is_deleted"))

    def competitors(self) -> DataFrame:
        """Competitor id -> display name, full name, username and account flag (players and teams)."""
        players = self.dim_player.select(
            F.col("player_id").alias("competitor_id"),
            F.coalesce("first_name", "display_name").alias("competitor_name"),
            F.col("full_name").alias("competitor_full_name"), "username", "is_account")
        teams = self.dim_team.select(
            F.col("team_id").alias("competitor_id"), F.col("team_name").alias("competitor_name"),
            F.col("team_name").alias("competitor_full_name"),
            F.lit(None).cast("string").alias("username"), F.lit(None).cast("boolean").alias("is_account"))
        return players.unionByName(teams)


__all__ = ["Warehouse"]
