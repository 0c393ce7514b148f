"""Data-quality checks of a built warehouse: unique keys, not-null columns, relationships."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstat.plans.warehouse import Warehouse


def unique_checks(wh: Warehouse) -> list[tuple[str, DataFrame, list[str]]]:
    return [
        ("dedupe_scorecards.scorecard_id", wh.cards, ["scorecard_id"]),
        ("dim_course.course_key", wh.dim_course, ["course_key"]),
        ("dim_layout.layout_key", wh.dim_layout, ["layout_key"]),
        ("dim_hole.hole_version", wh.dim_hole, ["hole_version"]),
        ("dim_tee.tee_version", wh.dim_tee, ["tee_version"]),
        ("dim_target.target_version", wh.dim_target, ["target_version"]),
        ("dim_player.player_id", wh.dim_player, ["player_id"]),
        ("dim_team.team_id", wh.dim_team, ["team_id"]),
        ("fct_scorecard.scorecard_id", wh.fct_scorecard, ["scorecard_id"]),
        ("fct_round.entry_id", wh.fct_round, ["entry_id"]),
        ("fct_round_hole.entry_id|hole_number", wh.fct_round_hole, ["entry_id", "hole_number"]),
        ("fct_throw.entry_id|hole_number|throw_number", wh.fct_throw, ["entry_id", "hole_number", "throw_number"]),
    ]


def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.where(present).groupBy(*keys).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"), "occurrences"))


def check_unique(wh: Warehouse) -> DataFrame:
    """Non-null key values that occur more than once, per declared unique key."""
    parts = [_duplicates(df, keys).select(F.lit(name).alias("check"), "key_value", "occurrences")
             for name, df, keys in unique_checks(wh)]
    return reduce(DataFrame.unionByName, parts)


def not_null_checks(wh: Warehouse) -> list[tuple[str, DataFrame, list[str]]]:
    checks = [("dedupe_scorecards", wh.cards, ["scorecard_id"]),
              ("throws", wh.throws, ["scorecard_id", "entry_id", "hole_number", "throw_number"])]
    for name, df, keys in unique_checks(wh)[1:]:
        table = name.split(".")[0]
        cols = keys + (["course_key"] if table == "dim_layout" else [])
        checks.append((table, df, cols))
    return checks


def check_not_null(wh: Warehouse) -> DataFrame:
    """NULL counts of the declared not-null columns; one global aggregate per table."""
    parts = []
    for table, df, cols in not_null_checks(wh):
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.unpivot([], cols, "column_name", "nulls")
                     .select(F.lit(table).alias("table_name"), "column_name", F.col("nulls").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def relationship_checks(wh: Warehouse) -> list[tuple[str, DataFrame, list[str], DataFrame, list[str]]]:
    competitors = (wh.dim_player.select(F.col("player_id").alias("id"))
                   .unionByName(wh.dim_team.select(F.col("team_id").alias("id"))))
    return [
        ("dim_layout.course_key -> dim_course", wh.dim_layout, ["course_key"], wh.dim_course, ["course_key"]),
        ("dim_player.created_by_player_id -> dim_player", wh.dim_player, ["created_by_player_id"],
         wh.dim_player, ["player_id"]),
        ("fct_scorecard.layout_key -> dim_layout", wh.fct_scorecard, ["layout_key"], wh.dim_layout, ["layout_key"]),
        ("fct_round.scorecard_id -> fct_scorecard", wh.fct_round, ["scorecard_id"], wh.fct_scorecard,
         ["scorecard_id"]),
        ("fct_round.competitor_id -> dim_player|dim_team", wh.fct_round, ["competitor_id"], competitors, ["id"]),
        ("brg_player_team.player_id -> dim_player", wh.brg_player_team, ["player_id"], wh.dim_player,
         ["player_id"]),
        ("brg_player_team.team_id -> dim_team", wh.brg_player_team, ["team_id"], wh.dim_team, ["team_id"]),
        ("fct_round_hole.entry_id -> fct_round", wh.fct_round_hole, ["entry_id"], wh.fct_round, ["entry_id"]),
        ("fct_throw.entry_id|hole_number -> fct_round_hole", wh.fct_throw, ["entry_id", "hole_number"],
         wh.fct_round_hole, ["entry_id", "hole_number"]),
    ]


def _orphans(child: DataFrame, ckeys: list[str], parent: DataFrame, pkeys: list[str]) -> DataFrame:
    c = child.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(ckeys)])
    c = c.where(reduce(lambda a, b: a & b, [F.col(f"_k{i}").isNotNull() for i in range(len(ckeys))]))
    p = parent.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(pkeys)]).distinct()
    return c.join(p, [f"_k{i}" for i in range(len(ckeys))], "left_anti").agg(F.count("*").alias("orphans"))


def check_relationship(wh: Warehouse) -> DataFrame:
    """Child rows whose non-null key has no parent, per declared relationship."""
    parts = [_orphans(child, ck, parent, pk).select(F.lit(name).alias("relationship"), "orphans")
             for name, child, ck, parent, pk in relationship_checks(wh)]
    return reduce(DataFrame.unionByName, parts)


def quality_report(wh: Warehouse) -> DataFrame:
    """One failure count per declared check of every kind."""
    unique = [_duplicates(df, keys).agg(F.count("*").alias("failures"))
              .select(F.lit("unique").alias("kind"), F.lit(name).alias("name"), "failures")
              for name, df, keys in unique_checks(wh)]
    nn = check_not_null(wh).select(F.lit("not_null").alias("kind"),
                                   F.concat_ws(".", "table_name", "column_name").alias("name"),
                                   F.col("nulls").alias("failures"))
    rel = check_relationship(wh).select(F.lit("relationship").alias("kind"), F.col("relationship").alias("name"),
                                        F.col("orphans").alias("failures"))
    allc = reduce(DataFrame.unionByName, unique + [nn, rel])
    return allc.select("kind", "name", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


__all__ = ["check_unique", "check_not_null", "check_relationship", "quality_report"]
