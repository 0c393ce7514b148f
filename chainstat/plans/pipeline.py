"""Whole-warehouse jobs: full refresh, incremental upsert and the scheduled weekly run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstat.plans import marts, quality
from chainstat.plans.warehouse import Warehouse
from chainstat.sources import raw as rawsrc


def warehouse_tables(wh: Warehouse) -> dict[str, dict[str, DataFrame]]:
    """Every table of the three layers, by layer and name."""
    return {
        "staging": {
            "scorecards": wh.cards.drop("holes", "entries"), "course_holes": wh.course_holes,
            "round_entries": wh.round_entries, "hole_scores": wh.hole_scores,
            "participants": wh.participants, "scorecard_entries": wh.scorecard_entries, "throws": wh.throws,
            "canonical_tee_ids": wh.canonical_tee_ids, "canonical_target_ids": wh.canonical_target_ids,
            "canonical_hole_ids": wh.canonical_hole_ids,
        },
        "dw": {
            "dim_course": wh.dim_course, "dim_layout": wh.dim_layout, "dim_hole": wh.dim_hole,
            "dim_tee": wh.dim_tee, "dim_target": wh.dim_target, "dim_player": wh.dim_player,
            "dim_team": wh.dim_team, "brg_player_team": wh.brg_player_team, "fct_scorecard": wh.fct_scorecard,
            "fct_round": wh.fct_round, "fct_round_hole": wh.fct_round_hole, "fct_throw": wh.fct_throw,
        },
        "analytics": {"hole_results": marts.hole_results(wh), "rounds": marts.rounds(wh),
                      "throwing_stats": wh.throwing_stats},
    }


def build_warehouse(wh: Warehouse, root: str, parallel_writes: int = 4) -> DataFrame:
    """Full refresh: write every table as Parquet under ``root/<layer>/<table>``; report row counts.

    The shared layers are built first; the tables derived from them are then
    written as concurrent Spark jobs (``parallel_writes`` at a time), so their
    stages share the cluster instead of running one after another.
    """
    spark = wh.spark
    for layer in ("cards", "hole_uses", "base", "dim_player", "teams", "dim_course", "dim_layout"):
        getattr(wh, layer)
    jobs_to_run = [(layer, name, df, f"{root.rstrip('/')}/{layer}/{name}")
                   for layer, tables in warehouse_tables(wh).items() for name, df in tables.items()]

    def write(job):
        layer, name, df, path = job
        df.write.mode("overwrite").parquet(path)
        return layer, name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        written = list(pool.map(write, jobs_to_run))
    parts = [spark.read.parquet(path).agg(F.count("*").alias("rows"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
             for layer, name, path in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class WrittenWarehouse:
    """The tables that ``build_warehouse`` wrote under a folder, by name."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        place = {"cards": "staging/scorecards", "throws": "staging/throws"}.get(name, f"dw/{name}")
        return self._spark.read.parquet(f"{self._root}/{place}")


def incremental_upsert(target: DataFrame, source: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Merge source rows newer than the target's high-water mark into the target, by key.

    Rows with ``ts`` strictly above max(target.ts) replace the target row with
    the same key or are added; an empty target takes every source row.
    """
    high = target.agg(F.max(ts)).first()[0]
    newer = source if high is None else source.where(F.col(ts) > F.lit(high))
    newer = newer.select(*target.columns)
    return target.join(newer.select(*keys), keys, "left_anti").unionByName(newer)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version folder under ``root`` and return its path; old versions stay."""
    path = f"{root.rstrip('/')}/version={datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    df.write.mode("error").parquet(path)
    return path


ROUND_UPSERT_COLUMNS = ["entry_id", "updated_at", "round_strokes", "round_score", "round_rating"]


def round_versions(raw: DataFrame, cut, overrides: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Target: rounds from rows loaded before ``cut``. Source: rounds from all rows, latest load per card."""
    spark = raw.sparkSession
    before = Warehouse(spark, raw.where(F.col("loaded_at") < F.lit(cut)), overrides, materialize=False)
    latest = Warehouse(spark, raw, overrides, keep="latest_load", materialize=False)

    def shape(wh: Warehouse) -> DataFrame:
        return wh.base.select("entry_id", F.col("entry_updated_at").alias("updated_at"), "round_strokes",
                              "round_score", "round_rating")
    return shape(before), shape(latest)


def weekly_refresh(spark: SparkSession, card_loads: DataFrame, roster: DataFrame, overrides: DataFrame,
                   root: str, run_time: datetime) -> DataFrame:
    """Select, land, load newest snapshots, rebuild the warehouse and run the checks.

    Returns one row per step and item with a row count.
    """
    root = root.rstrip("/")
    selected = rawsrc.select_user_scorecards(card_loads, roster, with_text=True)
    landed = rawsrc.land_snapshots(selected, f"{root}/snapshots", run_time)
    latest = rawsrc.read_latest_snapshots(spark, f"{root}/snapshots")
    loaded = rawsrc.load_snapshots(latest, f"{root}/raw", f"{root}/rejects")
    raw = spark.read.parquet(f"{root}/raw")
    wh = Warehouse(spark, raw, overrides, root=f"{root}/work")
    built = build_warehouse(wh, f"{root}/warehouse")
    report = quality.quality_report(WrittenWarehouse(spark, f"{root}/warehouse"))
    steps = [
        landed.select(F.lit("land").alias("step"), F.col("user_name").alias("item"), F.col("documents").alias("rows")),
        loaded.select(F.lit("load").alias("step"), F.col("file_name").alias("item"), F.col("loaded").alias("rows")),
        built.select(F.lit("build").alias("step"), F.concat_ws(".", "layer", "table_name").alias("item"), "rows"),
        report.select(F.lit("check").alias("step"), F.concat_ws(":", "kind", "name").alias("item"),
                      F.col("failures").alias("rows")),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


__all__ = ["build_warehouse", "incremental_upsert", "write_version", "round_versions", "weekly_refresh",
           "warehouse_tables"]
