"""Checks of jobs that write files or whose output has no reference SQL, against what each job promises, on the sf0.01 tables."""

import datetime as dt
import json
import math
import os
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from chainstat import jobs
from chainstat.plans import pipeline
from chainstat.plans.warehouse import Warehouse
from tests.cards import card, hole, raw_df


def _tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_incremental_upsert_applies_only_rows_above_the_high_water_mark(spark, tmp_dir):
    tables = _tables()
    raw = jobs.read_table(spark, tables, "card_loads")
    cut = raw.agg(F.percentile_approx("loaded_at", 0.5, 10000)).first()[0]
    target, source = pipeline.round_versions(raw, cut, jobs.read_table(spark, tables, "hole_overrides"))
    t = {r.entry_id: tuple(r) for r in target.collect()}
    s = {r.entry_id: tuple(r) for r in source.collect()}
    high = max((r[1] for r in t.values() if r[1] is not None), default=None)
    want = dict(t)
    for k, r in s.items():
        if high is None or (r[1] is not None and r[1] > high):
            want[k] = r
    merged = jobs.incremental_upsert(spark, tables, root=f"{tmp_dir}/rounds", cut=cut)
    assert {r.entry_id: tuple(r) for r in merged.collect()} == want
    versions = sorted(p.name for p in Path(f"{tmp_dir}/rounds").iterdir() if p.name.startswith("version="))
    assert len(versions) == 2
    first = spark.read.parquet(f"{tmp_dir}/rounds/{versions[0]}")
    assert {r.entry_id: tuple(r) for r in first.collect()} == t


def test_land_snapshots_write_one_snapshot_per_user_and_run(spark, tmp_dir):
    tables = _tables()
    selected = jobs.select_user_scorecards(spark, tables)
    per_user = {r.user_name.lower(): r["count"] for r in selected.groupBy("user_name").count().collect()}
    root = f"{tmp_dir}/snapshots"
    t1, t2 = dt.datetime(2030, 1, 6, 6, 0, 0), dt.datetime(2030, 1, 13, 6, 0, 0)
    first = {(r.user_name, r.snapshot): r.documents for r in jobs.land_snapshots(spark, tables, root, t1).collect()}
    assert first == {(u, "20300106_060000"): n for u, n in per_user.items()}
    jobs.land_snapshots(spark, tables, root, t1)  # the same run time replaces its own snapshot
    jobs.land_snapshots(spark, tables, root, t2)
    landed = spark.read.parquet(root)
    counts = {(r.user_name, r.snapshot): r["count"] for r in landed.groupBy("user_name", "snapshot").count().collect()}
    assert counts == {**first, **{(u, "20300113_060000"): n for u, n in per_user.items()}}
    docs = landed.where(F.col("snapshot") == "20300106_060000").select(
        F.get_json_object("raw_data", "$.objectId").alias("id"), "user_name", "loaded_at")
    assert docs.where(F.col("loaded_at") != F.lit(t1).cast("timestamp_ntz")).count() == 0
    want = {(r.user_name.lower(), r.scorecard_id) for r in selected.collect()}
    assert {(r.user_name, r.id) for r in docs.collect()} == want


def test_export_writes_csv_with_header_and_json_lines(spark, tmp_dir):
    tables = _tables()
    report = {(r.dataset, r.format): r.rows for r in jobs.export_member_records(spark, tables, root=tmp_dir).collect()}
    sources = {"member_profiles": jobs.member_profiles, "event_listings": jobs.event_listings,
               "course_listings": jobs.course_listings, "player_history": jobs.player_history}
    for name, fn in sources.items():
        n = fn(spark, tables).count()
        assert report[(name, "csv")] == n and report[(name, "json")] == n
        lines = [ln for p in Path(f"{tmp_dir}/json/{name}").glob("*.json") for ln in p.read_text().splitlines() if ln]
        assert len(lines) == n and all(isinstance(json.loads(ln), dict) for ln in lines)
        heads = {p.read_text().splitlines()[0] for p in Path(f"{tmp_dir}/csv/{name}").glob("*.csv") if p.read_text()}
        assert heads <= {",".join(fn(spark, tables).columns)}


def test_rating_percentiles_fall_within_one_percent_of_the_exact_rank(spark):
    tables = _tables()
    fin = jobs.warehouse(spark, tables).finished.where(F.col("round_rating").isNotNull())
    ratings = defaultdict(list)
    for r in fin.select("layout_key", "round_rating").collect():
        ratings[r.layout_key].append(r.round_rating)
    got = jobs.rating_percentiles(spark, tables).collect()
    assert {r.layout_key for r in got} == set(ratings)
    for r in got:
        values = sorted(ratings[r.layout_key])
        n = len(values)
        assert r.rated_rounds == n
        target = math.ceil(r.p * n)
        slack = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_player_stats_summary_transposes_player_stats(spark):
    tables = _tables()
    stats = {r.competitor_id: r for r in jobs.player_stats(spark, tables).collect()}
    chosen = sorted(stats)[:3] + ["nobody-has-this-id"]  # the last id is made up: it has no rounds
    got = jobs.player_stats_summary(spark, tables, competitors=chosen).collect()
    metrics = ["rounds", "holes", "strokes", "courses", "mean_score", "mean_rating", "median_rating",
               "best_rating", "worst_rating", "rating_stddev"]
    assert len(got) == len(metrics) * len(chosen)
    for r in got:
        src = stats.get(r.competitor_id)
        want = None if src is None or src[r.metric] is None else float(src[r.metric])
        assert (r.value is None and want is None) or math.isclose(r.value, want, rel_tol=1e-9)


def test_hole_geometry_matches_haversine_and_compass(spark):
    tables = _tables()
    holes = jobs.course_holes(spark, tables).select(
        "hole_version", "tee_latitude", "tee_longitude", "target_latitude", "target_longitude").collect()
    names16 = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
    by_version = {r.hole_version: r for r in holes}
    got = {r.hole_version: r for r in jobs.hole_geometry(spark, tables).collect()}
    assert set(got) == set(by_version)
    for v, h in by_version.items():
        g = got[v]
        coords = (h.tee_latitude, h.tee_longitude, h.target_latitude, h.target_longitude)
        if None in coords:
            assert g.distance_m is None and g.direction_8 is None
            continue
        la1, lo1, la2, lo2 = map(math.radians, coords)
        a = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        dist = 2 * 6371000.0 * math.asin(math.sqrt(a))
        y = math.sin(lo2 - lo1) * math.cos(la2)
        x = math.cos(la1) * math.sin(la2) - math.sin(la1) * math.cos(la2) * math.cos(lo2 - lo1)
        bearing = (math.degrees(math.atan2(y, x)) + 360) % 360
        assert math.isclose(g.distance_m, dist, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(g.distance_ft, dist * 3.28084, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(g.bearing, bearing, rel_tol=1e-9, abs_tol=1e-9)
        assert g.direction_16 == names16[int(((bearing + 11.25) % 360) // 22.5)]
        assert g.direction_8 == names16[2 * int(((bearing + 22.5) % 360) // 45)]
        assert g.direction_4 == names16[4 * int(((bearing + 45) % 360) // 90)]


def test_rating_history_wide_has_one_column_per_chosen_competitor(spark):
    from chainstat.plans.insights import rating_history_wide

    tables = _tables()
    history = jobs.player_rating_history(spark, tables)
    chosen = [r.competitor_id for r in history.select("competitor_id").distinct().orderBy("competitor_id").limit(3).collect()]
    wide = rating_history_wide(history, chosen)
    assert wide.columns == ["rating_date", *chosen]
    long = {(r.rating_date, r.competitor_id): r.rating for r in history.where(F.col("competitor_id").isin(chosen)).collect()}
    got = {(r.rating_date, c): r[c] for r in wide.collect() for c in chosen if r[c] is not None}
    assert got == long


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loading_twice_or_repartitioning_changes_nothing(spark):
    from chainstat.plans.warehouse import Warehouse

    tables = _tables()
    raw = jobs.read_table(spark, tables, "card_loads")
    overrides = jobs.read_table(spark, tables, "hole_overrides")
    once = Warehouse(spark, raw, overrides, materialize=False)
    twice = Warehouse(spark, raw.unionByName(raw).repartition(7), overrides, materialize=False)
    single = Warehouse(spark, raw.repartition(1), overrides, materialize=False)
    for other in (twice, single):
        assert _same(once.cards.drop("holes", "entries"), other.cards.drop("holes", "entries"))
        assert _same(once.fct_round, other.fct_round)
        assert _same(once.dim_player, other.dim_player)
        assert _same(once.dim_layout, other.dim_layout)


def _streaks(rows):
    """Runs over holes in order: longest of each kind, and the current (last) length of the 'free' runs."""
    kinds = {"birdie_run": lambda s: s < 0, "par_run": lambda s: s == 0, "bogey_run": lambda s: s > 0,
             "bogey_free": lambda s: s <= 0, "double_free": lambda s: s < 2, "triple_free": lambda s: s < 3}
    out = {}
    for name, ok in kinds.items():
        run = best = 0
        for score in rows:
            run = run + 1 if score is not None and ok(score) else 0
            best = max(best, run)
        out[f"longest_{name}"] = best
        out[f"current_{name}"] = run
    return out


def test_hole_streaks_match_direct_runs(spark):
    tables = _tables()
    fin = jobs.warehouse(spark, tables).finished
    holes = fin.select("competitor_id", "course_key", "layout_key", "start_date", "entry_id",
                       F.inline("played")).collect()
    days = sorted(h.start_date.date() for h in holes if h.start_date)
    for scope, as_of in (("total", None), ("course", None), ("hole", None), ("total", days[len(days) // 2])):
        groups = defaultdict(list)
        for h in holes:
            if as_of and not (h.start_date and h.start_date.date() <= as_of):
                continue
            key = {"total": "total", "course": h.course_key, "hole": f"{h.layout_key}#{h.hole_number}"}[scope]
            order = (h.start_date is not None, h.start_date or dt.datetime.min, h.entry_id,
                     h.play_order is not None, h.play_order or 0, h.hole_number)
            groups[(h.competitor_id, key)].append((order, h.hole_score))
        got = {(r.competitor_id, r.scope_key): r for r in jobs.hole_streaks(spark, tables, scope=scope, as_of=as_of).collect()}
        assert set(got) == set(groups)
        for k, items in groups.items():
            want = _streaks([s for _, s in sorted(items, key=lambda x: x[0])])
            r = got[k]
            for col in ("longest_birdie_run", "longest_par_run", "longest_bogey_run", "current_bogey_free",
                        "longest_bogey_free", "current_double_free", "longest_double_free",
                        "current_triple_free", "longest_triple_free"):
                assert r[col] == want[col], (scope, k, col)


def test_estimated_ratings_beat_the_layout_mean_on_every_held_out_fifth(spark):
    from chainstat.plans.insights import estimate_missing_ratings

    fin = jobs.warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).finished.where("round_format = 'Singles'").select(
        "entry_id", "layout_key", "round_format", "round_score", "round_rating", "played").cache()
    for fold in range(5):
        held = ((F.abs(F.xxhash64("entry_id")) % 5) == fold) & F.col("round_rating").isNotNull()
        hidden = fin.withColumn("round_rating", F.when(~held, F.col("round_rating")))
        general = hidden.agg(F.avg("round_rating")).first()[0]
        mean = hidden.groupBy("layout_key").agg(F.avg("round_rating").alias("mean"))
        errors = (fin.where(held).select("entry_id", "layout_key", "round_rating").join(estimate_missing_ratings(hidden).select("entry_id", "predicted"), "entry_id")
                  .join(mean, "layout_key", "left").agg(F.avg(F.abs(F.col("predicted") - F.col("round_rating"))).alias("own"), F.count("*").alias("n"),
                                                        F.avg(F.abs(F.coalesce("mean", F.lit(general)) - F.col("round_rating"))).alias("mean")).first())
        assert errors.n >= 500 and errors.own <= errors.mean
    fin.unpersist()


def test_any_number_of_rating_divisions(spark):
    from chainstat.plans.insights import player_stats

    fin = jobs.warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).finished
    bands = spark.createDataFrame([(f"d{i}", 10 * i, 10 * i + 9 if i < 150 else None) for i in range(151)], "division string, min_rating int, max_rating int")
    for r in player_stats(fin, bands).collect():
        assert len(r.division_pct) == 151
        assert r.mean_rating is None or sum(r.division_pct.values()) > 99


def test_rows_that_arrive_later_start_a_new_warehouse(spark, tmp_dir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.read.parquet(f"{source}/hole_overrides.parquet").write.parquet(f"{tmp_dir}/hole_overrides.parquet")
    raw = spark.read.parquet(f"{source}/card_loads.parquet")
    raw.limit(20).write.parquet(f"{tmp_dir}/card_loads.parquet")
    before = jobs.dedupe_scorecards(spark, tmp_dir).count()
    assert jobs.warehouse(spark, tmp_dir) is jobs.warehouse(spark, tmp_dir)
    raw.write.mode("append").parquet(f"{tmp_dir}/card_loads.parquet")
    assert jobs.dedupe_scorecards(spark, tmp_dir).count() > before


def test_build_writes_holes_of_cards_once(spark, tmp_dir):
    wh = Warehouse(spark, raw_df(spark, [card("s1", [hole(1), hole(2)], [])]), root=f"{tmp_dir}/work")
    built = {r.table_name: r.rows for r in pipeline.build_warehouse(wh, f"{tmp_dir}/warehouse").collect()}
    assert built["course_holes"] == 2 and "course_holes" not in os.listdir(f"{tmp_dir}/work")
