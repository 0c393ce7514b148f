"""Entity resolution of re-measured tees, targets and holes within a course.

A course re-measurement produces new version hashes for the same physical
thing. Tees and targets merge on exactly equal coordinates (an equivalence, so
one window suffices). Holes link through directed fuzzy matches from a more
preferred to a less preferred version, followed for at most three hops; this is
deliberately not connected components. All pair generation is blocked on the
course id, and runs over the versions in use (``staging.hole_uses``), not over cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainstat.functions import distance_meters


def _active(status: str) -> Column:
    """Active first; inactive and unknown are alike."""
    return F.coalesce(F.col(status) == "active", F.lit(False)).desc()


def _seen(uses: DataFrame, version: str, attrs: list[str], cards: str) -> DataFrame:
    return (uses.groupBy(version, *attrs)
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum(cards).alias("cards")))


def _canonical_spot(versions: DataFrame, version: str, pos_id: str, lat: str, lon: str,
                    preference: list[Column], out_id: str) -> DataFrame:
    exact = F.col("course_id").isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull()
    keyed = versions.select(
        "*",
        F.when(exact, F.col("course_id")).alias("_g_course"),
        F.when(exact, F.col(lat)).alias("_g_lat"),
        F.when(exact, F.col(lon)).alias("_g_lon"),
        F.when(~exact, F.col(version)).alias("_g_solo"))
    w = Window.partitionBy("_g_course", "_g_lat", "_g_lon", "_g_solo").orderBy(*preference, F.col(version))
    root = F.first(F.struct(F.col(version).alias("v"), F.col(pos_id).alias("pid"))).over(w)
    return (keyed.withColumn("_root", root)
            .select(version,
                    F.coalesce(F.col("_root.pid"), F.substring(F.md5(F.col(version)), 1, 8)).alias(out_id),
                    F.col("_root.v").alias("root_version")))


def canonical_tee_ids(uses: DataFrame) -> DataFrame:
    """Each tee version takes the position id of the most preferred version at the same spot."""
    v = _seen(uses, "tee_version", ["course_id", "tee_position_id", "tee_status", "tee_type",
                                    "tee_latitude", "tee_longitude"], "tee_cards")
    pref = [F.col("tee_position_id").isNotNull().desc(), _active("tee_status"),
            F.col("tee_type").isNotNull().desc(), F.col("first_seen").asc_nulls_last(),
            F.col("last_seen").desc_nulls_last(), F.col("cards").desc()]
    return _canonical_spot(v, "tee_version", "tee_position_id", "tee_latitude", "tee_longitude", pref,
                           "canonical_tee_id")


def canonical_target_ids(uses: DataFrame) -> DataFrame:
    """Each target version takes the position id of the most preferred version at the same spot."""
    v = _seen(uses, "target_version", ["course_id", "target_position_id", "target_status", "target_type",
                                       "basket_type", "basket_manufacturer", "target_latitude",
                                       "target_longitude"], "target_cards")
    pref = [F.col("target_position_id").isNotNull().desc(),
            _active("target_status"),
            F.col("target_type").isNotNull().desc(), F.col("basket_type").isNotNull().desc(),
            F.col("basket_manufacturer").isNotNull().desc(), F.col("first_seen").asc_nulls_last(),
            F.col("last_seen").desc_nulls_last(), F.col("cards").desc()]
    return _canonical_spot(v, "target_version", "target_position_id", "target_latitude", "target_longitude",
                           pref, "canonical_target_id")


HOLE_ATTRS = ["course_id", "hole_id", "hole_number", "hole_direction", "tee_position_id", "target_position_id",
              "tee_status", "target_status", "tee_latitude", "tee_longitude", "target_latitude",
              "target_longitude", "_length"]


def hole_versions(uses: DataFrame) -> DataFrame:
    """Distinct hole versions with their preference rank inside the course (1 = best)."""
    v = (uses.withColumnRenamed("hole_metres", "_length").groupBy("hole_version")
         .agg(*[F.first(c, ignorenulls=False).alias(c) for c in HOLE_ATTRS],
              F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("hole_cards").alias("cards")))
    # Holes of custom courses have no course to match on: each is ranked alone, not all of them in one task.
    alone = F.when(F.col("course_id").isNull(), F.col("hole_version"))
    w = Window.partitionBy("course_id", alone).orderBy(
        F.col("hole_id").isNotNull().desc(), F.col("first_seen").asc_nulls_last(),
        F.col("last_seen").desc_nulls_last(), _active("tee_status"),
        _active("target_status"), F.col("cards").desc(), F.col("hole_version"))
    return v.withColumn("pref", F.row_number().over(w))


# Grid used to block spatial matches: 0.0001 degrees of latitude is about 11.1 m, more than any match
# distance, so two points within the distance lie in the same or adjacent latitude cells.
CELL_DEG = 0.0001
METRES_PER_DEGREE = 6371000.0 * 3.141592653589793 / 180.0
LON_CELLS = int(round(360 / CELL_DEG))


def _spatial_keys(lat: Column, lon: Column, kind: str, reach_m: float) -> tuple[Column, Column]:
    """(home cell key, probe cell keys) of a point for matches within ``reach_m`` metres.

    Every point within the reach of this one has its home cell among this
    point's probe cells, so an equi-join of probes to homes finds all such
    pairs. The longitude reach widens with latitude; longitude cells wrap at
    180 degrees, and points within 0.1 degree of a pole share one cell.
    """
    lat_cell = F.floor(lat / CELL_DEG).cast("bigint")
    lon_cell = F.pmod(F.floor((lon + 180.0) / CELL_DEG).cast("bigint"), F.lit(LON_CELLS))
    polar = F.abs(lat) > 89.9
    lon_span = F.lit(reach_m / METRES_PER_DEGREE) / F.cos(F.radians(F.least(F.abs(lat) + CELL_DEG, F.lit(89.9))))
    k = F.ceil(lon_span / CELL_DEG).cast("int")
    home = F.when(polar, F.lit(f"{kind}|polar")).otherwise(F.concat_ws("|", F.lit(kind), lat_cell, lon_cell))
    probes = F.when(polar, F.array(F.lit(f"{kind}|polar"))).otherwise(F.flatten(F.transform(
        F.sequence(lat_cell - 1, lat_cell + 1),
        lambda la: F.transform(F.sequence(-k, k), lambda d: F.concat_ws(
            "|", F.lit(kind), la, F.pmod(lon_cell + d, F.lit(LON_CELLS)))))))
    ok = lat.isNotNull() & lon.isNotNull()
    empty = F.array().cast("array<string>")
    return F.when(ok, home), F.when(ok, probes).otherwise(empty)


def candidate_pairs(versions: DataFrame, overrides: DataFrame | None = None, reach_m: float = 10.0) -> DataFrame:
    """Pairs (src, dst) of versions on one course, src preferred, that could satisfy a match rule.

    A rule can only hold when the two versions share a hole id, a tee id or a
    target id, have tees or targets within ``reach_m`` metres, or fall under a
    manual override of their course and hole number. Each of these is a
    blocking key; pairs come from equi-joins on (course, key), never from all
    pairs of a course.
    """
    tee_home, tee_probes = _spatial_keys(F.col("tee_latitude"), F.col("tee_longitude"), "tee", reach_m)
    tgt_home, tgt_probes = _spatial_keys(F.col("target_latitude"), F.col("target_longitude"), "target", reach_m)
    v = versions.where(F.col("course_id").isNotNull())
    if overrides is not None:
        # A plain equi-join: adaptive execution broadcasts the override list when its measured size is
        # small (it is a hand-kept list) and falls back to a shuffle join otherwise.
        ov = (overrides.select("course_id", "hole_number", F.lit(True).alias("_override"))
              .dropDuplicates(["course_id", "hole_number"]))
        v = v.join(ov, ["course_id", "hole_number"], "left")
        override_key = F.when(F.col("_override"), F.concat_ws("|", F.lit("override"), F.col("hole_number")))
    else:
        override_key = F.lit(None).cast("string")
    ids = F.array(
        F.when(F.col("hole_id").isNotNull(), F.concat_ws("|", F.lit("hole"), F.col("hole_id"))),
        F.when(F.col("tee_position_id").isNotNull(), F.concat_ws("|", F.lit("teeid"), F.col("tee_position_id"))),
        F.when(F.col("target_position_id").isNotNull(),
               F.concat_ws("|", F.lit("targetid"), F.col("target_position_id"))),
        override_key)
    keyed = v.select("course_id", "hole_version", "pref",
                     F.array_compact(F.concat(ids, F.array(tee_home, tgt_home))).alias("homes"),
                     F.array_compact(F.concat(ids, tee_probes, tgt_probes)).alias("probes"))
    homes = keyed.select("course_id", F.col("hole_version").alias("h_version"), F.col("pref").alias("h_pref"),
                         F.explode("homes").alias("key"))
    probes = keyed.select("course_id", F.col("hole_version").alias("p_version"), F.col("pref").alias("p_pref"),
                          F.explode("probes").alias("key"))
    met = probes.join(homes, ["course_id", "key"]).where(F.col("p_version") != F.col("h_version"))
    first = F.col("p_pref") < F.col("h_pref")
    return met.select(F.when(first, F.col("p_version")).otherwise(F.col("h_version")).alias("src"),
                      F.when(first, F.col("h_version")).otherwise(F.col("p_version")).alias("dst")).distinct()


def hole_match_edges(versions: DataFrame, overrides: DataFrame | None = None,
                     tee_gap_m: float = 5.0, fuzzy_m: float = 10.0) -> DataFrame:
    """Directed edges a -> b between versions on the same course, a preferred over b."""
    pairs = candidate_pairs(versions, overrides, max(tee_gap_m, fuzzy_m))
    a = versions.select(*[F.col(c).alias(f"a_{c}") for c in versions.columns])
    b = versions.select(*[F.col(c).alias(f"b_{c}") for c in versions.columns])
    pairs = (pairs.join(a, F.col("src") == F.col("a_hole_version"))
             .join(b, F.col("dst") == F.col("b_hole_version")))
    if overrides is not None:
        ov = (overrides.select("course_id", "hole_number", "same_tee", "same_target")
              .dropDuplicates(["course_id", "hole_number"]))
        ov = ov.select(*[F.col(c).alias(f"o_{c}") for c in ov.columns])
        pairs = pairs.join(ov, (F.col("o_course_id") == F.col("a_course_id"))
                           & (F.col("o_hole_number") == F.col("a_hole_number"))
                           & (F.col("o_hole_number") == F.col("b_hole_number")), "left")
    tee_gap = distance_meters("a_tee_latitude", "a_tee_longitude", "b_tee_latitude", "b_tee_longitude")
    tgt_gap = distance_meters("a_target_latitude", "a_target_longitude", "b_target_latitude",
                              "b_target_longitude")
    same_dir = F.col("a_hole_direction") == F.col("b_hole_direction")
    same_tee = F.col("a_tee_position_id") == F.col("b_tee_position_id")
    same_tgt = F.col("a_target_position_id") == F.col("b_target_position_id")
    no_ids = (F.col("a_tee_position_id").isNull() & F.col("b_tee_position_id").isNull()
              & F.col("a_target_position_id").isNull() & F.col("b_target_position_id").isNull())
    fuzzy = (F.abs(F.col("a__length") - F.col("b__length")) + F.sqrt(F.pow(tee_gap, 2) + F.pow(tgt_gap, 2))
             <= fuzzy_m) & (same_tee | same_tgt | no_ids)
    rule = ((F.col("a_hole_id") == F.col("b_hole_id"))
            | (same_dir & (same_tee | same_tgt))
            | (same_dir & ((tee_gap <= tee_gap_m) | (tgt_gap <= tee_gap_m)))
            | fuzzy)
    if overrides is not None:
        forced = (F.col("o_course_id").isNotNull()
                  & (~F.coalesce(F.col("o_same_tee"), F.lit(False)) | same_tee)
                  & (~F.coalesce(F.col("o_same_target"), F.lit(False)) | same_tgt))
        rule = rule | forced
    return pairs.where(F.coalesce(rule, F.lit(False))).select(
        F.col("a_hole_version").alias("src"), F.col("b_hole_version").alias("dst"))


def canonical_hole_ids(uses: DataFrame, overrides: DataFrame | None = None, max_depth: int = 3) -> DataFrame:
    """Each hole version takes the id of the most preferred version reaching it in <= max_depth matches.

    Paths are unrolled joins over one edge table, deduplicated after every hop.
    If the root has no hole id, the id is 8 hex characters of the MD5 of the
    member's own version string.
    """
    versions = hole_versions(uses).cache()
    edges = hole_match_edges(versions, overrides).distinct().cache()
    reach = versions.select(F.col("hole_version").alias("src"), F.col("hole_version").alias("dst"),
                            F.lit(0).alias("depth"))
    frontier = edges.select("src", "dst")
    paths = [reach]
    for depth in range(1, max_depth + 1):
        paths.append(frontier.withColumn("depth", F.lit(depth)))
        if depth < max_depth:
            frontier = (frontier.alias("p").join(edges.alias("e"), F.col("p.dst") == F.col("e.src"))
                        .select(F.col("p.src").alias("src"), F.col("e.dst").alias("dst")).distinct())
    allp = paths[0]
    for p in paths[1:]:
        allp = allp.unionByName(p)
    ranks = versions.select(F.col("hole_version").alias("src"), F.col("pref").alias("root_pref"),
                            F.col("hole_id").alias("root_hole_id"))
    best = (allp.join(ranks, "src")
            .groupBy("dst")
            .agg(F.min(F.struct("root_pref", "depth", "src", "root_hole_id")).alias("b")))
    return best.select(
        F.col("dst").alias("hole_version"),
        F.coalesce(F.col("b.root_hole_id"), F.substring(F.md5(F.col("dst")), 1, 8)).alias("canonical_hole_id"),
        F.col("b.src").alias("root_version"),
        F.col("b.depth").alias("depth"))
