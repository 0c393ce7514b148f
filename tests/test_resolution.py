"""Hole, tee and target resolution against a direct computation in Python over the same course holes.

The Python side compares every pair of versions within a course and follows
matches for at most three hops, exactly as the rules read.
"""

import hashlib
import math
import os
from collections import defaultdict

import pytest

from chainstat import jobs

R = 6371000.0


def _dist(lat1, lon1, lat2, lon2):
    if None in (lat1, lon1, lat2, lon2):
        return None
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(a))


def _eq(a, b):
    return a is not None and b is not None and a == b


def _round_half_up(x):
    return None if x is None else math.floor(x + 0.5) if x >= 0 else -math.floor(-x + 0.5)


def _versions(rows):
    v = {}
    for r in rows:
        d = v.setdefault(r.hole_version, {"row": r, "first": None, "last": None, "cards": set()})
        if r.created_at is not None:
            d["first"] = r.created_at if d["first"] is None else min(d["first"], r.created_at)
            d["last"] = r.created_at if d["last"] is None else max(d["last"], r.created_at)
        d["cards"].add(r.scorecard_id)
    return v


def _pref(versions):
    by_course = defaultdict(list)
    for key, d in versions.items():
        by_course[d["row"].course_id].append(key)
    pref = {}
    for course, keys in by_course.items():
        def status(s):
            return 0 if s == "active" else 1

        def order(k):
            d, r = versions[k], versions[k]["row"]
            return (r.hole_id is None, d["first"] is None, d["first"] or 0, d["last"] is None,
                    -(d["last"].timestamp()) if d["last"] else 0, status(r.tee_status), status(r.target_status),
                    -len(d["cards"]), k)
        for i, k in enumerate(sorted(keys, key=order), start=1):
            pref[k] = i
    return pref


def _match(a, b, overrides):
    tee_gap = _dist(a.tee_latitude, a.tee_longitude, b.tee_latitude, b.tee_longitude)
    tgt_gap = _dist(a.target_latitude, a.target_longitude, b.target_latitude, b.target_longitude)
    same_dir = _eq(a.hole_direction, b.hole_direction)
    same_tee = _eq(a.tee_position_id, b.tee_position_id)
    same_tgt = _eq(a.target_position_id, b.target_position_id)
    no_ids = all(x is None for x in (a.tee_position_id, b.tee_position_id, a.target_position_id, b.target_position_id))
    if _eq(a.hole_id, b.hole_id):
        return True
    if same_dir and (same_tee or same_tgt):
        return True
    if same_dir and ((tee_gap is not None and tee_gap <= 5) or (tgt_gap is not None and tgt_gap <= 5)):
        return True
    la, lb = _round_half_up(a.hole_distance), _round_half_up(b.hole_distance)
    if None not in (la, lb, tee_gap, tgt_gap) and abs(la - lb) + math.sqrt(tee_gap ** 2 + tgt_gap ** 2) <= 10 \
            and (same_tee or same_tgt or no_ids):
        return True
    ov = overrides.get((a.course_id, a.hole_number))
    if ov is not None and _eq(a.hole_number, b.hole_number):
        same_tee_flag, same_target_flag = ov
        if (not same_tee_flag or same_tee) and (not same_target_flag or same_tgt):
            return True
    return False


def _brute_holes(rows, overrides):
    versions = _versions(rows)
    pref = _pref(versions)
    edges = defaultdict(list)
    by_course = defaultdict(list)
    for k, d in versions.items():
        if d["row"].course_id is not None:
            by_course[d["row"].course_id].append(k)
    for keys in by_course.values():
        for a in keys:
            for b in keys:
                if a != b and pref[a] < pref[b] and _match(versions[a]["row"], versions[b]["row"], overrides):
                    edges[a].append(b)
    best = {k: (pref[k], 0, k) for k in versions}
    for root in versions:
        frontier = {root}
        for depth in (1, 2, 3):
            frontier = {b for a in frontier for b in edges[a]}
            for dst in frontier:
                best[dst] = min(best[dst], (pref[root], depth, root))
    out = {}
    for dst, (_, depth, root) in best.items():
        hole_id = versions[root]["row"].hole_id
        out[dst] = (hole_id if hole_id is not None else hashlib.md5(dst.encode()).hexdigest()[:8], root, depth)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_canonical_hole_ids_match_direct_computation(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = jobs.warehouse(spark, tables).course_holes.collect()
    overrides = {(r.course_id, r.hole_number): (r.same_tee, r.same_target)
                 for r in jobs.read_table(spark, tables, "hole_overrides").collect()}
    want = _brute_holes(rows, overrides)
    got = {r.hole_version: (r.canonical_hole_id, r.root_version, r.depth)
           for r in jobs.canonical_hole_ids(spark, tables).collect()}
    assert got == want


def _brute_spots(rows, version, pos_id, lat, lon, attrs):
    v = {}
    for r in rows:
        d = v.setdefault(getattr(r, version), {"row": r, "first": None, "last": None, "cards": set()})
        if r.created_at is not None:
            d["first"] = r.created_at if d["first"] is None else min(d["first"], r.created_at)
            d["last"] = r.created_at if d["last"] is None else max(d["last"], r.created_at)
        d["cards"].add(r.scorecard_id)
    groups = defaultdict(list)
    for k, d in v.items():
        r = d["row"]
        spot = (r.course_id, getattr(r, lat), getattr(r, lon))
        groups[spot if None not in spot else ("solo", k)].append(k)

    def order(k):
        d, r = v[k], v[k]["row"]
        status = getattr(r, attrs[0])
        return (getattr(r, pos_id) is None, 0 if status == "active" else 1,
                *[getattr(r, a) is None for a in attrs[1:]], d["first"] is None, d["first"] or 0,
                d["last"] is None, -(d["last"].timestamp()) if d["last"] else 0, -len(d["cards"]), k)
    out = {}
    for members in groups.values():
        root = min(members, key=order)
        pid = getattr(v[root]["row"], pos_id)
        for k in members:
            out[k] = (pid if pid is not None else hashlib.md5(k.encode()).hexdigest()[:8], root)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_canonical_tee_and_target_ids_match_direct_computation(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = jobs.warehouse(spark, tables).course_holes.collect()
    tees = _brute_spots(rows, "tee_version", "tee_position_id", "tee_latitude", "tee_longitude",
                        ["tee_status", "tee_type"])
    got = {r.tee_version: (r.canonical_tee_id, r.root_version) for r in jobs.canonical_tee_ids(spark, tables).collect()}
    assert got == tees
    targets = _brute_spots(rows, "target_version", "target_position_id", "target_latitude", "target_longitude",
                           ["target_status", "target_type", "basket_type", "basket_manufacturer"])
    got = {r.target_version: (r.canonical_target_id, r.root_version)
           for r in jobs.canonical_target_ids(spark, tables).collect()}
    assert got == targets
