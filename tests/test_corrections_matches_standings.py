"""Score corrections, custom-course matches and event standings, on made-up rows and against direct computations."""

import json
import os
from collections import defaultdict
from datetime import datetime
from math import asin, cos, radians, sin, sqrt

import pytest

from chainstat import jobs
from chainstat.plans.corrections import score_corrections
from chainstat.plans.custom_courses import match_custom_courses
from chainstat.sources.pages import event_standings
from tests.cards import card, entry, hole, player, raw_df


def test_corrections_list_changed_added_and_missing_scores(spark):
    def state(updated, entries, **more):
        return card("c", [hole(1), hole(2)], entries, updated=f"2024-06-0{updated}T18:00:00.000Z", **more)

    ann = [player("ann", "Ann")]
    docs = [state(1, [entry("e", ann, [3, 0])]),
            state(2, [entry("e", ann, [4, 0])], version=1),  # outvoted by the next one
            state(2, [entry("e", ann, [3, None]), entry("f", ann, [5])], version=2),
            state(2, [entry("e", ann, [3, None]), entry("f", ann, [5])], version=2, steps=7),
            state(3, [entry("e", ann, [3, 2, 6]), entry("e", ann, [9, 9]), entry(None, ann, [1])])]
    got = {(r.entry_id, r.hole_number, r.updated_at.day, r.loaded_at.minute, r.old_strokes, r.new_strokes)
           for r in score_corrections(raw_df(spark, docs)).collect()}
    assert got == {("e", 2, 2, 1, 0, None), ("f", 1, 2, 1, None, 5),
                   ("e", 2, 3, 4, None, 2), ("e", 3, 3, 4, None, 6), ("f", 1, 3, 4, 5, None)}


def _apart(lat1, lon1, lat2, lon2):
    a, b = radians(lat1), radians(lat2)
    h = sin((b - a) / 2) ** 2 + cos(a) * cos(b) * sin(radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * asin(sqrt(min(1.0, h)))


def _matches(holes, courses):
    spots = defaultdict(set)
    for h in holes:
        place = (h.tee_latitude, h.tee_longitude, h.target_latitude, h.target_longitude)
        if None not in place:
            spots[h.course_id or h.course_name].add(place)
    known = [c.course_key for c in courses if not c.is_custom]
    out = set()
    for c in (c.course_key for c in courses if c.is_custom):
        fits = {k: sum(any(_apart(*s[:2], *t[:2]) <= 5 and _apart(*s[2:], *t[2:]) <= 5 for t in spots[k]) for s in spots[c])
                for k in known}
        best = min((k for k in known if fits[k]), key=lambda k: (-fits[k], k.encode()), default=None)
        out.add((c, len(spots[c]), best, fits.get(best, 0)))
    return out


def test_custom_courses_match_across_the_date_line_and_not_swapped(spark):
    columns = ("course_id string, course_name string, tee_latitude double, tee_longitude double, "
               "target_latitude double, target_longitude double")
    holes = spark.createDataFrame([
        ("k2", "Known", 60.0, 179.99999, 60.001, 179.99999), ("k1", "Other", 60.0, 179.99999, 60.001, 179.99999),
        (None, "Mine", 60.00001, -179.99999, 60.00101, -179.99999), (None, "Mine", 60.00001, -179.99999, 60.00101, -179.99999),
        (None, "Swapped", 60.001, 179.99999, 60.0, 179.99999), (None, "Bare", None, 1.0, 2.0, 3.0)], columns)
    courses = spark.createDataFrame([("k1", False), ("k2", False), ("Mine", True), ("Swapped", True), ("Bare", True)],
                                    "course_key string, is_custom boolean")
    got = {tuple(r) for r in match_custom_courses(holes, courses).collect()}
    assert got == {("Mine", 1, "k1", 1), ("Swapped", 1, None, 0), ("Bare", 0, None, 0)}
    assert got == _matches(holes.collect(), courses.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_custom_courses_match_a_direct_comparison(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    wh = jobs.warehouse(spark, tables)
    want = _matches(wh.course_holes.select("course_id", "course_name", "tee_latitude", "tee_longitude", "target_latitude",
                                           "target_longitude").distinct().collect(), wh.dim_course.collect())
    assert {tuple(r) for r in jobs.match_custom_courses(spark, tables).collect()} == want


def test_standings_use_the_newest_page_of_each_round(spark):
    def page(number, rnd, day, rows):
        cells = "".join(f"<tr><td>1</td><td>{n}</td><td>{m}</td><td>{s}</td></tr>" for n, m, s in rows)
        head = "<tr><th>Place</th><th>Player</th><th>PDGA</th><th>Score</th></tr>"
        return (number, f"https://site.test/live/event/7/MPO/scores?round={rnd}", f"<table>{head}{cells}</table>", datetime(2024, 6, day))

    pages = spark.createDataFrame([
        page(1, 1, 1, [("Ann", "11", 40)]),  # replaced by the page of the next day
        page(2, 1, 2, [("Ann", "11", 50), ("Bo", "", 52), ("Cy", "13", 51), ("Di", "14", 60), ("Di", "14", 1), ("", "", 3)]),
        page(3, 2, 2, [("Ann B", "11", 52), ("Bo", "", 50), ("Cy", "13", "DNF"), ("Di", "14", 60)]),
    ], "page_id long, url string, html string, fetched_at timestamp_ntz")
    got = {r.competitor: (r.player, r.round_scores, r.total, r.place) for r in event_standings(pages).collect()}
    assert got == {"11": ("Ann B", {1: 50, 2: 52}, 102, 1), "Bo": ("Bo", {1: 52, 2: 50}, 102, 1),
                   "13": ("Cy", {1: 51}, 51, None), "14": ("Di", {1: 60, 2: 60}, 120, 3)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_lead_from_the_first_state_to_the_last(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    states = defaultdict(dict)
    for r in jobs.read_table(spark, tables, "card_loads").collect():
        try:
            doc = json.loads(r.raw_data or "")
        except ValueError:
            continue
        if isinstance(doc, dict) and doc.get("objectId"):
            rank = (doc.get("version") or -1, r.loaded_at, r.raw_data.encode())
            best = states[doc["objectId"]].get(doc.get("updatedAt") or "")
            if best is None or rank > best[0]:
                scores = {}
                for e in reversed(doc.get("entries") or []):
                    if e.get("objectId"):
                        scores = {k: v for k, v in scores.items() if k[0] != e["objectId"]}
                        scores |= {(e["objectId"], i + 1): s.get("strokes") for i, s in enumerate(e.get("holeScores") or [])}
                states[doc["objectId"]][doc.get("updatedAt") or ""] = rank, scores
    want = set()
    for cid, found in states.items():
        line = [found[k][1] for k in sorted(found)]
        for old, new in zip(line, line[1:]):
            want |= {(cid, *k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    rows = jobs.score_corrections(spark, tables).collect()
    assert {(r.scorecard_id, r.entry_id, r.hole_number, r.old_strokes, r.new_strokes) for r in rows} == want
    assert len({(r.scorecard_id, r.entry_id, r.hole_number, r.updated_at) for r in rows}) == len(rows)
