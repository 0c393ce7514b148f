"""Hand-worked cases for deduplication, facts, dimensions and round patterns (inputs made up)."""

from pyspark.sql import functions as F

from chainstat.plans import facts, insights, staging
from chainstat.plans.warehouse import Warehouse
from tests.cards import card, entry, hole, player, raw_df


def build(spark, docs, user="tester", **kw):
    return Warehouse(spark, raw_df(spark, docs, user), materialize=False, **kw)


def three_holes():
    return [hole(1, par=3), hole(2, par=4), hole(3, par=3)]


def test_round_score_and_results(spark):
    doc = card("c1", three_holes(), [entry("e1", [player("u1", "Ana B")], [2, 4, 5])])
    wh = build(spark, [doc])
    r = wh.fct_round.collect()[0]
    assert (r.round_strokes, r.round_par, r.round_score, r.round_score_display) == (11, 10, 1, "+1")
    holes = {h.hole_number: h.hole_result for h in wh.fct_round_hole.collect()}
    assert holes == {1: "Birdie", 2: "Par", 3: "Double Bogey"}


def test_partial_round_scores_against_whole_card(spark):
    doc = card("c1", three_holes(), [entry("e1", [player("u1", "Ana B")], [2, 4, 0])])
    wh = build(spark, [doc])
    assert wh.fct_round.collect()[0].round_score == -4
    assert wh.fct_round_hole.count() == 2
    assert wh.hole_scores.count() == 3


def test_play_order_from_starting_hole(spark):
    holes = [hole(i) for i in range(1, 19)]
    doc = card("c1", holes, [entry("e1", [player("u1", "Ana B")], [3] * 18)], starting_hole_index=9)
    order = {h.hole_number: h.play_order for h in build(spark, [doc]).fct_round_hole.collect()}
    assert order[10] == 1 and order[9] == 18 and order[18] == 9 and order[1] == 10


def test_copies_merge_and_first_load_wins(spark):
    ents = [entry("e1", [player("u1", "Ana B")], [3, 4, 3])]
    a = card("c1", three_holes(), ents, steps=100)
    b = card("c1", three_holes(), ents, steps=900)
    edited_entries = [entry("e1", [player("u1", "Ana B")], [3, 4, 4])]
    edited = card("c1", three_holes(), edited_entries, steps=900, version=2, updated="2024-06-05T10:00:00.000Z")
    wh = build(spark, [a, b, edited, a], user=["u1", "u2", "u1", "u1"])
    rows = wh.cards.collect()
    assert len(rows) == 1 and rows[0].step_count == 900 and rows[0].version == 1
    assert wh.fct_round.collect()[0].round_strokes == 10
    last = build(spark, [a, b, edited], user=["u1", "u2", "u1"], keep="last")
    assert last.fct_round.collect()[0].round_strokes == 11


def test_doubles_team_and_single_throw_rows(spark):
    throws = {1: [("circle1", 10.0), ("circle1", 2.0), ("basket", 1.0)]}
    e = entry("e1", [player("b", "Bea X"), player("a", "Al Y")], [3, 3, 3], throws=throws)
    wh = build(spark, [card("c1", three_holes(), [e])])
    r = wh.fct_round.collect()[0]
    assert (r.competitor_id, r.round_format) == ("a_b", "Doubles")
    team = wh.dim_team.collect()[0]
    assert (team.team_id, team.team_name, team.team_type, team.members) == ("a_b", "Al + Bea", "Doubles", 2)
    assert wh.throws.count() == 3 and wh.fct_throw.count() == 3
    assert sorted((b.team_id, b.player_id) for b in wh.brg_player_team.collect()) == [("a_b", "a"), ("a_b", "b")]


def test_membership_is_exact(spark):
    e1 = entry("e1", [player("12", "P Twelve"), player("3", "P Three")], [3, 3, 3])
    e2 = entry("e2", [player("1", "P One")], [3, 3, 3])
    wh = build(spark, [card("c1", three_holes(), [e1, e2])])
    members = sorted(b.player_id for b in wh.brg_player_team.where(F.col("team_id") == "12_3").collect())
    assert members == ["12", "3"]


def test_parked_hole_statistics(spark):
    throws = {1: [("circle1", 30.0), ("basket", 2.0)]}
    e = entry("e1", [player("u1", "Ana B")], [2, 4, 3], throws=throws)
    wh = build(spark, [card("c1", three_holes(), [e])])
    t = {x.throw_number: x for x in wh.fct_throw.collect()}
    assert t[2].made_from == "Tap In" and t[2].throw_from == "Circle 1" and t[1].throw_type == "Teeshot"
    s = wh.throwing_stats.where("hole_number = 1").collect()[0]
    assert (s.fairway_hits, s.fairway_attempts, s.gir_c1, s.parked) == (1, 1, 1, 1)
    assert (s.c1_putts_made, s.c1_putts_attempted, s.c1x_putts_made, s.c1x_putts_attempted) == (1, 1, 0, 0)
    none = wh.throwing_stats.where("hole_number = 2").collect()[0]
    assert none.has_throwing_stats is False and none.fairway_hits is None


def test_par_five_throw_types(spark):
    holes = [hole(1, par=5)]
    throws = {1: [("center", 150.0), ("center", 120.0), ("circle1", 60.0), ("basket", 5.0)]}
    e = entry("e1", [player("u1", "Ana B")], [4], throws=throws)
    wh = build(spark, [card("c1", holes, [e])])
    types = [t.throw_type for t in wh.fct_throw.orderBy("throw_number").collect()]
    assert types == ["Teeshot", "Fairway", "Approach", "Putt"]


def test_turkeys_and_bounce_backs(spark):
    holes = [hole(i, par=3) for i in range(1, 6)]
    e = entry("e1", [player("u1", "Ana B")], [4, 2, 2, 2, 2])
    wh = build(spark, [card("c1", holes, [e])])
    t = insights.turkeys(wh.finished, "player").collect()
    assert sorted(r.start_hole for r in t) == [2, 3] and t[0].total == 2
    b = insights.bounce_backs(wh.finished, "player").collect()
    assert [(r.hole_number, r.bounce_backs, r.total) for r in b] == [(2, 1, 1)]


def test_custom_layouts_keep_their_course(spark):
    a = card("c1", three_holes(), [entry("e1", [player("u1", "Ana B")], [3, 3, 3])], course_id=None,
             course_name="Park A", layout_id=None, layout_name="Main")
    b = card("c2", three_holes(), [entry("e2", [player("u1", "Ana B")], [3, 3, 3])], course_id=None,
             course_name="Park B", layout_id=None, layout_name="Main")
    wh = build(spark, [a, b])
    got = {r.scorecard_id: r.layout_key for r in wh.fct_scorecard.collect()}
    assert got == {"c1": "Park A - Main", "c2": "Park B - Main"}
    layouts = {r.layout_key: r.course_key for r in wh.dim_layout.collect()}
    assert layouts == {"Park A - Main": "Park A", "Park B - Main": "Park B"}


def test_entries_without_scores_or_players(spark):
    e1 = entry("e1", [], [3, 3, 3])
    e2 = entry("e2", [player("u1", "Ana B")], [])
    e2.pop("holeScores")
    wh = build(spark, [card("c1", three_holes(), [e1, e2])])
    rows = wh.scorecard_entries.collect()
    assert len([r for r in rows if r.entry_id == "e1"]) == 3
    assert [(r.hole_number, r.player_id) for r in rows if r.entry_id == "e2"] == [(None, "u1")]
    assert wh.fct_round.count() == 0


def test_hole_strokes_add_up_and_made_within_attempted(spark):
    throws = {1: [("center", 50.0), ("circle2", 12.0), ("basket", 11.0)], 2: [("ob", 40.0), ("offFairway", 30.0),
                                                                              ("circle1", 5.0), ("basket", 1.0)]}
    e = entry("e1", [player("u1", "Ana B")], [3, 4, 2], throws=throws)
    wh = build(spark, [card("c1", three_holes(), [e])])
    total = wh.fct_round_hole.agg(F.sum("strokes")).first()[0]
    assert total == wh.fct_round.first().round_strokes
    for s in wh.throwing_stats.where("has_throwing_stats").collect():
        assert s.c1_putts_made <= s.c1_putts_attempted and s.c2_putts_made <= s.c2_putts_attempted
        assert s.fairway_hits <= s.fairway_attempts


def test_array_positions_without_shuffle(spark):
    doc = card("c1", three_holes(), [entry("e1", [player("u1", "Ana B")], [3, 3, 3])])
    base = facts.round_base(staging.dedupe_cards(raw_df(spark, [doc])))
    plan = facts.fct_round_hole(base)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_documents_are_shuffled_once(spark):
    plan = staging.dedupe_cards(raw_df(spark, [card("s1", [hole(1)], [])]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_scores_are_rounds_without_throws(spark):
    doc = card("s1", [hole(1), hole(2, par=4)], [entry("e1", [player("A", "Ann")], [2, 5], throws={1: [("circle1", 90.0), ("basket", 5.0)]})])
    wh = Warehouse(spark, raw_df(spark, [doc]), materialize=False)
    scores, holes = wh.finished_scores.select("entry_id", F.inline("played")), wh.finished.select("entry_id", F.inline("played"))
    assert set(holes.columns) - set(scores.columns) == {"throws", "stats"}
    assert scores.collect() == holes.select(*scores.columns).collect() and scores.count() == 2


def test_documents_travel_as_text(spark):
    plan = staging.dedupe_cards(raw_df(spark, [card("s1", [hole(1)], [])]))._jdf.queryExecution().executedPlan().toString()
    assert "StructsToJson" in plan[plan.index("Exchange hashpartitioning"):]
    assert "StructsToJson" not in plan[plan.index("SortAggregate"):plan.index("Exchange hashpartitioning")]


def test_text_keeps_every_field(spark):
    odd = card("s1", [hole(1, lat=-0.0, distance=1e-7, doglegs=[{"x": 1.5}, "a\"b"]), hole(2, hole_id="")], [
        entry("e1", [player("A", "Zoë \\  \n"), player("B", "", account=False)], [2, 0], throws={1: [("basket", None)]}, rating=1e300)], notes="{}")
    raw = raw_df(spark, [odd])
    doc = staging.parse_documents(raw).select(F.to_json(F.col("doc").dropFields(*staging.COPY_FIELDS))).first()[0]
    assert staging.copy_groups(raw).select(F.to_json("doc")).first()[0] == doc
    entries = staging.parse_documents(raw).select("doc.entries").first()[0]
    assert staging.dedupe_cards(raw).first().entries == entries


def test_shared_tee_counts_once_on_a_card(spark):
    # Two holes start at one tee; another tee stands alone at the same spot and is on more cards.
    shared = [hole(1, tee_id="old", lat=40.0), hole(2, tee_id="old", lat=40.0)]
    cards = [card("s1", shared, [])] + [card(f"s{i}", [hole(1, tee_id="new", lat=40.0)], []) for i in (2, 3)]
    wh = Warehouse(spark, raw_df(spark, cards), materialize=False)
    assert {r.tee_position_id: r.n for r in wh.hole_uses.groupBy("tee_position_id").agg(F.sum("tee_cards").alias("n")).collect()} == {"old": 1, "new": 2}
    assert {r.canonical_tee_id for r in wh.canonical_tee_ids.collect()} == {"new"}


def test_hole_tables_are_read_from_versions_in_use(spark, tmp_dir):
    wh = Warehouse(spark, raw_df(spark, [card("s1", three_holes(), [])]), root=tmp_dir)
    for name in ("dim_hole", "dim_tee", "dim_target", "canonical_tee_ids", "canonical_target_ids"):
        assert "scorecard_id" not in getattr(wh, name)._jdf.queryExecution().optimizedPlan().toString()
