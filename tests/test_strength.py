"""Player strength against the least-squares solution; strokes gained on made-up throws."""

import os

import numpy as np
import pytest

from chainstat import jobs
from chainstat.plans.strength import player_strength, strokes_gained
from chainstat.plans.warehouse import Warehouse
from tests.cards import card, entry, hole, player, raw_df


def solved(plays: list[tuple]) -> dict[str, float]:
    """Expected strokes by competitor from the normal equations over (competitor, layout, hole, strokes)."""
    people = {p: i for i, p in enumerate(sorted({p[0] for p in plays}))}
    holes = {h: len(people) + i for i, h in enumerate(sorted({p[1:3] for p in plays}))}
    size = len(people) + len(holes)
    left, right = np.zeros((size, size)), np.zeros(size)
    left[range(len(people)), range(len(people))] = 18
    for who, layout, number, strokes in plays:
        at = [people[who], holes[layout, number]]
        left[np.ix_(at, at)] += 1
        right[at] += strokes
    effects, usual = np.linalg.solve(left, right), np.mean([p[3] for p in plays])
    return {p: usual + effects[i] for p, i in people.items()}


def check(spark, fin, folder):
    plays = [tuple(r) for r in fin.selectExpr("competitor_id", "layout_key", "inline(played)")
             .select("competitor_id", "layout_key", "hole_number", "strokes").collect()]
    numbers = iter(range(1000))

    def store(df, name):
        path = f"{folder}/{name}{next(numbers)}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    got, want = {r.competitor_id: r for r in player_strength(fin, store).collect()}, solved(plays)
    assert got.keys() == want.keys()
    for who, r in got.items():
        own = [p[3] for p in plays if p[0] == who]
        assert abs(r.expected_strokes - want[who]) < 0.001 * want[who]
        assert r.holes == len(own) and abs(r.mean_strokes - np.mean(own)) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strength_is_the_least_squares_solution(spark, tmp_dir, folder):
    check(spark, jobs.warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).finished, tmp_dir)


def test_strength_of_competitors_who_never_met(spark, tmp_dir):
    docs = [card(f"a{i}", [hole(1), hole(2)], [entry(f"ea{i}", [player("ann", "Ann")], [3, 2 + i % 2])]) for i in range(6)]
    docs += [card("b", [hole(1), hole(2)], [entry("eb", [player("bo", "Bo")], [5, 6])], layout_id="l2")]
    check(spark, Warehouse(spark, raw_df(spark, docs + docs[:3]), materialize=False).finished, tmp_dir)
    nobody = Warehouse(spark, raw_df(spark, ["no card"]), root=f"{tmp_dir}/none").finished
    assert player_strength(nobody, lambda df, name: df).count() == 0


def test_gains_add_up_to_what_the_tee_promised(spark):
    # Made-up throws: (landing zone, metres) by hole.
    far, near = [("center", 80.0), ("circle1", 20.0), ("basket", 3.0)], [("circle1", 95.0), ("basket", 5.0)]
    unfinished = [("center", 80.0), (None, 1.0), ("basket", 3.0)]
    docs = [card("c", [hole(1), hole(2)], [entry("e", [player("ann", "Ann")], [3, 3], throws={1: far, 2: unfinished}),
                                           entry("f", [player("bo", "Bo")], [2, 0], throws={1: near})])]
    got = {(r.competitor_id, r.throw_type): (r.throws, round(r.strokes_gained, 6))
           for r in strokes_gained(Warehouse(spark, raw_df(spark, docs), materialize=False).finished).collect()}
    # From the tee 2.5 strokes are expected, from the fairway 2, from circle 1 one.
    assert got == {("ann", "Teeshot"): (1, -0.5), ("ann", "Approach"): (1, 0.0), ("ann", "Putt"): (1, 0.0),
                   ("bo", "Teeshot"): (1, 0.5), ("bo", "Putt"): (1, 0.0)}
