"""Vector search against a full comparison."""

import numpy as np

from chainstat.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def full(rows: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    scores = [(-float(rows[query].astype(float) @ v.astype(float)), i) for i, v in rows.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_recall_with_exact_scores(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((2500, 24)) * rng.lognormal(0, 0.3, (2500, 1))).astype(np.float32)
    rows = dict(enumerate(x))
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in rows.items()], SCHEMA)
    got = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 2500, 20):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(abs(r.score - float(rows[query].astype(float) @ rows[r.vec_id].astype(float))) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & {i for i, _ in full(rows, query, 20)})
    assert hits >= 0.95 * 20 * 125


def test_copies_odd_vectors_and_small_tables(spark):
    good = {i: [1.0, 2.0, 0.5] for i in range(40)} | {40: [2.0, 0.0, 0.0], 41: [0.0, 1.0, -1.0], 42: [-1.0, -1.0, 0.0]}
    odd = [(50, None), (51, []), (52, [0.0, 0.0, 0.0]), (53, [1.0, None, 1.0]), (54, [float("nan"), 1.0, 1.0]), (55, [float("inf"), 1.0, 1.0]), (56, [1.0, 2.0]), (None, [9.0, 9.0, 9.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in [*good.items(), *odd]], SCHEMA)
    got = nearest_vectors(vectors, vectors.where("vec_id in (3, 39, 40, 50, 52)"), k=20).collect()
    rows = {i: np.array(v) for i, v in good.items()}
    for query in (3, 39, 40):
        own = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [(i, s) for _, i, s in own] == full(rows, query, 20)
    assert {r.query_id for r in got} == {3, 39, 40}
    assert nearest_vectors(vectors, vectors.where("vec_id = 42"), k=60).count() == 42
    assert nearest_vectors(vectors.where("false"), vectors.where("false")).count() == 0
    assert nearest_vectors(vectors.where("vec_id = 1"), vectors.where("vec_id = 1")).count() == 0
