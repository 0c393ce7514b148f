import random
import re

import pytest

from chainstat.llm import near_duplicates as module
from chainstat.llm.components import components
from chainstat.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, component string"


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def _by_pairs(docs):
    sets = {i: _shingles(t) for i, t in docs}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def _corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5)))
    shared = [word() for _ in range(40)]
    texts = []
    for _ in range(40):
        base = [word() for _ in range(rng.choice([3, 8, 30, 120]))]
        if rng.random() < 0.5:
            base += shared
        texts.append(base)
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    rng.shuffle(texts)
    docs = [(3 * i - 7, rng.choice([" ", "\n", "  "]).join(t)) for i, t in enumerate(texts)]
    return docs + [(10_001, None), (10_002, ""), (10_003, " \n"), (10_004, "One two"), (10_005, "one  TWO"), (10_006, "one two three"), (10_007, "É a b c d"), (10_008, "é a b c d")]


@pytest.mark.parametrize("seed, chunk", [(1, 4_000_000), (2, 300), (3, 1500)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, seed, chunk):
    monkeypatch.setattr(module, "CHUNK_SHINGLES", chunk)
    docs = _corpus(seed)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)).collect()}
    assert got == _by_pairs(docs)


def test_repeated_and_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text + " 50", "x"), (None, text, "x"), (None, text, "x"), (3, None, "x")], SCHEMA)
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1), (2, 1), (3, 3), (None, None), (None, None)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "3", "None", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 150), (150, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(30)}, 150: 150, 200: 150}
