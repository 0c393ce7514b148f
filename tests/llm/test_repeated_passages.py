import hashlib
import random

import pyarrow as pa
import pytest

from chainstat.llm import repeated_passages as module
from chainstat.llm.blocks import rarity_answers
from chainstat.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, block string"


def _by_comparing(docs):
    first = {}
    raw = [(i if i is not None else 1 << 62, (t or "").encode()) for i, t in docs]
    for i, b in raw:
        for p in range(len(b) - 49):
            first[b[p:p + 50]] = min(i, first.get(b[p:p + 50], i))
    out = []
    for (i, b), (doc_id, _) in zip(raw, docs):
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((doc_id, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def _corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)] + ["a" * 200, "ab" * 90, "x" * 50, "y" * 49]
    docs = []
    for i in range(120):
        text = " ".join(rng.choice([word(), word(), word(), rng.choice(passages)[rng.randint(0, 9):]]) for _ in range(rng.randint(0, 40)))
        docs.append((rng.randint(-9, 1 << 40), text))
    docs += [(i + 5, t) for i, t in docs[:10]] + [(docs[0][0], docs[0][1]), (docs[1][0], "other " + docs[2][1]), (None, docs[3][1]), (None, docs[3][1]), (9, None), (8, "")]
    return docs


@pytest.mark.parametrize("seed, step, frequent", [(1, 1 << 20, 14), (2, 1000, 14), (3, 77, 14), (4, 1 << 20, 3), (5, 1000, 0)])
def test_removed_bytes_equal_those_found_by_comparing_all_stretches(spark, monkeypatch, seed, step, frequent):
    monkeypatch.setattr(module, "STEP", step)
    monkeypatch.setattr(module, "FREQUENT", frequent)
    monkeypatch.setattr(module, "block_count", lambda docs: 7)
    docs = _corpus(seed)
    rows = remove_repeats(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows), key=str) == _by_comparing(docs)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)


def _entries(blocks, buckets):
    """What blocks of (doc_id, text) send to the dictionary, as rows."""
    tables = [pa.table({"block": pa.array([n] * len(docs), pa.int32()), "doc_id": pa.array([i for i, _ in docs], pa.int64()), "text": [t for _, t in docs]})
              for n, docs in enumerate(blocks)]
    copies = pa.table({"copy_id": pa.array([], pa.int64()), "copy_sum": pa.array([], pa.int64())})
    asked = pa.concat_tables([module._trigger_questions(buckets)(t, copies) for t in tables])
    answers = pa.concat_tables([rarity_answers(asked.filter(pa.compute.equal(asked["bucket"], b))) for b in asked["bucket"].unique()])
    messages = pa.concat_tables([copies, answers], promote_options="default")
    return [r for n, t in enumerate(tables)
            for r in module._dictionary_entries(buckets)(t, messages.filter(pa.compute.equal(messages["block"], n))).to_pylist()]


def test_ranges_known_within_blocks_spread_over_the_buckets():
    rng = random.Random(5)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60))
    rows = _entries([[(10 * n + i, f"{text} {n} {i}") for i in range(5)] for n in range(20)], 12)
    passed_on = [r["bucket"] for r in rows if not r["docs"]]
    assert len(passed_on) == 20 and len(set(passed_on)) == 20


def test_a_passage_amid_different_texts_spreads_over_the_buckets(monkeypatch):
    monkeypatch.setattr(module, "FREQUENT", 6)
    rng = random.Random(6)
    other = lambda: "".join(rng.choice("abcdefgh ") for _ in range(80))
    passage = "Permission is granted to copy this text as long as this line stays with it, whatever the use."
    rows = _entries([[(50 * n + i, other() + passage + other()) for i in range(50)] for n in range(20)], 12)
    load = {}
    for r in rows:
        load[r["bucket"]] = load.get(r["bucket"], 0) + sum(len(r[k]) for k in ("starts", "docs", "text", "prints"))
    assert max(load.values()) < 0.1 * sum(load.values())


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
