import hashlib
import random

import pytest

from chainstat.llm import exact_duplicates as module
from chainstat.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, name string, copies string"


def _rows():
    rng = random.Random(5)
    long = ["".join(rng.choice("ab é") for _ in range(n)) for n in (15, 16, 17, 100, 129, 700)]
    texts = [None, "", "a", "a ", "A", *long, *long, long[3] + "x", long[5][:-1], "x" + long[5][1:], "ab" * 40, "ab" * 40]
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(3, "other", "x", None), (7, long[2], "y", None), (None, "a", "x", None), (None, None, "x", None)]


@pytest.fixture(params=[8, 8192])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", request.param)


def test_groups_equal_those_found_by_comparing_texts(spark, block_bytes):
    rows = _rows()
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    documents = {(i, t or "") for i, t, *_ in rows}
    assert {(r.doc_id, r.text_sha256) for r in got} == {(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in documents}
    assert len(got) == len(documents)
    for r in got:
        group = [i for i, t, *_ in rows if hashlib.sha256((t or "").encode()).hexdigest() == r.text_sha256]
        keep = max((i for i in group if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), r.doc_id == keep)


def test_one_row_of_each_text_stays(spark, block_bytes):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t, *_ in rows})


def test_blocks_that_share_a_mark_are_told_apart(spark, monkeypatch, block_bytes):
    from pyspark.sql import functions as F

    monkeypatch.setattr(module.F, "xxhash64", lambda c: F.length(c).cast("long"))
    test_groups_equal_those_found_by_comparing_texts(spark, None)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0 and drop_exact_duplicates(docs).count() == 0
