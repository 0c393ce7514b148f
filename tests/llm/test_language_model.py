import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainstat.llm.blocks import in_blocks
from chainstat.llm.language_model import CLASSES, ClassNetwork, Lanes, _read, score_documents, train_network


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_count_scores_follow_their_formula_and_the_model_beats_them(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(t for i, text in texts.items() if not held[i] for t in _tokens(text))
    every = sum(counts.values())
    rows = score_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = _tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (every + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(tokens), sum(counts[t] > 0 for t in tokens), every)
        assert r.base_score == pytest.approx(base)
    fresh = [r for r in rows if r.held_out]
    assert sum(r.score for r in fresh) > 0.97 * sum(r.base_score for r in fresh)


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    first = np.array([0, 5, 5, 12, 20])
    classes = rng.integers(1, CLASSES, 20).astype(np.uint8)
    net = ClassNetwork()
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    lanes = Lanes(classes, first, 2)

    def loss():
        trace = net._run(lanes, 0, len(lanes.target), np.zeros((2, 32)))
        return -net._shares(trace.hidden[trace.real], lanes.target[trace.real])[1].mean(), trace

    slopes = net._gradients(lanes, 0, loss()[1])
    assert -loss()[0] * 24 == pytest.approx(net.scores(classes, first).sum())
    for name, weight in net.weights.items():
        for at in [tuple(rng.integers(n) for n in weight.shape) for _ in range(4)] + [np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)]:
            weight[at] += 1e-5
            up = loss()[0]
            weight[at] -= 2e-5
            down = loss()[0]
            weight[at] += 1e-5
            assert slopes[name][at] == pytest.approx((up - down) / 2e-5, abs=2e-7), name


def test_the_network_learns_from_every_part_of_the_corpus(spark):
    ids = [r.id for r in spark.range(3000).orderBy(F.xxhash64("id")).collect()]
    common, rare = "the cat sat on a mat and slept " * 4, "zyx wvu qpj kfz " * 8
    texts = [(i, common if n < 2700 else rare) for n, i in enumerate(ids)]  # the rare kind has the last hashes only
    network = train_network(in_blocks(spark.createDataFrame(texts, "doc_id long, text string"), 4), 4)
    *_, classes, first = _read(pa.table({"text": [rare]}))
    assert network.scores(classes, first)[0] / (len(classes) + 1) > -1


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string"
    rows = score_documents(spark.createDataFrame([(None, "a b", "x"), (1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "w " * 30_000, "x")], schema)).collect()
    assert len(rows) == 5 and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert score_documents(spark.createDataFrame([], schema)).count() == 0
    assert math.isfinite(score_documents(spark.createDataFrame([(None, "a b", "x")], schema)).first().score)
