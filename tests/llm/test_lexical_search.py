"""Ranked documents against the score worked out for every document and item."""

import math
import random
import re
from collections import Counter

from chainstat.llm.lexical_search import search_documents

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")


def counted(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def expected(docs: list[tuple], items: list[tuple], k: int = 10) -> set[tuple]:
    held = [(i, counted(t)) for i, t in docs]
    texts, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, own in held:
            length = 25 + 75 * own.total() * texts // max(1, total)
            score = sum(n * math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
                        for t, n in counted(text).items() if own[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranks_equal_full_scores(spark):
    rng = random.Random(8)
    words = ["Word", "word", "ÉTÉ", "été", "x1", "42", "日本", "naïve", "the", "of"] + [f"w{i}" for i in range(60)]
    some = lambda n: rng.choice([" ", ", ", "_", "\n"]).join(rng.choices(words, weights=[9] * 10 + [1] * 60, k=n))
    docs = [(i, some(rng.randint(0, 60))) for i in range(300)]
    docs += [(i + 300, docs[i][1]) for i in range(60)] + [(400, None), (401, ""), (402, "..."), (None, "w1 w2 w3"), (403, "the " * 4000)]
    items = [(i, some(rng.randint(1, 12))) for i in range(25)] + [(30, None), (31, "?"), (32, "absent"), (None, "the w5")]
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                           spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in got} == expected(docs, items) and len(got) == len(expected(docs, items))


def test_empty_tables_and_repeated_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c"), (3, "d")], "doc_id long, text string")
    none, items = docs.where("false"), spark.createDataFrame([(7, "a"), (7, "c"), (7, "c")], "item_id long, text string")
    assert search_documents(none, items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0
    assert [(r.item_id, r["rank"], r.doc_id) for r in search_documents(docs, items).collect()] == [(7, 1, 2)]
