import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from chainstat.llm.packing import pack_sequences, plan_sequences, token_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_plans_hold_every_piece_in_few_sequences():
    rng = random.Random(2)
    for n, draw in ((20_000, lambda: min(2048, int(rng.lognormvariate(6, 1)) + 1)), (20_000, lambda: rng.choice([700, 701, 1025, 1348, 5])),
                    (30, lambda: rng.randint(1, 2048)), (5000, lambda: rng.randint(683, 1024)), (0, None)):
        pieces = Counter(draw() for _ in range(n))
        plan = plan_sequences(pieces, 2048)
        held = Counter()
        for pattern, times in plan.items():
            assert sum(pattern) <= 2048 and times > 0
            for length in pattern:
                held[length] += times
        assert held == pieces
        least = max(-(-sum(k * v for k, v in pieces.items()) // 2048), sum(v for k, v in pieces.items() if k > 1024), -(-sum(v for k, v in pieces.items() if k > 682) // 2))
        assert sum(plan.values()) <= 1.01 * least + 3


def test_very_long_white_space_is_encoded():
    text = "left" + " " * 1_500_000 + "right <|endoftext|>" + "\n" * 3
    assert token_ids(text, VOCABULARY) == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "Wort", "ñandú", "x1", "<|endoftext|>", "\n\n", "日本"]) for _ in range(rng.choice([1, 5, 60, 700, 4000]))) for _ in range(150)]
    texts += [None, "", "a", "a"]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    got = pack_sequences(docs, VOCABULARY, 2048).collect()
    library = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 2048 for r in own[1:]) and len(own) == -(-len(ids) // 2048)
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own)
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert pack_sequences(docs.limit(0), VOCABULARY).count() == 0
    assert pack_sequences(spark.createDataFrame([(None, "a", 1), (1, "a", 1), (1, "a", 1)], docs.schema), VOCABULARY).count() == 3
