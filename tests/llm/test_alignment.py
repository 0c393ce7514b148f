"""Aligned tokens against whole texts encoded by both libraries, with ends taken from the tokens' bytes alone."""

import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chainstat.llm.alignment import align_tokens
from chainstat.llm.token_counts import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARIES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
NOTHING = (0, 0, 0, 0, 0, 0, "")


def expected(texts: list[str | None]) -> list[tuple]:
    a_library, b_library = Tokenizer.from_file(VOCABULARIES[0]), SentencePieceProcessor(model_file=VOCABULARIES[1])
    a_library.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    found = []
    for text in texts:
        whole = f" {text}".encode()
        a = [(i, bytes(byte_of[c] for c in a_library.id_to_token(i))) for i in a_library.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_library.encode(text or "") for p in [b_library.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            found.append(None)
            continue
        ends = [[sum(len(t) for _, t in side[:k + 1]) for k in range(len(side))] for side in (a, b)]
        groups = defaultdict(lambda: ([], []))
        cuts = sorted(set(ends[0]) & set(ends[1]))
        for k, side in enumerate((a, b)):
            for (i, _), end in zip(side, ends[k]):
                groups[next(c for c in cuts if c >= end)][k].append(i)
        found.append((len(a), len(b), [groups[c] for c in cuts]))
    links = [Counter((x, y) for left, right in f[2] for x in left for y in right) if f else Counter() for f in found]
    count = Counter(pair for own in links for pair in own)
    best = {a: max(n for (x, _), n in count.items() if x == a) for a in {a for a, _ in count}}
    spelled = ["" if not f else ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in f[2]) for f in found]
    return [NOTHING if not f else (f[0], f[1], len(f[2]), own.total(), sum(n for p, n in own.items() if count[p] == best[p[0]]),
                                   sum(n * count[p] for p, n in own.items()), hashlib.sha256(s.encode()).hexdigest())
            for f, own, s in zip(found, links, spelled)]


def test_groups_and_links_equal_those_of_whole_texts(spark):
    rng = random.Random(5)
    letters = "aaabcdeTHE   \n\t.,!'s0123ßéΣ日本語🙂👍🏽<|>_\x00\x1c\x85　"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "   ", "\n \n", " two  spaces ", "a▁b", "<s>x</s> <|endoftext|>", "<0x41> <unk>", "ab " * 300, "語" * 200, "the same", "the same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    rows = align_tokens(docs, *VOCABULARIES).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == expected(texts)


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert align_tokens(spark.createDataFrame([], schema), *VOCABULARIES).count() == 0
    rows = align_tokens(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], schema), *VOCABULARIES).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 0, 0), (0, 1, 3), (1, 1, 3), (1, 1, 3)]
