import os
import random

from tokenizers import Tokenizer

from chainstat.llm.token_counts import count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_tokenizer_library(spark):
    rng = random.Random(3)
    letters = "aaabcdeTHE  \n\t.,!'s're0123456789éÉßΣςİıǺ   \x1c\x85日本語🙂👍🏽<|>_-"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "   ", "aaaaaaa" * 50, "<|endoftext|>", "x<|startoftext|>Y <|ENDOFTEXT|>", "don't we'll I'D", "e" * 5000,
              "word " * 3000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in count_tokens(docs, VOCABULARY, 2048).collect()}
    library = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (want, len((text or "").encode()), want > 2048), repr(text)


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string, n_tokens string"
    assert count_tokens(spark.createDataFrame([], schema), VOCABULARY, 5).count() == 0
    rows = count_tokens(spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], schema), VOCABULARY, 1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.over_limit) for r in rows) == [(0, 0, False), (1, 2, True), (1, 2, True)]
