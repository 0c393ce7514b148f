"""Exact token counts for a word-level byte-pair vocabulary, without building the tokens.

Words are held as ragged NumPy arrays of symbols. In each round every word merges
its lowest-ranked pair, all words at once; what survives when no pair is left is
the word's token count. Counts of words seen before are kept in a bounded table.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstat.llm.text import row_slices, text_bytes

NO_PAIR = np.int64(1 << 40)
KNOWN_WORDS = 400_000  # entries of a worker's table of word counts; it starts anew when full


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(shifted)}


class PairMerger:
    """Counts the tokens of words under the vocabulary in a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, suffix = dict(model["vocab"]), model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.final = np.array([vocab[letters[b] + suffix] for b in range(256)], np.int64)
        self.size = max(vocab.values()) + 1
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        specials = [t["content"] for t in spec["added_tokens"]]
        self.specials = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.split = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.known: dict[bytes, int] = {}

    def words_of(self, chunk: str) -> tuple[list[bytes], int]:
        """Normalised words of a text without ASCII white space, and its number of special strings."""
        special = 0
        if self.specials:
            parts = self.specials.split(chunk)
            special, chunk = len(parts) - 1, "\n".join(parts)
        # Letter by letter, as the vocabulary's normaliser does: a final capital sigma gets no form of its own.
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return [w.encode() for w in self.split.findall(chunk)], special

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty word, by merging the lowest-ranked pair of every word in each round."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts = lengths.copy()
        data = np.frombuffer(b"".join(words), np.uint8)
        symbol, word = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        if len(data):
            last = np.cumsum(lengths) - 1
            symbol[last] = self.final[data[last]]
        while len(symbol):
            begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            key = np.r_[symbol[:-1] * self.size + symbol[1:], -1]
            key[np.r_[begins[1:] - 1, len(key) - 1]] = -1  # no pair across words
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)
            best = np.minimum.reduceat(rank, begins)
            width = np.diff(np.r_[begins, len(symbol)])
            counts[word[begins]] = width
            hits = np.flatnonzero((rank == np.repeat(best, width)) & (rank < NO_PAIR))
            # Of overlapping pairs of equal letters every other one merges, from the left.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hits) != 1], hits, 0)) if len(hits) else hits
            hits = hits[(hits - run) % 2 == 0]
            symbol[hits] = self.merged[at[hits]]
            keep = np.repeat(best < NO_PAIR, width)
            keep[hits + 1] = False
            symbol, word = symbol[keep], word[keep]
        return counts

    def learn(self, chunks: Iterable[bytes]) -> None:
        """Add the token counts of white-space-delimited chunks to the table."""
        chunks, words, owner = list(chunks), [], []
        totals = np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            own, totals[i] = self.words_of(chunk.decode())
            words += own
            owner += [i] * len(own)
        if words:
            np.add.at(totals, np.array(owner), self.count(words))
        self.known.update(zip(chunks, totals.tolist()))

    def text_tokens(self, texts: list[bytes]) -> list[int]:
        """Token counts of whole texts."""
        split = [t.split() for t in texts]  # bytes.split() cuts at ASCII white space, which no token spans
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(set().union(*split) - self.known.keys())
        return [sum(map(self.known.__getitem__, s)) for s in split]


@lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    """One merger for each vocabulary and worker process."""
    return PairMerger(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    One row for each input row, repeated and null ids included; a null text counts as
    empty. ``vocabulary`` is a path that every executor can open.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = merger(vocabulary)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            tokens: list[int] = []
            for i, j in row_slices(offsets, 2 << 20):
                tokens += merge.text_tokens([data[a:b].tobytes() for a, b in zip(offsets[i:j], offsets[i + 1:j + 1])])
            n = np.array(tokens, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(n), pa.array(n > limit)],
                                             names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
