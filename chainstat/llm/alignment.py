"""Which tokens of two vocabularies cover the same text, and how often they meet in the corpus.

Tokens of a byte-level vocabulary (A) and a piece vocabulary (B) are laid over the
same bytes, the text with a space before it. Places where a token of each ends cut
them into groups; every A token of a group is linked with every B token of it.

The spans that both libraries report give the cuts. Where several tokens share one
character, or a token stands for a single byte, its decoded bytes say where it ends.

Neither vocabulary has a token that reaches over a space behind other text, so both
end a token there. A text is therefore aligned in short stretches, and each worker
aligns a stretch once, many new ones in one go.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chainstat.llm.blocks import stored
from chainstat.llm.text import row_slices, text_bytes
from chainstat.llm.token_counts import byte_letters

BETWEEN = re.compile(r" (?<=\S )(?!\Z)")  # a space that stands between other text and more
KNOWN_CHARACTERS = 6_000_000  # of the stretches that a worker remembers; it starts anew when there are more
STRETCHES_AT_ONCE = 500
BLOCK_BYTES = 2 << 20  # of the texts whose pairs are counted together before they leave a task
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def token_ends(spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes. A span that is empty or runs into the next one gives way to the tokens' own lengths."""
    begin, end = spans.T
    shared = begin == end
    shared[:-1] |= begin[1:] < end[:-1]
    return np.where(shared, np.cumsum(lengths), end)


def ranges(start: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The numbers start[i] to start[i] + width[i] - 1 of all i, one after the other."""
    return np.repeat(start - (np.cumsum(width) - width), width) + np.arange(width.sum())


class Aligner:
    """Aligns stretches of text and numbers them; the arrays hold what is known of each number."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        self.byte_level = Tokenizer.from_file(byte_vocabulary)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_vocabulary)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        with open(byte_vocabulary, encoding="utf-8") as f:
            entries = {i: entry for entry, i in json.load(f)["model"]["vocab"].items()}
        self.a_bytes = [bytes(map(byte_of.__getitem__, entries.get(i, ""))) for i in range(max(entries) + 1)]
        self.b_bytes = [bytes([int(byte[1], 16)]) if (byte := BYTE_PIECE.fullmatch(piece)) else piece.replace("▁", " ").encode()
                        for piece in map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))]
        self.a_length, self.b_length = (np.array(list(map(len, b))) for b in (self.a_bytes, self.b_bytes))
        # An id as text with what follows it: another of its side, or the end of its side of the group.
        self.a_names, self.b_names = (np.array([[f"{i}{mark}" for mark in marks] for i in range(len(b))], object)
                                      for b, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.characters = 0
        self.spelled: list[str] = []  # the groups as text; empty where a side doesn't give the stretch back
        self.figures = np.empty((0, len(FIGURES)), np.int64)
        self.first = np.zeros(1, np.int64)  # where the pairs of each number begin
        self.pairs, self.times = np.empty(0, np.int64), np.empty(0, np.int64)  # A id << 32 | B id, and links

    def align(self, stretches: list[str], a, b) -> tuple | None:
        """Spelled groups, figures, pair counts, pairs and times of stretches encoded in one go; None if tokens don't give them back."""
        data = "".join(f" {s}" for s in stretches).encode()
        a_ids, pieces = np.array(a.ids), np.array([(p.id, p.begin, p.end) for p in b.pieces], np.int64).reshape(-1, 3)
        b_ids = pieces[:, 0]
        if b"".join(map(self.a_bytes.__getitem__, a_ids.tolist())) != data or b"".join(map(self.b_bytes.__getitem__, b_ids.tolist())) != data:
            return None
        place = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))  # of each character
        a_ends = token_ends(place[np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a_ids)).reshape(-1, 2)], self.a_length[a_ids])
        b_ends = token_ends(pieces[:, 1:] + 1, self.b_length[b_ids])  # its text lacks the first space
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        stops = np.cumsum([len(s.encode()) + 1 for s in stretches])
        if not np.isin(stops, cuts).all():
            return None
        stretch = np.searchsorted(stops, cuts)  # of each group
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))

        names = np.empty(len(a_ids) + len(b_ids), object)
        names[np.arange(len(a_ids)) + (np.cumsum(n_b) - n_b)[a_group]] = self.a_names[a_ids, np.append(a_group[1:] != a_group[:-1], True).astype(int)]
        names[np.arange(len(b_ids)) + np.cumsum(n_a)[b_group]] = self.b_names[b_ids, np.append(b_group[1:] != b_group[:-1], True).astype(int)]
        per_stretch = lambda n: np.bincount(stretch, n, len(stretches)).astype(np.int64)
        figures = np.stack([per_stretch(n) for n in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)], axis=1)
        names, edges = names.tolist(), np.cumsum(figures[:, 0] + figures[:, 1]).tolist()
        spelled = ["".join(names[i:j]) for i, j in zip([0, *edges], edges)]

        # Each distinct A token of a group with each distinct B token of it.
        a_keys, a_times = np.unique(a_group << 32 | a_ids, return_counts=True)
        b_keys, b_times = np.unique(b_group << 32 | b_ids, return_counts=True)
        group = a_keys >> 32
        width = np.bincount(b_keys >> 32, minlength=len(cuts))
        right = ranges((np.cumsum(width) - width)[group], width[group])
        left = np.repeat(np.arange(len(a_keys)), width[group])
        return (spelled, figures, np.bincount(stretch[group[left]], minlength=len(stretches)),
                (a_keys[left] & 0xFFFFFFFF) << 32 | b_keys[right] & 0xFFFFFFFF, a_times[left] * b_times[right])

    def learn(self, parts: list[list[str]]) -> None:
        """Align and number stretches, each with a space before it and each part in one go. Only the last of a part may end with a space."""
        found, alone = [], []
        for part in parts:
            text = " ".join(part)
            aligned = self.align(part, self.byte_level.encode(" " + text, add_special_tokens=False), self.pieces.encode(text, return_type="proto"))
            if aligned is None and len(part) > 1:
                alone += [[s] for s in part]
                continue
            found.append(aligned or ([""], np.zeros((1, len(FIGURES)), np.int64), np.zeros(1, np.int64), self.pairs[:0], self.times[:0]))
            self.number.update(zip(part, range(len(self.number), len(self.number) + len(part))))
        if found:
            spelled, figures, width, pairs, times = zip(*found)
            self.spelled += [s for own in spelled for s in own]
            self.figures = np.concatenate([self.figures, *figures])
            self.first = np.append(self.first, self.first[-1] + np.cumsum(np.concatenate(width)))
            self.pairs, self.times = np.concatenate([self.pairs, *pairs]), np.concatenate([self.times, *times])
            self.characters += sum(len(s) for part in parts for s in part)
        if alone:
            self.learn(alone)

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' stretches, and how many each text has: none if it is empty or can't be aligned."""
        if self.characters > KNOWN_CHARACTERS:
            self.forget()
        split = [BETWEEN.split(t) if t else [] for t in texts]
        width = np.array(list(map(len, split)), np.int64)
        numbers = list(map(self.number.get, chain.from_iterable(split)))
        if None in numbers:
            new = sorted(set(chain.from_iterable(split)) - self.number.keys())
            plain = [s for s in new if not s[-1].isspace()]
            self.learn([plain[i:i + STRETCHES_AT_ONCE] for i in range(0, len(plain), STRETCHES_AT_ONCE)] + [[s] for s in new if s[-1].isspace()])
            numbers = list(map(self.number.__getitem__, chain.from_iterable(split)))
        numbers, owner = np.array(numbers, np.int64), np.repeat(np.arange(len(texts)), width)
        fits = np.bincount(owner, self.figures[numbers, 0] == 0, len(texts)) == 0
        return numbers[fits[owner]], width * fits


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(byte_vocabulary, piece_vocabulary)


ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "own binary, times binary, pairs array<long>, holders array<int>")


def _aligned_block(block: int, ids: pa.Array, texts: list[str], align: Aligner) -> Iterator[pa.RecordBatch]:
    """A row for each text, whose links are places in the block's list of pairs, and one row with that list."""
    numbers, held = align.numbers(texts)
    spelled = iter(map(align.spelled.__getitem__, numbers.tolist()))
    digests = [hashlib.sha256("".join(islice(spelled, n))[:-1].encode()).hexdigest() if n else "" for n in held.tolist()]
    owner = np.repeat(np.arange(len(texts)), held)
    used, at = np.unique(numbers, return_inverse=True)
    figures = [np.bincount(owner, f[at], len(texts)).astype(np.int64) for f in align.figures[used].T]

    # The pairs of each stretch in use as places in one sorted list, then spread over the texts that hold the stretch.
    width = np.diff(align.first)[used]
    linked = ranges(align.first[used], width)
    pairs, place = np.unique(align.pairs[linked], return_inverse=True)
    source = ranges((np.cumsum(width) - width)[at], width[at])
    key = np.repeat(owner, width[at]) * len(pairs) + place[source]
    order = np.argsort(key, kind="stable")
    begins = np.flatnonzero(np.diff(key[order], prepend=-1))
    key, times = key[order[begins]], np.add.reduceat(align.times[linked][source[order]], begins) if len(begins) else key
    text, place = np.divmod(key, max(1, len(pairs)))
    cuts = np.searchsorted(text, np.arange(1, len(texts)))

    def rows(n: int, **columns) -> pa.RecordBatch:
        kinds = {"groups_sha256": pa.string(), "own": pa.binary(), "times": pa.binary(), "pairs": pa.list_(pa.int64()), "holders": pa.list_(pa.int32())}
        names = [c.split()[0] for c in ALIGNED.split(", ")]
        columns["block"] = [block] * n
        return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * n), kinds.get(c, pa.int64())) for c in names], names=names)

    yield rows(len(texts), doc_id=ids, groups_sha256=digests, **dict(zip(FIGURES, figures)),
               own=[p.tobytes() for p in np.split(place.astype(np.int32), cuts)], times=[t.tobytes() for t in np.split(times, cuts)])
    yield rows(1, pairs=[pairs], holders=[np.bincount(place, minlength=len(pairs))])


def _with_counts(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """The texts of a block with sums over the counts of their links."""
    place = answers["place"].to_numpy()
    size = int(place.max()) + 1 if len(place) else 0
    count, best = np.zeros(size, np.int64), np.zeros(size, bool)
    count[place], best[place] = answers["count"].to_numpy(), answers["best"].to_numpy(zero_copy_only=False)
    sums = []
    for own, times in zip(docs["own"].to_pylist(), docs["times"].to_pylist()):
        at, n = np.frombuffer(own, np.int32), np.frombuffer(times, np.int64)
        sums.append((int(n[best[at]].sum()), int((n * count[at]).sum())))
    return pa.table({c: docs[c] for c in ["doc_id", *FIGURES]} | {"n_best": pa.array([s[0] for s in sums], pa.int64()), "count_sum": pa.array([s[1] for s in sums], pa.int64()),
                                                                  "groups_sha256": docs["groups_sha256"]})


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens, groups and links of every text under both vocabularies.

    A pair's count is the number of texts that hold it linked. n_best is the number of links whose pair
    has the highest count of all pairs with its A token, ties included; count_sum adds up the counts of all
    links. groups_sha256 is the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    One row for each input row, repeated and null ids included. A text that is null or empty, or that the
    tokens of one vocabulary don't give back byte for byte, has no tokens: its figures are 0 and its digest is empty.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, block = aligner(byte_vocabulary, piece_vocabulary), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for i, j in row_slices(text_bytes(texts)[1], BLOCK_BYTES):
                yield from _aligned_block(block, batch.column(0)[i:j], texts[i:j].to_pylist(), align)
                block += 1

    table = stored(docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(aligned, ALIGNED), "aligned")
    lists = table.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair"))
    lists = lists.select("block", "place", "pair.pairs", "pair.holders")
    counts = lists.groupBy("pairs").agg(F.sum("holders").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "a").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = lists.select("block", "place", "pairs").join(known, "pairs").select(F.col("block").alias("answered"), "place", "count", "best")
    texts = table.where("pairs is null").drop("pairs", "holders")
    return texts.groupBy("block").cogroup(answers.groupBy("answered")).applyInArrow(
        _with_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
