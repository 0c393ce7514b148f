"""Packing of tokenised documents into as few fixed-length sequences as possible.

The packing is planned on the histogram of piece lengths, which has at most one entry
for each length whatever the corpus holds. A linear program over patterns (which
lengths share a sequence) is solved by multiplicative weights: prices of lengths rise
while they are short of sequences, and a knapsack table finds the patterns worth most
at the present prices. Its solution is rounded down, and what is left is packed by best
fit. Pieces then find their places by length and rank.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainstat.llm.blocks import stored
from chainstat.llm.text import row_slices, text_bytes
from chainstat.llm.token_counts import byte_letters

# How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 100_000  # the fast encoder fails on runs of about a million white-space characters
END = 0
ROUNDS = 60  # price updates for each linear program
PASSES = 2  # linear programs, each over what rounding has left
NEAR_BEST = 0.999  # patterns worth so much of the best one are used too


@lru_cache(maxsize=2)
def byte_pair_encoding(path: str) -> tiktoken.Encoding:
    """The encoding in a ``tokenizers`` JSON file whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    bytes_of = {letter: byte for byte, letter in byte_letters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(bytes_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_encoder(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, vocabulary: str) -> list[int]:
    """The ids of a text's tokens; texts with very long runs of white space take a slower encoder that bears them."""
    if len(text) >= LONG_SPACE and any(len(run[0]) >= LONG_SPACE for run in re.finditer(r"\s{2,}", text)):
        return _patient_encoder(vocabulary).encode(text, add_special_tokens=False).ids
    return byte_pair_encoding(vocabulary).encode(text, allowed_special="all")


class KnapsackTable:
    """For each free length the most valuable fill, given a price for each piece length."""

    def __init__(self, lengths: np.ndarray, prices: np.ndarray, capacity: int):
        self.lengths = lengths
        self.best, self.choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
        for free in range(1, capacity + 1):
            self.best[free] = self.best[free - 1]
            if n := fitting[free]:
                worth = prices[:n] + self.best[free - lengths[:n]]
                i = int(worth.argmax())
                if worth[i] > self.best[free]:
                    self.best[free], self.choice[free] = worth[i], i

    def fill(self, free: int) -> list[int]:
        """The lengths (by position) of the best fill."""
        chosen = []
        while free > 0:
            if (i := int(self.choice[free])) < 0:
                free -= 1
            else:
                chosen.append(i)
                free -= int(self.lengths[i])
        return chosen


def _fractional(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Sequences of each pattern in a near-optimal fractional packing of ``counts`` pieces."""
    prices = lengths / capacity
    total: Counter = Counter()
    for _ in range(ROUNDS):
        table = KnapsackTable(lengths, prices, capacity)
        worth = prices + table.best[capacity - lengths]
        seeds = np.flatnonzero(worth >= NEAR_BEST * worth.max())
        used, supply = Counter(), np.zeros(len(lengths))
        for seed in seeds.tolist():
            pattern = tuple(sorted([seed, *table.fill(capacity - int(lengths[seed]))]))
            used[pattern] += counts[seed] / pattern.count(seed)
        for pattern, times in used.items():
            np.add.at(supply, list(pattern), times)
        scale = float(prices @ counts) / max(float(prices @ supply), 1e-12)  # as much value as all pieces have
        for pattern, times in used.items():
            total[pattern] += times * scale / ROUNDS
        prices = prices * np.exp(-0.25 * np.clip(supply * scale / counts - 1, -1, 3))
    return total


def _best_fit(pieces: Counter, capacity: int) -> Counter:
    """Longest pieces first, each into the fullest sequence that has room."""
    space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(pieces, reverse=True):
        free = length
        for _ in range(pieces[length]):
            while free <= capacity and not space[free]:
                free += 1
            sequence = space[free].pop() if free <= capacity else []
            left = (free if free <= capacity else capacity) - length
            sequence.append(length)
            space[left].append(sequence)
            free = min(free, left) if left >= length else free
    return Counter(tuple(sorted(s)) for group in space for s in group)


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter:
    """How many sequences hold each pattern (a sorted tuple of lengths); together they hold exactly the given pieces."""
    left, plan = Counter(histogram), Counter()
    if left[capacity]:
        plan[(capacity,)] = left.pop(capacity)
    left = +left
    for _ in range(PASSES):
        if not left:
            break
        lengths = np.array(sorted(left), np.int64)
        fractional = _fractional(lengths, np.array([left[x] for x in lengths.tolist()], float), capacity)
        for pattern, times in sorted(fractional.items(), key=lambda p: (-p[1], p[0])):
            need = Counter(lengths[list(pattern)].tolist())
            whole = min(int(times), *(left[x] // n for x, n in need.items()))
            if whole > 0:
                plan[tuple(sorted(need.elements()))] += whole
                left.subtract({x: n * whole for x, n in need.items()})
        left = +left
    return plan + _best_fit(left, capacity)


def _places(plan: Counter) -> dict[str, np.ndarray]:
    """For each length, runs of ranks and where they go: first sequence, offset there and pieces in a sequence."""
    rows, rank, sequence = [], Counter(), 0
    for pattern, times in sorted(plan.items()):
        offset = 0
        for length, n in sorted(Counter(pattern).items()):
            rows.append((length << 40 | rank[length], sequence, offset, n))
            rank[length] += n * times
            offset += n * length
        sequence += times
    rows.sort()
    return dict(zip(("key", "sequence", "offset", "each"), np.array(rows or [(0, 0, 0, 1)], np.int64).T))


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenised documents in pieces of at most ``capacity`` tokens, with a rank among the task's pieces of that length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ranks = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ids = batch.column(0).to_pylist()
            rows: list[tuple] = []
            for r, doc_id in enumerate(ids):
                tokens = token_ids(data[offsets[r]:offsets[r + 1]].tobytes().decode(), vocabulary)
                tokens.append(END)
                raw = np.array(tokens, "<u4")
                first = (len(raw) - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, len(raw), capacity)]):
                    part = raw[start:first if piece == 0 else start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, int(ranks[len(part)])))
                    ranks[len(part)] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long")


def pack_sequences(docs: DataFrame, vocabulary: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of each document goes: sequence_id and offset; sequences have no gaps.

    Each document is its token ids and a final 0. Only documents longer than ``capacity`` are cut;
    their first piece may be shorter than the others. A null text counts as empty; rows with
    repeated or null ids are documents of their own.
    """
    pieces = stored(cut_documents(docs, vocabulary, capacity, id_column, text_column), "pieces")
    counts = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row for each length
    shared = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            key = length << 40 | rank
            at = np.searchsorted(places["key"], key, "right") - 1
            turn, each = key - places["key"][at], places["each"][at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(places["sequence"][at] + turn // each), pa.array(places["offset"][at] + turn % each * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(earlier, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("earlier")).alias("rank"))
            .mapInArrow(placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
