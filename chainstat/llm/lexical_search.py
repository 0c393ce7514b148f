"""The documents that rank highest for each query text, by weighted terms.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. Rare terms weigh more; further occurrences in a document count less and
less, and long documents need more of them.

The impacts of a document's terms are folded into a sketch: terms are hashed to
coordinates, and each coordinate keeps the greatest impact. One product of sketches and
query weights bounds the scores of many documents for all queries from above. Documents
are then scored exactly from the greatest bound down, until the bound falls below the
last score that would still be listed, so few are scored and none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainstat.llm.text import row_slices, text_bytes, words

_codes = np.arange(256)
TERM_BYTES = (_codes >= 128) | np.isin(_codes, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
SKETCH_BITS = 14  # a sketch has 2**14 coordinates, of which only those that query terms hash to are filled
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1000
BLOCK_ITEMS, BLOCK_CHARACTERS = 1000, 2_000_000  # query texts searched for at once, at most
TEXTS, TERMS = -1, -2  # rows of the counts that hold the number of texts with terms and of all terms


def terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Fingerprints of the terms of a range of texts, where each text's begin (n + 1 values), and the range's first text."""
    data, offsets = text_bytes(column)
    for i, j in row_slices(offsets, SLICE_BYTES):
        for i in range(i, j, SLICE_ROWS):
            k = min(j, i + SLICE_ROWS)
            prints, _, _, first = words(data[offsets[i]:offsets[k]], offsets[i:k + 1] - offsets[i], TERM_BYTES)
            yield i, prints, first


def position(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur in the sorted ``known``, and where."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hits = np.flatnonzero(known[at] == values)
    return hits, at[hits]


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How many texts hold each term of a vocabulary, by its place there, with TEXTS and TERMS."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, texts, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, prints, first in terms(batch.column(0)):
                texts, total = texts + np.count_nonzero(np.diff(first)), total + len(prints)
                hits, at = position(prints, vocabulary)
                held = np.unique((np.searchsorted(first, hits, "right") - 1) * len(vocabulary) + at)
                holders += np.bincount(held % max(1, len(vocabulary)), minlength=len(vocabulary))
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[found, TEXTS, TERMS]), pa.array(np.r_[holders[found], texts, total])], names=["term", "n"])

    return {r.term: r.n for r in docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}


class Queries:
    """A block of query texts with the weights of their terms."""

    def __init__(self, texts: list[str]):
        prints, firsts = [np.empty(0, np.uint64)], [0]
        for _, own, first in terms(pa.array(texts, pa.string())):
            firsts += (first[1:] + firsts[-1]).tolist()
            prints.append(own)
        self.vocabulary, at = np.unique(np.concatenate(prints), return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
        # Each distinct term of a query with its number of repeats.
        keys, self.times = np.unique(owner * max(1, len(self.vocabulary)) + at, return_counts=True)
        self.owner, self.term = np.divmod(keys, max(1, len(self.vocabulary)))
        self.first = np.searchsorted(self.owner, np.arange(len(texts) + 1))

    def weigh(self, counts: dict[int, int]) -> None:
        """Set the weights from the counts of the whole corpus."""
        self.texts, self.terms = counts.get(TEXTS, 0), counts.get(TERMS, 0)
        weight = np.array([math.floor(1000 * math.log((2 * self.texts + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(self.vocabulary))], np.int64)
        self.weight = weight[self.term] * self.times
        coordinates, at = np.unique(self.vocabulary >> np.uint64(64 - SKETCH_BITS), return_inverse=True)
        self.column = np.full(1 << SKETCH_BITS, -1)
        self.column[coordinates] = np.arange(len(coordinates))
        self.bounds = np.zeros((len(coordinates), len(self.first) - 1), np.float32)
        np.add.at(self.bounds, (at[self.term], self.owner), self.weight)


def impact(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What so many occurrences of a term count in a text of a given relative length."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Best:
    """The ``k`` best texts for each query among those seen so far."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.query, self.score, self.doc = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.ones(len(queries.first) - 1, np.int64)  # the score from which on a text is still listed

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = np.r_[self.query, query], np.r_[self.score, score], np.r_[self.doc, doc]
        order = np.lexsort((doc, -score, query))
        order = order[score[order] > 0]
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.query, self.score, self.doc = query[order], score[order], doc[order]
        self.least[self.query[rank == self.k - 1]] = self.score[rank == self.k - 1]

    def read(self, ids: np.ndarray, prints: np.ndarray, first: np.ndarray) -> None:
        """Take in a range of texts by their terms."""
        q, n = self.queries, len(ids)
        owner = np.repeat(np.arange(n), np.diff(first))
        length = 25 + 75 * np.diff(first) * q.texts // max(1, q.terms)
        # Sketches: occurrences of each term whose coordinate matters, then the most of each coordinate. Terms that
        # agree in 44 bits count as one, which only raises the bound.
        column = q.column[prints >> np.uint64(64 - SKETCH_BITS)]
        own = np.flatnonzero(column >= 0)
        keys, times = np.unique(owner[own].astype(np.uint64) << np.uint64(44) | prints[own] >> np.uint64(20), return_counts=True)
        place = keys >> np.uint64(44 - SKETCH_BITS)
        begins = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.empty(0, np.int64)
        most = np.maximum.reduceat(times, begins) if len(begins) else times
        doc, coordinate = place[begins] >> np.uint64(SKETCH_BITS), place[begins] & np.uint64((1 << SKETCH_BITS) - 1)
        sketch = np.zeros((n, len(q.bounds)), np.float32)
        sketch[doc, q.column[coordinate]] = impact(most, length[doc])
        bound = sketch @ q.bounds * np.float32(1.0001)  # more than rounding can take away

        hits, at = position(prints, q.vocabulary)
        held, times = np.unique(owner[hits] * max(1, len(q.vocabulary)) + at, return_counts=True)
        likely = np.argsort(-bound, axis=0, kind="stable")
        for start in range(0, n, self.k):
            row, query = np.nonzero(np.take_along_axis(bound, likely[start:start + self.k], 0) >= self.least)
            if not len(row):
                break
            doc = likely[start + row, query]
            width = np.diff(q.first)[query]
            pair = np.repeat(np.arange(len(doc)), width)
            term = np.repeat(q.first[query] - (np.cumsum(width) - width), width) + np.arange(width.sum())
            found, place = position(doc[pair] * len(q.vocabulary) + q.term[term], held)
            score = np.zeros(len(doc), np.int64)
            np.add.at(score, pair[found], q.weight[term[found]] * impact(times[place], length[doc[pair[found]]]))
            self.add(query, score, ids[doc])


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """Query texts in blocks of a bounded size, so that what goes to every task is bounded."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARACTERS or len(block) == BLOCK_ITEMS:
            yield block
            block, size = [], 0
    yield block


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank from 1, doc_id, score.

    Only scores above 0 are listed; equal scores stand by ascending doc_id. ``items`` has the columns item_id
    and text; of rows that repeat an item_id the greatest text counts. Items and documents that are null, empty or without
    terms match nothing. Documents without an id count in the statistics but aren't listed; those that repeat one are listed each.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.max("text").alias("text")).where("length(text) > 0")

    def search(block: list[tuple[int | None, str]]) -> DataFrame:
        queries = Queries([text for _, text in block])
        queries.weigh(count_terms(docs, queries.vocabulary))
        shared = docs.sparkSession.sparkContext.broadcast((queries, [item_id for item_id, _ in block]))

        def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, names = shared.value
            best = Best(queries, k)
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for i, prints, first in terms(batch.column(1)):
                    best.read(ids[i:i + len(first) - 1], prints, first)
            yield pa.RecordBatch.from_arrays([pa.array([names[q] for q in best.query], pa.int64()), pa.array(best.doc), pa.array(best.score)],
                                             names=["item_id", "doc_id", "score"])

        return docs.where("doc_id is not null").mapInArrow(ranked, "item_id long, doc_id long, score long")

    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return (reduce(DataFrame.unionAll, map(search, _blocks(items))).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
