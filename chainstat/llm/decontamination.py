"""Benchmark items that leaked into documents, found in spite of small edits.

An item with an error budget of k edits is split into k + 1 pieces. A passage within
the budget must hold one of them unchanged, so exact piece hits point to every
candidate; Myers' bit-parallel algorithm then gives its edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARACTERS_AN_EDIT = 16  # one edit is forgiven for each so many characters of an item
LEAST_CHARACTERS = 32  # shorter items are too common to prove a leak
PASSAGE_CHARACTERS = 1000  # longer items are searched in passages of at most this length
BLOCK_CHARACTERS = 2_000_000  # items searched for in one pass over the documents
WIDE_SPACE = re.compile(r"\s{2,}")


def folded(text: str) -> str:
    """Lower case and single plain spaces between words, letter by letter otherwise."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return " ".join(low.split())


def place_in_source(text: str, end: int) -> int:
    """Where the part of a text ends whose folded form ends at ``end``."""
    first = len(text) - len(text.lstrip())
    end += first
    for run in WIDE_SPACE.finditer(text, first):
        if run.start() >= end - 1:
            break
        end += len(run[0]) - 1
    return end


def best_match(letters: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The least edit distance between a pattern and any part of a text, and that part's end (Myers 1999).

    ``letters`` has a bit for each place of a letter in the pattern of ``length`` characters.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = full, 0, length
    best, end = length, 0
    for at, letter in enumerate(text, 1):
        equal = letters.get(letter, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = (minus | ~(horizontal | plus)) & full, plus & horizontal
        score += bool(up & top) - bool(down & top)
        if score < best:
            best, end = score, at
        up, down = up << 1 & full, down << 1 & full
        plus, minus = (down | ~(vertical | up)) & full, up & vertical
    return best, end


@dataclass
class ItemIndex:
    """Items of a benchmark with an automaton over their pieces."""

    items: list[tuple[int | None, str]]
    automaton: ahocorasick.Automaton = field(init=False)

    def __post_init__(self) -> None:
        self.passages: list[tuple[int | None, dict[str, int], int, int]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in self.items:
            text = folded(text or "")
            parts = -(-len(text) // PASSAGE_CHARACTERS)
            for k in range(parts):
                passage = text[k * len(text) // parts:(k + 1) * len(text) // parts]
                if len(passage) < LEAST_CHARACTERS:
                    continue
                letters: dict[str, int] = {}
                for i, letter in enumerate(passage):
                    letters[letter] = letters.get(letter, 0) | 1 << i
                budget = len(passage) // CHARACTERS_AN_EDIT - 1
                cuts = [len(passage) * i // (budget + 1) for i in range(budget + 2)]
                for start, end in zip(cuts, cuts[1:]):
                    pieces.setdefault(passage[start:end], []).append((len(self.passages), start))
                self.passages.append((item_id, letters, len(passage), budget))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def leaks(self, text: str) -> dict[int | None, tuple[int, int]]:
        """The items a text holds, each with its least edit distance and where that passage ends."""
        if not len(self.automaton):
            return {}
        source, text, found, tried = text, folded(text), {}, {}
        for end, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                item_id, letters, length, budget = self.passages[number]
                start = end + 1 - size - offset
                # Hits that point to a window already measured, or to an item found unchanged, say nothing new.
                if found.get(item_id, (1,))[0] == 0 or abs(start - tried.get(number, -length)) == 0:
                    continue
                tried[number] = start
                low = max(0, start - budget)
                distance, stop = best_match(letters, length, text[low:start + length + budget])
                if distance <= budget and distance < found.get(item_id, (length,))[0]:
                    found[item_id] = distance, low + stop
        return {item_id: (distance, place_in_source(source, end)) for item_id, (distance, end) in found.items()}


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """Items in blocks of a bounded size, so that each block's index fits every task."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.length("text") > 0).toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id, item_id, edits, end (in characters).

    Case and the kind and width of white space don't count as edits. Null and empty texts hold nothing;
    repeated rows are reported each; benchmark has the columns item_id and text.
    """
    def search(docs: DataFrame, items: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                rows = [(doc_id.as_py(), item, *match) for doc_id, text in zip(batch.column(0), batch.column(1))
                        for item, match in index.leaks(text.as_py() or "").items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                                                 names=["doc_id", "item_id", "edits", "end"])

        return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(found, "doc_id long, item_id long, edits int, end long")

    return reduce(DataFrame.unionAll, (search(docs, items) for items in _item_blocks(benchmark)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark item, with all their columns."""
    place = docs.columns.index(text_column)

    def clean(docs: DataFrame, items: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                yield batch.filter(pa.array([not index.leaks(t.as_py() or "") for t in batch.column(place)], pa.bool_()))

        return docs.mapInArrow(kept, docs.schema)

    return reduce(clean, _item_blocks(benchmark), docs)
