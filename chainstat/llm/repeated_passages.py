"""Removal of passages that an earlier document holds already, byte for byte.

The corpus is parsed into phrases. In each stretch of 50 bytes the 16-byte gram with
the smallest rolling hash is its trigger; stretches in a row with the same trigger form
a phrase. Equal stretches have equal triggers, so they can only meet under the same
trigger. Phrases whose trigger occurs in one document only are done with. The others
go, each distinct one once from a block, into a dictionary; its suffixes are sorted by
their first 50 bytes, which puts equal stretches next to each other with the smallest
document that holds them. Highly repetitive text thus costs little more than its
distinct phrases. Under triggers that very many documents hold, single stretches are
dealt out by their own fingerprints instead, so that no trigger fills a task.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstat.llm.blocks import (RARITY, RARITY_QUESTION, arrow_table, block_count, bucket_count, bucket_key, by_bucket, in_blocks,
                                  known_rarity, rarity_answers, rarity_of, rarity_questions)
from chainstat.llm.text import mixed, text_bytes

LENGTH = 50  # bytes of a repeated stretch
GRAM = 16
REACH = LENGTH - GRAM + 1  # grams in a stretch
STEP = 1 << 20  # stretches parsed at a time
FINER = 8  # buckets of the dictionary for each bucket of triggers: sorting its suffixes takes many times the room of the text
FREQUENT = 14  # triggers with more than 2**14 documents have their stretches dealt out one by one
PHRASES_A_COUNT = 16  # so many phrases of a document under one trigger weigh as much as another document
NO_ID = np.iinfo(np.int64).max
PHRASES = "bucket int, block int, starts binary, widths binary, docs binary, text binary, prints binary"


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one integer; zeros follow the end."""
    count = len(data) // 8 + 1
    padded = np.zeros(8 * count + 8, np.uint8)
    padded[:len(data)] = data
    out = np.empty(8 * count, np.uint64)
    for shift in range(8):
        out[shift::8] = np.frombuffer(padded, "<u8", count, shift)
    return out


def _stretch_prints(eight: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Fingerprints of the 50-byte stretches that start at the given places."""
    out = np.zeros(len(at), np.uint64)
    for k in (0, 8, 16, 24, 32, 40, LENGTH - 8):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + eight[at + k])
    return out


class Block:
    """Documents of a block in a fixed order, with the bytes of all of them back to back."""

    def __init__(self, table: pa.Table):
        data, offsets = text_bytes(table["text"])
        ids = pc.fill_null(table["doc_id"], NO_ID).to_numpy()  # a null id counts as the largest
        sums = np.array([zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64)
        order = np.lexsort((sums, ids))
        self.table, self.ids, self.sums = table["doc_id"].take(pa.array(order)), ids[order], sums[order]
        self.data = np.concatenate([np.empty(0, np.uint8), *(data[offsets[r]:offsets[r + 1]] for r in order)])
        self.offsets = np.r_[0, np.cumsum(np.diff(offsets)[order])]

    def copies(self, messages: pa.Table) -> np.ndarray:
        """Which documents repeat the whole text of an earlier one, as told by messages."""
        told = {(i, s) for i, s in zip(messages["copy_id"].to_pylist(), messages["copy_sum"].to_pylist()) if i is not None}
        return np.array([(i, s) in told for i, s in zip(self.ids.tolist(), self.sums.tolist())], bool) if told else np.zeros(len(self.ids), bool)

    def phrases(self, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Trigger, first stretch, number of stretches and document of every phrase."""
        parts = []
        size = np.diff(self.offsets)
        usable = np.flatnonzero((size >= LENGTH) & ~left_out)
        for low in range(0, max(0, len(self.data) - LENGTH + 1), STEP):
            high = min(low + STEP, len(self.data) - LENGTH + 1)
            eight = _eight_bytes(self.data[low:high + LENGTH - 1])
            grams = mixed(eight[:high - low + REACH - 1] * np.uint64(0xC2B2AE3D27D4EB4F) + mixed(eight[8:high - low + REACH + 7]))
            least, span = grams, 1
            while 2 * span <= REACH:
                least, span = np.minimum(least[:-span], least[span:]), 2 * span
            least = np.minimum(least[:high - low], least[REACH - span:REACH - span + high - low])
            # Stretches lie within one document: runs of equal triggers are cut at the documents' ends.
            docs = usable[(self.offsets[usable + 1] - LENGTH >= low) & (self.offsets[usable] < high)]
            begin, end = np.maximum(self.offsets[docs], low) - low, np.minimum(self.offsets[docs + 1] - LENGTH + 1, high) - low
            change = np.zeros(high - low + 1, bool)
            change[1:-1] = least[1:] != least[:-1]
            change[begin], change[end] = True, True
            start = np.flatnonzero(change)
            stop = np.r_[start[1:], high - low]
            doc = np.searchsorted(begin, start, "right") - 1
            inside = (doc >= 0) & (start < high - low)
            inside[inside] &= start[inside] < end[doc[inside]]
            start, stop = start[inside], stop[inside]
            # Smallest hashes are small numbers; mixed once more, triggers spread over all buckets.
            parts.append((mixed(least[start]), start + low, stop - start, docs[doc[inside]]))
        return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))


def _weighed(triggers: np.ndarray) -> np.ndarray:
    """A document's distinct triggers; those of many phrases more than once."""
    distinct, counts = np.unique(triggers, return_counts=True)
    return np.repeat(distinct, -(-counts // PHRASES_A_COUNT))


def _smallest(prints: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each stretch the smallest document with an equal one."""
    order = np.argsort(prints)
    heads = np.flatnonzero(np.r_[True, prints[order][1:] != prints[order][:-1]])
    least = np.empty_like(doc)
    least[order] = np.repeat(np.minimum.reduceat(doc[order], heads), np.diff(np.r_[heads, len(order)]))
    return least


def _trigger_questions(buckets: int):
    def ask(docs: pa.Table, messages: pa.Table) -> pa.Table:
        block = Block(docs)
        trigger, _, _, doc = block.phrases(block.copies(messages))
        cuts = np.searchsorted(doc, np.arange(1, len(block.ids)))
        return rarity_questions(docs["block"][0].as_py() if len(docs) else 0, [_weighed(t) for t in np.split(trigger, cuts)], buckets)
    return ask


def _dictionary_entries(buckets: int):
    """Phrases that other documents may hold, for the bucket of their trigger."""
    def send(docs: pa.Table, messages: pa.Table) -> pa.Table:
        block = Block(docs)
        trigger, start, width, doc = block.phrases(block.copies(messages))
        known, level = known_rarity(messages.filter(pc.is_valid(messages["keys"])))
        level = rarity_of(bucket_key(trigger, buckets), known, level)
        common = level > 0
        frequent = level[common] > FREQUENT
        trigger, start, width, doc = trigger[common], start[common], width[common], doc[common]
        if not len(start):
            return arrow_table([], *_PHRASE_COLUMNS)
        # Of equal phrases in the block only those of the smallest id are looked up; the others repeat them.
        eight = _eight_bytes(block.data)
        same = mixed(_stretch_prints(eight, start) * np.uint64(3) + _stretch_prints(eight, start + width - 1)) + width.astype(np.uint64)
        same = np.where(width <= LENGTH, same, mixed(start.astype(np.uint64)))  # longer ones each stand for themselves
        _, first, group = np.unique(same, return_index=True, return_inverse=True)
        repeats = block.ids[doc] > block.ids[doc[first[group]]]
        rows, number = [], docs["block"][0].as_py()
        passed_on = [(start[repeats], width[repeats])]
        single = ~repeats & frequent
        if single.any():
            at, owner = _ranges(start[single], width[single]), np.repeat(block.ids[doc[single]], width[single])
            prints = _stretch_prints(eight, at)
            known_here = _smallest(prints, owner) < owner
            # Neighbours go together if both repeat the block or if they are equal, as in a run of one letter.
            joined = (at[1:] == at[:-1] + 1) & (known_here[1:] == known_here[:-1]) & (known_here[1:] | (prints[1:] == prints[:-1]))
            head = np.flatnonzero(np.r_[True, ~joined])
            size, told = np.diff(np.r_[head, len(at)]), known_here[head]
            passed_on.append((at[head[told]], size[told]))
            at, size, owner, prints = at[head[~told]], size[~told], owner[head[~told]], prints[head[~told]]
            for b, own in by_bucket(prints, buckets * FINER):
                rows.append((b, number, at[own].tobytes(), size[own].astype(np.int32).tobytes(), owner[own].tobytes(), b"", prints[own].tobytes()))
        starts, widths = (np.concatenate(x) for x in zip(*passed_on))
        if len(starts):
            rows.append((number % (buckets * FINER), number, starts.tobytes(), widths.astype(np.int32).tobytes(), b"", b"", b""))
        asked = np.flatnonzero(~repeats & ~frequent)
        for b, at in by_bucket(trigger[asked], buckets * FINER):
            own = asked[at]
            rows.append((b, number, start[own].tobytes(), width[own].astype(np.int32).tobytes(), block.ids[doc[own]].tobytes(),
                         block.data[_ranges(start[own], width[own] + LENGTH - 1)].tobytes(), b""))
        return arrow_table(rows, *_PHRASE_COLUMNS)
    return send


_PHRASE_COLUMNS = (("bucket", pa.int32()), ("block", pa.int32()), ("starts", pa.binary()), ("widths", pa.binary()), ("docs", pa.binary()), ("text", pa.binary()),
                   ("prints", pa.binary()))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all ranges one after the other."""
    return np.repeat(start - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())


def _repeats(table: pa.Table) -> pa.Table:
    """Where each block's phrases repeat a smaller document, as byte ranges of the block."""
    out = [(r["block"], r["starts"], (np.frombuffer(r["starts"], np.int64) + np.frombuffer(r["widths"], np.int32) + LENGTH - 1).tobytes())
           for r in table.filter(pc.equal(pc.binary_length(table["docs"]), 0)).to_pylist()]
    columns = (("block", pa.int32()), ("begins", pa.binary()), ("ends", pa.binary()))
    found = [search(asked) for name, search in (("prints", _repeated_singles), ("text", _repeated_phrases))
             if len(asked := table.filter(pc.greater(pc.binary_length(table[name]), 0)))]
    if not found:
        return arrow_table(out, *columns)
    block, begins, ends = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(block, kind="stable")
    numbers, cuts = np.unique(block[order], return_index=True)
    for number, own in zip(numbers.tolist(), np.split(order, cuts[1:])):
        out.append((number, begins[own].tobytes(), ends[own].tobytes()))
    return arrow_table(out, *columns)


def _joined(asked: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in asked[name]])


def _places_asked(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Block, first stretch, number of stretches and document of everything asked."""
    block = np.repeat(asked["block"].to_numpy(), [len(x.as_py()) // 8 for x in asked["starts"]])
    return block, _joined(asked, "starts", np.int64), _joined(asked, "widths", np.int32).astype(np.int64), _joined(asked, "docs", np.int64)


def _repeated_singles(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block, begin and end of the stretches dealt out one by one that a smaller document holds."""
    block, start, width, doc = _places_asked(asked)
    repeated = _smallest(_joined(asked, "prints", np.uint64), doc) < doc
    return block[repeated], start[repeated], (start + width + LENGTH - 1)[repeated]


def _repeated_phrases(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block, begin and end of the parts of phrases that a smaller document holds."""
    block, start, width, doc = _places_asked(asked)
    eight = _eight_bytes(_joined(asked, "text", np.uint8))
    place = np.r_[0, np.cumsum(width + LENGTH - 1)[:-1]]
    # The dictionary: distinct phrases with their smallest document. Larger documents repeat it whole.
    same = mixed(_stretch_prints(eight, place) * np.uint64(3) + _stretch_prints(eight, place + width - 1)) + width.astype(np.uint64)
    same = np.where(width <= LENGTH, same, mixed(place.astype(np.uint64)))
    order = np.lexsort((doc, same))
    head = np.r_[True, same[order][1:] != same[order][:-1]]
    smallest = np.empty_like(doc)
    smallest[order] = doc[order][np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    whole = doc > smallest
    found = [(block[whole], start[whole], start[whole] + width[whole] + LENGTH - 1)]
    # Sorted suffixes of the rest: a stretch is a repeat if a smaller document holds an equal one.
    rest = np.flatnonzero(~whole)
    suffix, owner = _ranges(place[rest], width[rest]), np.repeat(rest, width[rest])
    prints = _stretch_prints(eight, suffix)
    held_by = doc[owner]
    repeated = _smallest(prints, held_by) < held_by
    edge = np.r_[True, owner[1:] != owner[:-1]]
    begin = np.flatnonzero(repeated & (edge | ~np.r_[False, repeated[:-1]]))
    end = np.flatnonzero(repeated & (np.r_[edge[1:], True] | ~np.r_[repeated[1:], False]))
    origin = start - place
    found.append((block[owner[begin]], suffix[begin] + origin[owner[begin]], suffix[end] + origin[owner[end]] + LENGTH))
    return tuple(np.concatenate(x) for x in zip(*found))


def _removed(docs: pa.Table, messages: pa.Table) -> pa.Table:
    """What is left of each document without the repeated ranges."""
    block = Block(docs)
    depth = np.zeros(len(block.data) + 1, np.int32)
    for begins, ends in zip(messages["begins"].to_pylist(), messages["ends"].to_pylist()):
        if begins is not None:
            np.add.at(depth, np.frombuffer(begins, np.int64), 1)
            np.add.at(depth, np.frombuffer(ends, np.int64), -1)
    gone = np.cumsum(depth[:-1]) > 0
    rows = []
    for i, copied in enumerate(block.copies(messages).tolist()):
        low, high = block.offsets[i], block.offsets[i + 1]
        own = gone[low:high] if not copied or high - low < LENGTH else np.ones(high - low, bool)
        spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
        kept = block.data[low:high][~own].tobytes()
        rows.append((int(high - low), int(own.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    names = (("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary()))
    return arrow_table(rows, *names).add_column(0, "doc_id", block.table)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept: each text's UTF-8 bytes without its repeats.

    A byte goes if a 50-byte stretch that covers it also starts in a document with a smaller id.
    One row for each input row. Rows that share an id don't count as smaller than each other; a null
    id counts as the largest; a null text is empty.
    """
    blocks = block_count(docs)
    buckets = bucket_count(blocks)
    blocked = in_blocks(docs, blocks, id_column, text_column)
    # Whole copies need no parsing: their blocks are told which documents they are.
    marks = blocked.select("block", "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("sha256"), F.crc32(F.col("text").cast("binary")).alias("copy_sum"))
    firsts = marks.groupBy("sha256").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = marks.join(firsts, "sha256").where("doc_id > first").select(
        F.col("block").cast("long").cast("int").alias("block"), F.col("doc_id").alias("copy_id"), "copy_sum")
    by_block = blocked.groupBy("block")
    rarity = (by_block.cogroup(copies.groupBy("block")).applyInArrow(_trigger_questions(buckets), RARITY_QUESTION)
              .groupBy("bucket").applyInArrow(rarity_answers, RARITY))
    repeats = (by_block.cogroup(copies.unionByName(rarity, allowMissingColumns=True).groupBy("block"))
               .applyInArrow(_dictionary_entries(buckets), PHRASES)
               .groupBy("bucket").applyInArrow(_repeats, "block int, begins binary, ends binary"))
    return by_block.cogroup(copies.unionByName(repeats, allowMissingColumns=True).groupBy("block")).applyInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
