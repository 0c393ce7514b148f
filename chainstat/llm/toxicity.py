"""Toxicity scores from a linear model over hashed word n-grams.

Features are words, word beginnings, word pairs and pairs with one word between
them. FTRL-proximal learning keeps a learning rate for each feature and drives the
weights of uninformative ones to zero, so the weights that travel to the executors
are few. The model learns from a bounded sample of labelled rows and scores every
whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainstat.llm.text import LOWER, mixed, row_slices, text_bytes, words

FEATURE_BITS = 22
STEM_BYTES = 4
THRESHOLD = 0.7
TRAINING_ROWS = 12_000  # labelled rows that the model learns from, at most


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the text each one belongs to."""
    prints, start, end, first = words(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    long = np.flatnonzero(end - start > STEM_BYTES)
    stem = np.zeros(len(long), np.uint64)
    for k in range(STEM_BYTES):
        stem = stem * np.uint64(256) + LOWER[data[start[long] + k]]
    keys, owners = [prints, mixed(stem + np.uint64(1 << 40))], [owner, owner[long]]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        keys.append(mixed(prints[:-gap] * np.uint64(2 * gap + 1) + prints[gap:])[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(keys) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """Non-zero weights by feature number; a text's score adds each of its distinct features once."""

    index: np.ndarray
    weight: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray, dense: np.ndarray) -> np.ndarray:
        number, owner = features(data, offsets)
        hit = np.flatnonzero(dense[number])
        pairs = np.unique(owner[hit].astype(np.int64) << FEATURE_BITS | number[hit])
        total = np.bincount(pairs >> FEATURE_BITS, dense[pairs & (1 << FEATURE_BITS) - 1], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -40, 40)))


def learn_ftrl(rows: list[np.ndarray], labels: list[int], alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0,
               l2: float = 0.1, epochs: int = 8, least_rows: int = 5) -> ToxicityModel:
    """FTRL-proximal logistic regression over rows of distinct feature numbers.

    Features of fewer than ``least_rows`` rows are left out. Without rows every score is near 0.
    """
    seen = np.zeros(1 << FEATURE_BITS, np.int32)
    for row in rows:
        seen[row] += 1
    used = np.flatnonzero(seen >= least_rows)
    place = np.zeros(len(seen), np.int32)  # features in use are numbered anew, so that what is learned stays close together in memory
    place[used] = np.arange(len(used))
    rows = [place[r[seen[r] >= least_rows]] for r in rows]
    size = len(used)  # the bias is one more feature, free of the penalty
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(11)

    def weights(i: np.ndarray) -> np.ndarray:
        pull = np.where(i == size, 0.0, l1)
        return np.where(np.abs(z[i]) <= pull, 0.0, -(z[i] - np.sign(z[i]) * pull) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            i = np.append(rows[r], size)
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -40, 40))) - labels[r]
            z[i] += gradient - (np.sqrt(n[i] + gradient * gradient) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient * gradient
    index = np.flatnonzero(n[:-1])
    w = weights(index)
    index, w = used[index[w != 0]], w[w != 0]
    return ToxicityModel(index.astype(np.int32), w.astype(np.float32), float(weights(np.array([size]))[0]) if rows else -20.0)


def id_remainder(column: str, modulus: int) -> Column:
    """The CRC-32 of an id written as text, modulo a number: a fixed way to set rows aside."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the labelled documents whose id_remainder(doc_id, 3) is not 1, ``rows`` of them at most.

    The rows are those with the smallest hash of their id, so the choice doesn't depend on
    partitions. Rows without a label or an id are passed over.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").where(id_remainder("doc_id", 3) != 1)
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            sets: list[bytes] = []
            for i, j in row_slices(offsets, 1 << 20):
                number, owner = features(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                pairs = np.unique(owner.astype(np.int64) << FEATURE_BITS | number)
                cuts = np.searchsorted(pairs >> FEATURE_BITS, np.arange(1, j - i))
                sets += [s.tobytes() for s in np.split((pairs & (1 << FEATURE_BITS) - 1).astype(np.int32), cuts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sets, pa.binary())], names=["doc_id", "label", "numbers"])

    def learned(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("numbers", "ascending")])
        model = learn_ftrl([np.frombuffer(n.as_buffer(), np.int32) for n in table["numbers"]], table["label"].to_pylist())
        return pa.table({"place": [model.index.tobytes()], "weight": [model.weight.tobytes()], "bias": [model.bias]})

    # At most ``rows`` rows are broadcast, and as many meet in the task that learns from them; the driver gets the weights.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInArrow(extracted, "doc_id long, label int, numbers binary").groupBy(F.lit(True)).applyInArrow(learned, "place binary, weight binary, bias double").first())
    if found is None:
        return learn_ftrl([], [])
    return ToxicityModel(np.frombuffer(found.place, np.int32), np.frombuffer(found.weight, np.float32), found.bias)


def _scorer(model: ToxicityModel):
    """A function that gives the scores of an Arrow text column."""
    dense = np.zeros(1 << FEATURE_BITS, np.float32)
    dense[model.index] = model.weight

    def scores(column: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(column)
        out = np.empty(len(offsets) - 1)
        for i, j in row_slices(offsets, 1 << 20):
            out[i:j] = model.scores(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], dense)
        return out
    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every text from 0 to 1; predicted is 1 from ``threshold`` on.

    One row for each input row, repeated and null ids included; null and empty texts get the
    model's score for a text without words. held_out marks ids that never served for learning.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(shared.value)
        for batch in batches:
            score = scores(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(True)).alias("held_out"), "text").mapInArrow(
        scored, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(place)) < threshold))

    return docs.mapInArrow(kept, docs.schema)
