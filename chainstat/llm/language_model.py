"""Log-likelihood of whole documents under a small recurrent language model.

The model is factored by word class. A gated recurrent network, trained in NumPy by
truncated backpropagation, gives the probability of the next word's class from all
words before it; the word's share of its class comes from counts over the whole
corpus. The network learns from all training documents: each block of them trains a
replica, and the replicas of a round are averaged. The network's state is carried from window to window,
so a document is scored in full whatever its length.

Texts are split into words at space and control characters 9 to 13, with A-Z
lower-cased, and end with one more token.
"""

from __future__ import annotations

import heapq
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstat.llm.blocks import arrow_table, block_count, bucket_count, by_bucket, in_blocks, stored
from chainstat.llm.text import LOWER, mixed, text_bytes, words

CLASSES = 128  # class 0 is the end of a text
HIDDEN = 32
LANES = 64  # documents read side by side
BLOCKS_TOGETHER = 4  # a network reads larger blocks than other operators, so that its lanes stay full beside a very long text
WINDOW = 32  # words between two updates in training
ROUNDS = 4  # times that replicas are averaged; each round has its own share of the blocks
TRAINING_STEPS = 500  # updates over all rounds, at least: small corpora are read again
SUMS = 16  # tasks that add up replicas
SMOOTHING = 0.1
REPLICAS = "part int, block int, size long, weights binary"
ANSWERS = "block int, bucket int, counts binary, totals array<long>"


def is_training(doc_id: int | None) -> bool:
    """Whether the model may learn from a document: nine in ten, by the CRC-32 of the id as text. Null ids are held out."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 != 0


def word_classes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Classes from the last two bytes of each word: endings tell languages and kinds of words apart."""
    last = LOWER[data[end - 1]].astype(np.uint64)
    before = np.where(end - start > 1, LOWER[data[np.maximum(end - 2, 0)]], 0).astype(np.uint64)
    return (mixed(before * np.uint64(256) + last + np.uint64(1)) % np.uint64(CLASSES - 1)).astype(np.uint8) + 1


class Lanes:
    """Documents dealt out to lanes of about equal length, which the network reads side by side, each lane from document to document."""

    def __init__(self, classes: np.ndarray, first: np.ndarray, lanes: int = LANES):
        """``classes`` of all words and ``first``, each text's first word."""
        size = np.diff(first) + 1
        loads = [(0, k) for k in range(min(lanes, len(size)))]
        members: list[list[int]] = [[] for _ in loads]
        for doc in np.argsort(-size, kind="stable").tolist():
            load, k = heapq.heappop(loads)
            members[k].append(doc)
            heapq.heappush(loads, (load + int(size[doc]), k))
        members = [m for _, m in sorted(((-sum(int(size[d]) for d in m), m) for m in members))]
        self.length = np.array([sum(int(size[d]) for d in m) for m in members], np.int64)
        steps = int(self.length.max(initial=0))
        self.target = np.zeros((steps, len(members)), np.uint8)
        self.before = np.zeros((steps, len(members)), np.uint8)
        self.starts = np.zeros((steps, len(members), 1), bool)
        self.owner = np.zeros((steps, len(members)), np.int64)
        for k, docs in enumerate(members):
            at = 0
            for doc in docs:
                own, n = classes[first[doc]:first[doc + 1]], int(size[doc])
                self.target[at:at + n - 1, k] = own
                self.before[at + 1:at + n, k] = own
                self.starts[at, k], self.owner[at:at + n, k] = True, doc
                at += n
        self.active = len(members) - np.searchsorted(self.length[::-1], np.arange(steps), "right")


class Trace(NamedTuple):
    """What the network did over some steps: arrays by step and lane."""

    old: np.ndarray  # states before each step
    gate: np.ndarray
    new: np.ndarray  # proposed states
    hidden: np.ndarray  # states after each step
    going_on: np.ndarray  # whether the step belongs to the same text as the one before
    real: np.ndarray  # whether the lane still has words


class ClassNetwork:
    """A recurrent network with one gate that predicts the next class."""

    def __init__(self, seed: int = 17):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = {"gate_in": draw(CLASSES, HIDDEN), "new_in": draw(CLASSES, HIDDEN), "gate": draw(HIDDEN, HIDDEN), "new": draw(HIDDEN, HIDDEN),
                        "out": draw(HIDDEN, CLASSES), "bias": np.zeros(CLASSES, np.float32)}

    def _run(self, lanes: Lanes, low: int, high: int, state: np.ndarray) -> Trace:
        """Read some steps of the lanes. ``state`` goes on to the next steps."""
        w, n = self.weights, lanes.active[low]
        before, going_on = lanes.before[low:high, :n], ~lanes.starts[low:high, :n]
        gates, news = w["gate_in"][before], w["new_in"][before]
        olds, hidden = np.empty_like(gates), np.empty_like(gates)
        last = state[:n]
        for old, gate, new, out, same in zip(olds, gates, news, hidden, going_on):
            np.multiply(last, same, out=old)
            gate += old @ w["gate"]
            np.negative(gate, out=gate)
            np.exp(gate, out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            new += (gate * old) @ w["new"]
            np.tanh(new, out=new)
            np.subtract(new, old, out=out)
            out *= gate
            out += old
            last = out
        state[:n] = last
        return Trace(olds, gates, news, hidden, going_on, np.arange(n) < lanes.active[low:high, None])

    def _shares(self, hidden: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each class, and the natural logarithm of the target's."""
        logits = hidden @ self.weights["out"]
        logits += self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        chosen = logits[np.arange(len(target)), target]
        np.exp(logits, out=logits)
        total = logits.sum(axis=1, keepdims=True)
        logits /= total
        return logits, chosen - np.log(total[:, 0])

    def scores(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each text the natural log-probability of its classes, the end included."""
        lanes, out = Lanes(classes, first), np.zeros(len(first) - 1)
        state = np.zeros((len(lanes.length), HIDDEN), np.float32)
        for low in range(0, len(lanes.target), WINDOW):
            high = min(low + WINDOW, len(lanes.target))
            trace = self._run(lanes, low, high, state)
            n = trace.real.shape[1]
            target, owner = lanes.target[low:high, :n][trace.real], lanes.owner[low:high, :n][trace.real]
            docs, place = np.unique(owner, return_inverse=True)
            out[docs] += np.bincount(place, self._shares(trace.hidden[trace.real], target)[1])
        return out

    def train(self, classes: np.ndarray, first: np.ndarray, turn: int = 0, rounds: int = 1, rate: float = 0.01) -> ClassNetwork:
        """Truncated backpropagation over all texts: gradients stay within a window, the state goes on to the next.

        The learning rate falls from the first of the ``rounds`` to the end of the last.
        """
        lanes = Lanes(classes, first)
        if not len(lanes.target):
            return self
        steps = max(TRAINING_STEPS // rounds, -(-len(lanes.target) // WINDOW))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        state, low = np.zeros((len(lanes.length), HIDDEN), np.float32), 0
        for step in range(1, steps + 1):
            high = min(low + WINDOW, len(lanes.target))
            for name, slope in self._gradients(lanes, low, self._run(lanes, low, high, state)).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                self.weights[name] -= rate * (1 - (turn + step / (steps + 1)) / rounds) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            low = high if high < len(lanes.target) else 0
        return self

    def _gradients(self, lanes: Lanes, low: int, trace: Trace) -> dict[str, np.ndarray]:
        """Slopes of the mean loss over a window. Only what depends on the next step is computed step by step."""
        w, (steps, n, _) = self.weights, trace.hidden.shape
        flat = lambda x: x.reshape(steps * n, -1)
        target, before = lanes.target[low:low + steps, :n].ravel(), lanes.before[low:low + steps, :n].ravel()
        error, _ = self._shares(flat(trace.hidden), target)
        error[np.arange(len(target)), target] -= 1
        error *= flat(trace.real) / error.dtype.type(trace.real.sum())
        old, gate, new = trace.old, trace.gate, trace.new
        swing = gate * (1 - gate)
        to_inner, to_opened, back = gate * (1 - new * new), (new - old) * swing, old * swing
        inner, opened = np.empty_like(gate), np.empty_like(gate)
        downs, closed, carried = (error @ w["out"].T).reshape(gate.shape), 1 - gate, np.zeros_like(gate[0])
        for t in range(steps - 1, -1, -1):
            down = downs[t]
            down += carried
            np.multiply(down, to_inner[t], out=inner[t])
            through = inner[t] @ w["new"].T
            np.multiply(down, to_opened[t], out=opened[t])
            opened[t] += through * back[t]
            carried = opened[t] @ w["gate"].T
            carried += down * closed[t]
            carried += through * gate[t]
            carried *= trace.going_on[t]
        order = np.argsort(before, kind="stable")
        read, at = np.unique(before[order], return_index=True)
        slopes = {name: np.zeros_like(w[name]) for name in ("gate_in", "new_in")}
        slopes["gate_in"][read] = np.add.reduceat(flat(opened)[order], at)
        slopes["new_in"][read] = np.add.reduceat(flat(inner)[order], at)
        return slopes | {"gate": flat(old).T @ flat(opened), "new": flat(gate * old).T @ flat(inner),
                         "out": flat(trace.hidden).T @ error, "bias": error.sum(axis=0)}


def _counted_words(buckets: int):
    """A block's distinct words with their classes and their counts in training documents."""
    def count(table: pa.Table) -> pa.Table:
        keys, start, end, classes, first = _read(table)
        training = np.repeat([is_training(i) for i in table["doc_id"].to_pylist()], np.diff(first))
        distinct, at, place = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(place, training, len(distinct)).astype(np.int32)
        rows = [(b, table["block"][0].as_py(), distinct[own].tobytes(), counts[own].tobytes(), classes[at[own]].tobytes()) for b, own in by_bucket(distinct, buckets)]
        return arrow_table(rows, ("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("classes", pa.binary()))
    return count


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(table["text"])
    keys, start, end, first = words(data, offsets)
    return keys, start, end, word_classes(data, start, end), first


def _summed_words(table: pa.Table) -> pa.Table:
    """Corpus counts of each block's words, in the order they were sent, and once for the bucket the words and distinct words of each class."""
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]]
    join = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
    distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.bincount(at, join("counts", np.int32), len(distinct)).astype(np.int64)
    of_class = join("classes", np.uint8)[first]
    totals = np.r_[np.bincount(of_class, counts, CLASSES), np.bincount(of_class, counts > 0, CLASSES)].astype(np.int64)
    bucket, own = table["bucket"][0].as_py(), np.split(counts[at], np.cumsum([len(k) for k in keys])[:-1])
    rows = [(b, bucket, c.tobytes(), None) for b, c in zip(table["block"].to_pylist(), own)]
    return arrow_table([*rows, (-1, bucket, None, totals.tolist())], ("block", pa.int32()), ("bucket", pa.int32()), ("counts", pa.binary()), ("totals", pa.list_(pa.int64())))


def _trained_replica(network: ClassNetwork, turn: int, rounds: int):
    """The weights of a network after a block's texts, times the number of words and ends it has read."""
    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        *_, classes, first = _read(table)
        block, size = table["block"][0].as_py(), len(classes) + len(table)
        replica = ClassNetwork()
        replica.weights = {k: v.copy() for k, v in network.weights.items()}
        weights = np.concatenate([w.ravel() for w in replica.train(classes, first, turn, rounds).weights.values()])
        return _replica_table(block // rounds % SUMS, block, size, weights.astype(float) * size)
    return train


def _replica_table(part: int, block: int, size: int, weights: np.ndarray) -> pa.Table:
    return arrow_table([(part, block, size, weights.tobytes())], ("part", pa.int32()), ("block", pa.int32()), ("size", pa.int64()), ("weights", pa.binary()))


def _summed_replicas(table: pa.Table) -> pa.Table:
    table = table.sort_by("block")
    return _replica_table(table["part"][0].as_py(), -1, pc.sum(table["size"]).as_py(), sum(np.frombuffer(w.as_py()) for w in table["weights"]))


def train_network(blocked: DataFrame, blocks: int) -> ClassNetwork:
    """Learn from every training document, given as in_blocks() does.

    In each round the blocks of its share train one replica each, all from the same weights;
    their average, by the words they have read, goes into the next round.
    """
    network, rounds = ClassNetwork(), min(ROUNDS, blocks)
    training = blocked.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
    for turn in range(rounds):
        sums = (training.where(F.col("block") % rounds == turn).groupBy("block").applyInArrow(_trained_replica(network, turn, rounds), REPLICAS)
                .groupBy("part").applyInArrow(_summed_replicas, REPLICAS).collect())  # SUMS rows at most
        if sums:
            sums.sort(key=lambda r: r.part)
            flat = sum(np.frombuffer(r.weights) for r in sums) / sum(r.size for r in sums)
            cuts = np.cumsum([w.size for w in network.weights.values()])[:-1]
            network.weights = {k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(network.weights.items(), np.split(flat, cuts))}
    return network


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log-likelihoods (base 10) of every text, under the model (score) and under word counts alone (base_score).

    Also held_out, n_tokens, n_known (tokens seen in training documents) and train_tokens (of
    the whole corpus). One row for each input row; a null text counts as empty; null ids are held out.
    """
    parts = block_count(docs)
    blocks, buckets = -(-parts // BLOCKS_TOGETHER), bucket_count(parts)
    blocked = in_blocks(docs, blocks, id_column, text_column)
    answers = stored(blocked.groupBy("block").applyInArrow(_counted_words(buckets), "bucket int, block int, keys binary, counts binary, classes binary")
                     .groupBy("bucket").applyInArrow(_summed_words, ANSWERS), "word-counts")
    sums = {r.pos: r.n for r in answers.where("block = -1").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).collect()}
    totals = np.array([sums.get(i, 0) for i in range(2 * CLASSES)], float).reshape(2, CLASSES)
    ends = docs.where(F.crc32(F.col(id_column).cast("string").cast("binary")) % 10 != 0).count()  # each training text ends once
    totals[:, 0] = ends, ends > 0
    shared = docs.sparkSession.sparkContext.broadcast((train_network(blocked, blocks), totals))

    def score(table: pa.Table, counted: pa.Table) -> pa.Table:
        network, (tokens, distinct) = shared.value
        keys, _, _, classes, first = _read(table)
        own, place = np.unique(keys, return_inverse=True)
        told = dict(zip(counted["bucket"].to_pylist(), counted["counts"].to_pylist()))
        counts = np.zeros(len(own), np.int64)
        for b, at in by_bucket(own, buckets):
            counts[at] = np.frombuffer(told[b], np.int64)
        count, owner = counts[place], np.repeat(np.arange(len(first) - 1), np.diff(first))
        n = np.diff(first) + 1
        share = np.log10(count + SMOOTHING)
        summed = np.bincount(owner, share, len(n))
        base = summed + np.log10(tokens[0] + SMOOTHING) - n * np.log10(tokens.sum() + SMOOTHING * (distinct.sum() + 1))
        within = summed - np.bincount(owner, np.log10(tokens + SMOOTHING * (distinct + 1))[classes], len(n))
        ids = table["doc_id"]
        return pa.table({"doc_id": ids, "held_out": pa.array([not is_training(i) for i in ids.to_pylist()], pa.bool_()), "n_tokens": pa.array(n, pa.int64()),
                         "n_known": pa.array(np.bincount(owner, count > 0, len(n)).astype(np.int64) + int(tokens[0] > 0)),
                         "train_tokens": pa.array(np.full(len(n), int(tokens.sum()), np.int64)), "base_score": pa.array(base),
                         "score": pa.array(within + network.scores(classes, first) / np.log(10))})

    return blocked.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
