"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when the shingles they share are at least 75 in 100 of those they
have together. Linked ones must share many shingles, hence also one of the rarest few
of each; documents that share such a rare shingle, directly or through others, form a
group, and no link leaves a group. Within a group a T-occurrence search finds the
links: it merges a document's short inverted lists, keeps those that occur often
enough, and probes the long lists for these only (DivideSkip).

How rare a shingle is comes from the whole corpus (see ``blocks``). Documents with
equal shingle sets are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstat.llm.blocks import (RARITY, RARITY_QUESTION, arrow_table, block_count, bucket_count, bucket_key, by_bucket, in_blocks,
                                  known_rarity, rarity_answers, rarity_of, rarity_questions, stored)
from chainstat.llm.components import components
from chainstat.llm.text import mixed, shingle_sets

SHARED, TOGETHER = 75, 100  # link from this share of the union on
CHUNK_SHINGLES = 4_000_000  # a larger group is searched as pairs of chunks of half this size


def least_overlap(n: np.ndarray | int, m: np.ndarray | int) -> np.ndarray | int:
    """The smallest intersection of linked sets of sizes n and m."""
    return -(-(SHARED * (n + m)) // (TOGETHER + SHARED))


def _prefix(size: int) -> int:
    """So many of its rarest shingles a set must examine to share one with every set it links to."""
    return size - int(-(-SHARED * size // TOGETHER)) + 1 if size else 0


def _rarity_questions(buckets: int):
    """Each block's distinct shingles with how many of its documents hold them."""
    def ask(table: pa.Table) -> pa.Table:
        return rarity_questions(table["block"][0].as_py(), list(shingle_sets(table["text"])), buckets)
    return ask


def _signatures(buckets: int):
    """For each document its set's size and digest, and those of its rarest shingles that others hold too."""
    def sign(docs: pa.Table, answers: pa.Table) -> pa.Table:
        known, level = known_rarity(answers)
        sizes, digests, tokens = [], [], []
        for own in shingle_sets(docs["text"]):
            key = bucket_key(own, buckets)
            rank = rarity_of(key, known, level)
            # One order for all documents: by rarity, then by key.
            rarest = np.lexsort((own, key, rank))[:_prefix(len(own))]
            sizes.append(len(own))
            digests.append(own.sum(dtype=np.uint64).tobytes() + mixed(own ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).tobytes())
            tokens.append(own[rarest[rank[rarest] > 0]].tobytes())
        return pa.table({"doc_id": docs["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                         "tokens": pa.array(tokens, pa.binary()),
                         "text": pa.array([t if k else None for t, k in zip(docs["text"].to_pylist(), tokens)], pa.string())})
    return sign


def _token_lists(buckets: int):
    """The documents' tokens dealt out to buckets: for each distinct token of a batch its smallest document, and edges among the batch's own."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(t.as_py(), np.uint64) for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(t) for t in tokens])
            flat = np.concatenate([np.empty(0, np.uint64), *tokens])
            rows = [(b, flat[at].tobytes(), ids[at].tobytes()) for b, at in by_bucket(flat, buckets)]
            yield from arrow_table(rows, ("bucket", pa.int32()), ("tokens", pa.binary()), ("ids", pa.binary())).to_batches()
    return deal


def _leaders(table: pa.Table) -> pa.Table:
    """An edge from each document to the smallest one that shares a token with it."""
    tokens = np.concatenate([np.frombuffer(t.as_py(), np.uint64) for t in table["tokens"]])
    ids = np.concatenate([np.frombuffer(t.as_py(), np.int64) for t in table["ids"]])
    order = np.lexsort((ids, tokens))
    tokens, ids = tokens[order], ids[order]
    first = np.r_[True, tokens[1:] != tokens[:-1]]
    leader = ids[np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
    edges = np.unique(np.stack([ids, leader])[:, ids != leader], axis=1)
    return pa.table({"node": pa.array(edges[0]), "other": pa.array(edges[1])})


class SetIndex:
    """Inverted lists over the shingle sets of one group, from which linked documents are taken out as they are found."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        self.tokens, at = np.unique(np.concatenate(sets), return_inverse=True)
        self.ends = np.cumsum(self.sizes)
        self.of = [at[e - n:e] for n, e in zip(self.sizes, self.ends)]  # each set as positions of its tokens
        self.open = np.ones(len(sets), bool)
        self._build()

    def _build(self) -> None:
        rows = np.flatnonzero(self.open)
        flat = np.concatenate([np.empty(0, np.int64), *(self.of[r] for r in rows)])
        owner = np.repeat(rows, self.sizes[rows])
        order = np.argsort(flat, kind="stable")
        self.lists = owner[order]
        self.start = np.searchsorted(flat[order], np.arange(len(self.tokens) + 1))
        self.built = len(rows)

    def linked(self, query: int) -> np.ndarray:
        """The open documents that link to one document."""
        own, n = self.of[query], len(self.of[query])
        length = self.start[own + 1] - self.start[own]
        needed = int(least_overlap(n, -(-SHARED * n // TOGETHER)))
        order = np.argsort(length, kind="stable")
        longest = max(1, int(length.max()))
        skipped = min(needed - 1, int(needed / (0.01 * np.log2(longest) + 1)))  # the long lists
        short, long = order[:n - skipped], order[n - skipped:]
        width = length[short]
        where = np.repeat(self.start[own[short]] - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum())
        count = np.bincount(self.lists[where], minlength=len(self.sets))
        found = np.flatnonzero((count >= needed - skipped) & self.open)
        found = found[(TOGETHER * self.sizes[found] >= SHARED * n) & (SHARED * self.sizes[found] <= TOGETHER * n)]
        overlap = count[found]
        for token in own[long]:
            if not len(found):
                break
            inverted = self.lists[self.start[token]:self.start[token + 1]]
            if len(inverted):
                at = np.minimum(np.searchsorted(inverted, found), len(inverted) - 1)
                overlap += inverted[at] == found
        return found[overlap >= least_overlap(n, self.sizes[found])]

    def groups(self) -> np.ndarray:
        """For each document the first one that it reaches by links."""
        label = np.arange(len(self.sets))
        for seed in range(len(self.sets)):
            if not self.open[seed]:
                continue
            self.open[seed] = False
            waiting = [seed]
            while waiting:
                found = self.linked(waiting.pop())
                self.open[found] = False
                label[found] = seed
                waiting += found.tolist()
                if (left := int(self.open.sum())) < self.built // 2:
                    if not left:
                        return label
                    self._build()
        return label


def _links(table: pa.Table) -> pa.Table:
    """An edge from each document of a group, or of two chunks of one, to the smallest one it reaches by links."""
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    ids = table["doc_id"].to_numpy()[order]
    label = SetIndex([s for s in shingle_sets(table["text"].take(pa.array(order)))]).groups()
    other = label != np.arange(len(label))
    return pa.table({"node": pa.array(ids[other]), "other": pa.array(ids[label[other]])})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest id that a document reaches by links, itself included.

    Texts with fewer than five words have one shingle, their word sequence; null, empty and
    blank texts have none and link to nothing. Rows that repeat an id are one document that links
    to whatever one of them links to, with the largest of their shingle counts. Rows with a null id
    give one row each, without a component.
    """
    blocks = block_count(docs)
    buckets = bucket_count(blocks)
    blocked = in_blocks(docs, blocks, id_column, text_column)
    answers = (blocked.groupBy("block").applyInArrow(_rarity_questions(buckets), RARITY_QUESTION)
               .groupBy("bucket").applyInArrow(rarity_answers, RARITY))
    signed = stored(blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _signatures(buckets), "doc_id long, n_shingles long, digest binary, tokens binary, text string"), "signatures")

    # Equal sets link; the one with the smallest id stands for all.
    whole = signed.where("n_shingles > 0 and doc_id is not null")
    same = whole.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = stored(whole.select("doc_id", "digest", "n_shingles").join(same, ["digest", "n_shingles"]).where("doc_id != first")
                    .select(F.col("doc_id").alias("node"), F.col("first").alias("other")), "equal-sets")
    single = whole.where("length(tokens) > 0").join(copies.select(F.col("node").alias("doc_id")), "doc_id", "left_anti")
    edges = (single.select("doc_id", "tokens").mapInArrow(_token_lists(buckets), "bucket int, tokens binary, ids binary")
             .groupBy("bucket").applyInArrow(_leaders, "node long, other long"))
    members = components(edges)

    sized = members.join(single.select("doc_id", "n_shingles"), members["node"] == single["doc_id"]).groupBy("component").agg(F.sum("n_shingles").alias("total"))
    large = sized.where(F.col("total") > CHUNK_SHINGLES).select("component", F.ceil(2 * F.col("total") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    texts = single.join(members, members["node"] == single["doc_id"]).select("component", "doc_id", "text")
    # Every two chunks of a large group meet in one task, so no link is missed.
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    spread = (texts.join(large, "component", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
              .withColumn("own", own).withColumn("other", F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .withColumn("other", F.explode("other")).where("chunks <= 2 and other = 0 or chunks > 2 and own != other"))
    pair = F.when(F.col("chunks") <= 2, F.lit(0)).otherwise(F.least("own", "other") * F.col("chunks") + F.greatest("own", "other"))
    links = (spread.select("component", pair.alias("pair"), "doc_id", "text").groupBy("component", "pair")
             .applyInArrow(_links, "node long, other long"))
    linked = components(links.unionAll(copies))
    rows = signed.groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("row")).agg(F.max("n_shingles").alias("n_shingles"))
    return rows.join(linked, rows["doc_id"] == linked["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of linked documents the one with the smallest id. Rows with a null id stay."""
    found = stored(near_duplicates(docs, id_column, text_column).where("doc_id != component_id").select(F.col("doc_id").alias("_id")), "near-duplicates")
    return docs.join(found, F.col(id_column).cast("long") == F.col("_id"), "left_anti")
