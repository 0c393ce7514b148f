"""Vectors nearest to query vectors by inner product, found on a neighbour graph.

The graph links every distinct vector with others of similar direction. Its first links
come from groups of vectors around random ones. NN-descent then improves them: vectors that
are linked with the same one are introduced to each other, and each keeps its best links,
until few links change.

A search starts at the best of a fixed number of entry vectors, some of them the longest. It
follows the links of the best vectors found so far until all of these have been followed. All
searches take each step together, as one join with the graph. What they end with is scored
again on the original vectors.

Tasks work on directions rounded to one byte for each component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainstat.llm.blocks import stored
from chainstat.llm.text import text_bytes

LINKS = 32  # of each vector
GROUPINGS = 3  # ways in which vectors are grouped for their first links
GROUP_ROWS = 6000  # vectors in a group on average; one twice as large is split
MOST_GROUPS = 1024  # in each way
CROWD = 256  # vectors introduced to each other at once, at most about this many
FEW_CHANGES = 0.08  # the graph is done when a smaller share of its links is new
MOST_ROUNDS = 12
ENTRIES = 1024
FIRST = 32  # entries that a search starts from
BEAM = 128  # best vectors that a search keeps
LINK = "node long, other long, score float"


def directions(codes: pa.Array) -> np.ndarray:
    """Unit vectors from their one-byte components."""
    data, offsets = text_bytes(codes)
    n = len(offsets) - 1
    rows = data.view(np.int8).reshape(n, len(data) // max(1, n)).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as their length and one byte for each component."""
    for batch in batches:
        rows = np.array(batch.column(1).to_pylist(), np.float64).reshape(batch.num_rows, -1)
        largest = np.abs(rows).max(axis=1, initial=0, keepdims=True)
        largest[largest == 0] = 1
        codes = np.rint(rows / largest * 127).astype(np.int8)
        length = np.linalg.norm(rows / largest, axis=1) * largest[:, 0]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), pa.array([c.tobytes() for c in codes], pa.binary())], names=["node", "length", "code"])


def best_links(links: DataFrame, k: int) -> DataFrame:
    """The ``k`` links of each node with the highest score; a link known before isn't fresh."""
    order = Window.partitionBy("node").orderBy(F.col("score").desc(), "other")
    each = links.repartition("node").groupBy("node", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def top_of_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each row, in any order."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.empty((len(scores), 0), np.int64)


def _group_links(table: pa.Table) -> pa.Table:
    """Links from each vector of a group to its nearest in the group."""
    node, x = table["node"].to_numpy(), directions(table["code"])
    found = []
    for i in range(0, len(x), 1000):
        scores = x[i:i + 1000] @ x.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -2
        top = top_of_rows(scores, min(LINKS, len(x) - 1))
        found.append((np.repeat(node[i:i + 1000], top.shape[1]), node[top].ravel(), np.take_along_axis(scores, top, 1).ravel()))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "other", "score"])


def first_links(codes: DataFrame, count: int) -> DataFrame:
    """Links within groups: each vector joins the nearest of some random vectors, in several ways."""
    groups = min(MOST_GROUPS, count // GROUP_ROWS + 1)
    centres = codes.orderBy(F.xxhash64("node"), "node").limit(GROUPINGS * groups).select("code").collect()
    shared = codes.sparkSession.sparkContext.broadcast([bytes(r.code) for r in centres])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = directions(pa.array(shared.value, pa.binary()))
        for batch in batches:
            x = directions(batch.column(1))
            for first in range(0, len(centres), groups):
                nearest = (x @ centres[first:first + groups].T).argmax(axis=1) + first
                yield pa.RecordBatch.from_arrays([pa.array(nearest), *batch.columns], names=["group", "node", "code"])

    placed = stored(codes.select("node", "code").mapInArrow(grouped, "group long, node long, code binary"), "groups")
    sizes = placed.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / (2 * GROUP_ROWS)).alias("parts"))  # at most GROUPINGS * MOST_GROUPS rows
    part = F.pmod(F.xxhash64("node"), "parts").alias("part")
    return (placed.join(F.broadcast(sizes), "group").select("group", part, "node", "code").groupBy("group", "part")
            .applyInArrow(_group_links, LINK).withColumn("fresh", F.lit(True)))


def _introductions(table: pa.Table) -> pa.Table:
    """Links between vectors that share a host, where they beat the worst link that a vector has."""
    host, part, node, fresh, least = (table[c].to_numpy() for c in ("host", "part", "guest", "fresh", "least"))
    order = np.lexsort((~fresh, node, part, host))
    same = (host[order[1:]] == host[order[:-1]]) & (part[order[1:]] == part[order[:-1]])
    order = order[np.r_[True, ~(same & (node[order[1:]] == node[order[:-1]]))]]
    x, host, part, node, fresh, least = directions(table["code"])[order], host[order], part[order], node[order], fresh[order], least[order]
    edges = np.flatnonzero(np.r_[True, (host[1:] != host[:-1]) | (part[1:] != part[:-1]), True])
    found = []
    for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
        new = fresh[i:j]
        if new.any():
            scores = x[i:j] @ x[i:j].T
            np.fill_diagonal(scores, -2)
            left, right = np.nonzero((scores > least[i:j, None]) & (new[:, None] | new))
            found.append((node[i + left], node[i + right], scores[left, right]))
    node, other, score = map(np.concatenate, zip(*found)) if found else (node[:0], node[:0], least[:0])
    order = np.lexsort((other, -score, node))
    order = order[np.r_[True, (node[order[1:]] != node[order[:-1]]) | (other[order[1:]] != other[order[:-1]])]] if len(order) else order
    order = order[np.arange(len(order)) - np.searchsorted(node[order], node[order]) < LINKS]
    return pa.table([pa.array(node[order]), pa.array(other[order]), pa.array(score[order].astype(np.float32))], names=["node", "other", "score"])


def both_ways(links: DataFrame) -> DataFrame:
    """Every link seen from either end."""
    return links.select("node", "other", "score", "fresh").unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other"), "score", "fresh"))


def introduced(codes: DataFrame, links: DataFrame, count: int) -> DataFrame:
    """New links between vectors that are linked with the same one, their host.

    The guests of a host with very many are dealt out to crowds, so all links serve and no task gets all of them.
    """
    guests = both_ways(links).select(F.col("node").alias("host"), F.col("other").alias("guest"), "fresh")
    crowds = guests.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / CROWD).alias("crowds")).where("crowds > 1")
    least = links.groupBy("node").agg(F.when(F.count(F.lit(1)) >= LINKS, F.min("score")).otherwise(F.lit(-2)).cast("float").alias("least"))
    known = codes.join(least, "node").select(F.col("node").alias("guest"), "least", "code")
    part = F.pmod(F.xxhash64("guest"), F.coalesce("crowds", F.lit(1))).alias("part")
    rows = guests.join(crowds, "host", "left").select("host", part, "guest", "fresh").join(known, "guest")
    block = F.pmod(F.xxhash64("host", "part"), F.lit(count // 500 + 1))
    return rows.withColumn("block", block).groupBy("block").applyInArrow(_introductions, LINK).withColumn("fresh", F.lit(True))


def neighbour_graph(codes: DataFrame) -> DataFrame:
    """The best links of every vector (node, length, code): node, other, score, fresh."""
    count = codes.count()
    links = stored(best_links(first_links(codes, count), LINKS), "links")
    for _ in range(MOST_ROUNDS):
        old = links.withColumn("fresh", F.lit(False))
        links = stored(best_links(old.unionAll(introduced(codes, links, count)), LINKS), "links")
        if (links.agg(F.avg(F.col("fresh").cast("int"))).first()[0] or 0) < FEW_CHANGES:
            break
    return links


def _packed(table: pa.Table) -> pa.Table:
    """One row for each vector with what a search needs to know of those linked with it."""
    table = table.sort_by("node")
    node = table["node"].to_numpy()
    edges = np.flatnonzero(np.r_[True, node[1:] != node[:-1], True])
    data, offsets = text_bytes(table["code"])
    other, length = table["other"].to_numpy(), table["length"].to_numpy()
    cut = lambda values: pa.array([values[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:])], pa.binary())
    codes = pa.array([data[offsets[i]:offsets[j]].tobytes() for i, j in zip(edges[:-1], edges[1:])], pa.binary())
    return pa.table([pa.array(node[edges[:-1]]), cut(other), cut(length), codes], names=["node", "others", "lengths", "codes"])


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors linked with those that searches have reached, where they still matter to the search."""
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            search, least, code, others, lengths, codes = (batch.column(c)[i:i + 500] for c in range(6))
            data, offsets = text_bytes(others)
            width = np.diff(offsets) // 8
            owner = np.repeat(np.arange(len(width)), width)
            length = np.frombuffer(text_bytes(lengths)[0].tobytes(), np.float64)
            rows = text_bytes(codes)[0].view(np.int8).reshape(len(owner), -1).astype(np.float32)
            score = np.einsum("ij,ij->i", rows, directions(code)[owner]) / np.maximum(np.linalg.norm(rows, axis=1), 1e-9) * length
            near = np.flatnonzero(score > least.to_numpy()[owner])
            yield pa.RecordBatch.from_arrays([pa.array(search.to_numpy()[owner[near]]), pa.array(np.frombuffer(data.tobytes(), np.int64)[near]),
                                              pa.array(score[near].astype(np.float32))], names=["node", "other", "score"])


def search_graph(codes: DataFrame, links: DataFrame, searches: DataFrame) -> DataFrame:
    """The vectors that greedy searches (node, code) end with: node (the search), other, score."""
    spark = codes.sparkSession
    half = ENTRIES // 2
    entries = {r.node: r for order in (F.col("length").desc(), F.xxhash64(F.lit(1), "node")) for r in codes.orderBy(order, "node").limit(half).collect()}
    shared = spark.sparkContext.broadcast([(r.node, r.length, bytes(r.code)) for r in entries.values()])

    def entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not shared.value:
            return
        node, length, code = zip(*shared.value)
        x, node = directions(pa.array(code, pa.binary())) * np.array(length)[:, None], np.array(node)
        for batch in batches:
            scores = directions(batch.column(1)) @ x.T
            top = top_of_rows(scores, FIRST)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), top.shape[1])), pa.array(node[top].ravel()),
                                              pa.array(np.take_along_axis(scores, top, 1).ravel().astype(np.float32))], names=["node", "other", "score"])

    ends = both_ways(links).repartition("node").groupBy("node", "other").agg(F.max("score").alias("score"), F.lit(True).alias("fresh"))
    ends = best_links(ends, 2 * LINKS).join(codes.select(F.col("node").alias("other"), "length", "code"), "other")
    block = F.pmod(F.xxhash64("node"), F.lit(codes.count() // 1000 + 1))
    near = stored(ends.select(block.alias("block"), "node", "other", "length", "code").groupBy("block").applyInArrow(
        _packed, "node long, others binary, lengths binary, codes binary"), "near").withColumnRenamed("node", "reached")

    beam = stored(searches.select("node", "code").mapInArrow(entered, LINK).withColumn("fresh", F.lit(True)), "beam")
    while not beam.where("fresh").isEmpty():
        least = beam.groupBy("node").agg(F.when(F.count(F.lit(1)) >= BEAM, F.min("score")).otherwise(F.lit(float("-inf"))).cast("float").alias("least"))
        steps = (beam.where("fresh").select("node", F.col("other").alias("reached")).join(searches.select("node", "code").join(least, "node"), "node")
                 .join(near, "reached").select("node", "least", "code", "others", "lengths", "codes"))
        found = steps.mapInArrow(_followed, LINK).withColumn("fresh", F.lit(True))
        beam = stored(best_links(beam.withColumn("fresh", F.lit(False)).unionAll(found), BEAM), "beam")
    return beam


def _exact(a: str, b: str) -> Column:
    """The inner product of two vectors in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x)


def usable(rows: DataFrame, size: int) -> DataFrame:
    """The rows whose vector has ``size`` finite components that aren't all 0."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where("id is not null").where((F.size("vector") == size) & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank from 1, vec_id, score.

    The search is approximate, the scores are exact; equal scores stand by ascending id. A query doesn't find the row with
    its own id. Rows without an id or with a vector that is null, zero, of another size than most, or has components
    that are null or not finite take no part. Equal vectors are searched and searched for once, whatever their number.
    """
    rows, asked = (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")) for df in (vectors, queries))
    size = rows.where("size(vector) > 0").agg(F.mode(F.size("vector"), True)).first()[0] or 0
    # Of equal vectors no more than the k + 1 smallest ids can be listed.
    order = Window.partitionBy("vector").orderBy("id")
    ranked = usable(rows, size).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    held = stored(ranked.groupBy("vector").agg(F.min("id").alias("node"), F.array_sort(F.collect_set("id")).alias("ids")), "vectors")
    asked = usable(asked, size)
    searches = stored(asked.groupBy("vector").agg(F.min("id").alias("node")), "searches")
    coded = lambda df, name: stored(df.select("node", "vector").mapInArrow(_coded, "node long, length double, code binary"), name)
    codes = coded(held, "codes")
    found = search_graph(codes, neighbour_graph(codes), coded(searches, "search-codes")).select("node", "other")

    scored = (found.join(searches.withColumnRenamed("vector", "query"), "node")
              .join(held.select(F.col("node").alias("other"), "vector", "ids"), "other").select("node", "ids", _exact("query", "vector").alias("score")))
    first = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.col("score").desc(), "vec_id"))
    listed = scored.select("node", "score", F.explode("ids").alias("vec_id")).withColumn("rank", first("node")).where(F.col("rank") <= k + 1).drop("rank")
    return (asked.join(searches, "vector").select(F.col("id").alias("query_id"), "node").join(listed, "node").where("vec_id != query_id")
            .withColumn("rank", first("query_id")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
