"""Connected components of a graph given as edges between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstat.llm.blocks import stored


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Edges as (node, other) with the larger id first, each once."""
    return (edges.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest id of its component, for every id that has an edge.

    Alternating star contraction: each step links a node's neighbours to the smallest of
    them, first for larger neighbours, then for smaller ones, until all edges lead to the
    smallest id. Edges never grow in number, and minima are taken before any row moves.
    """
    edges = stored(_toward_smallest(edges.select("node", "other")), "edges")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("least"))
        large = _toward_smallest(both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")))
        large = stored(large, "large-star")
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("other")),
                                                                     F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("e")).select("e.*")
        edges = stored(_toward_smallest(small), "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            ends = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            return edges.select("node", F.col("other").alias("component")).unionAll(ends)
        before = now
