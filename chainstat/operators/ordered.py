"""Running aggregates and ordinals over ordered groups, without one task per group.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one
task; when one competitor or layout holds a large share of the rows, that task
holds it all. Here the order is cut into buckets (for a time order, its day):
each bucket is aggregated (partial aggregation before the shuffle), a window
over the bucket totals of a key gives what came before each bucket (a key has
at most a few thousand days), and a window inside each (key, bucket) gives the
running value within it. The two are joined on (key, bucket), which spreads a
hot key over all of its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` (sum, min or max) of ``value``, up to and including the row or not."""

    name: str
    how: str
    value: Column
    inclusive: bool = True


def running_aggregates(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
                       specs: Sequence[Running]) -> DataFrame:
    """Add each running aggregate of ``specs`` over rows of ``keys`` in ``order``.

    ``bucket`` must be a coarse form of the order: every row of an earlier
    bucket comes before every row of a later one (a day for a time order).
    NULL values are skipped as in SQL aggregates; a running sum with no value
    yet is NULL.
    """
    keys = list(keys)
    cols = df.columns
    for s in specs:
        if s.how not in _AGG:
            raise ValueError(f"unknown running aggregate {s.how!r}")
    d = df.select("*", bucket.alias("_bucket"), *[s.value.alias(f"_v_{s.name}") for s in specs])
    per = d.groupBy(*keys, "_bucket").agg(*[_AGG[s.how](f"_v_{s.name}").alias(f"_b_{s.name}") for s in specs])
    before = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    prior = per.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"),
                       *[_AGG[s.how](f"_b_{s.name}").over(before).alias(f"_p_{s.name}") for s in specs])
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = d.select("*", *[_AGG[s.how](f"_v_{s.name}").over(
        within.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)).alias(f"_l_{s.name}")
        for s in specs])
    cond = F.col("_bucket").eqNullSafe(F.col("_k_bucket"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = local.join(prior, cond)
    out = []
    for s in specs:
        p, l = F.col(f"_p_{s.name}"), F.col(f"_l_{s.name}")
        if s.how == "sum":
            value = F.when(p.isNull() & l.isNull(), F.lit(None)).otherwise(
                F.coalesce(p, F.lit(0)) + F.coalesce(l, F.lit(0)))
        elif s.how == "min":
            value = F.least(p, l)
        else:
            value = F.greatest(p, l)
        out.append(value.alias(s.name))
    return joined.select(*[F.col(c) for c in cols], *out)


def ordinal(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
            name: str = "_seq") -> DataFrame:
    """1-based position of each row within its key in ``order`` (``order`` must be a total order)."""
    return running_aggregates(df, keys, bucket, order, [Running(name, "sum", F.lit(1).cast("bigint"))])


__all__ = ["Running", "running_aggregates", "ordinal"]
