"""Keep-one-per-key and survivor selection.

``keep_one`` filters ``row_number() == 1``; Spark plans that as a
``WindowGroupLimit`` that already keeps one row per key and partition before
the shuffle, so a hot key does not pour all of its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key in the given total order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def survivor(df: DataFrame, keys: Sequence[str], attrs: Sequence[str], card_col: str = "scorecard_id",
             date_col: str = "start_date", tie: Sequence[Column] = (), cards: Column | None = None) -> DataFrame:
    """Per key, the attribute variant seen on the most cards, then the latest date.

    Aggregates to one row per variant first (partial aggregation before the
    shuffle), so the window only sees a handful of variants per key. ``cards`` is an
    aggregate that counts a variant's cards where rows are already summed up.
    """
    variants = (df.groupBy(*keys, *attrs)
                .agg((F.count_distinct(card_col) if cards is None else cards).alias("_cards"), F.max(date_col).alias("_last")))
    order = [F.col("_cards").desc(), F.col("_last").desc_nulls_last(), *tie,
             *[F.col(a).asc_nulls_last() for a in attrs]]
    return keep_one(variants, keys, order)
