"""Stroke counts corrected after a scorecard was first saved.

The warehouse keeps each card's first load; this job reads the later states of a card as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainstat.functions import iso_utc
from chainstat.plans.staging import parse_documents


def _strokes(scores: str, entry: Column) -> Column:
    """The strokes of an entry in a state: those of its first mention, none if it is absent."""
    found = F.get(F.filter(scores, lambda e: e["id"] == entry), 0)
    return F.coalesce(found["strokes"], F.array().cast("array<int>"))


def card_states(raw: DataFrame) -> DataFrame:
    """The strokes of each card at each of its update times, with the first load of that state.

    Of several documents with one update time the greatest version counts, then the latest load, then the greatest text.
    """
    docs = parse_documents(raw)
    none = F.array().cast("array<struct<id: string, strokes: array<int>>>")
    scores = F.transform(F.filter("doc.entries", lambda e: e["objectId"].isNotNull()), lambda e: F.struct(
        e["objectId"].alias("id"), F.transform(e["holeScores"], lambda s: s["strokes"]).alias("strokes")))
    return (docs.select("scorecard_id", iso_utc(F.col("doc.updatedAt")).alias("updated_at"), "loaded_at",
                        F.struct(F.col("doc.version"), "loaded_at", "raw_data").alias("rank"),
                        F.coalesce(scores, none).alias("scores"))
            .groupBy("scorecard_id", "updated_at")
            .agg(F.max_by("scores", "rank").alias("scores"), F.min("loaded_at").alias("loaded_at")))


def score_corrections(raw: DataFrame) -> DataFrame:
    """One row per hole score that differs from the state of the card before it.

    ``old_strokes`` or ``new_strokes`` is NULL where that state lacks the entry or the hole.
    """
    order = Window.partitionBy("scorecard_id").orderBy(F.col("updated_at").asc_nulls_first())
    changed = (card_states(raw).withColumn("before", F.lag("scores").over(order))
               .where(F.col("before").isNotNull() & (F.col("before") != F.col("scores"))))
    ids = F.array_distinct(F.transform(F.concat("before", "scores"), lambda e: e["id"]))
    entries = changed.select("*", F.explode(ids).alias("entry_id"))
    pairs = F.arrays_zip(_strokes("before", F.col("entry_id")).alias("old"), _strokes("scores", F.col("entry_id")).alias("new"))
    holes = entries.select("scorecard_id", "entry_id", "updated_at", "loaded_at", F.posexplode(pairs).alias("place", "pair"))
    return holes.where(~F.col("pair")["old"].eqNullSafe(F.col("pair")["new"])).select(
        "scorecard_id", "entry_id", (F.col("place") + 1).alias("hole_number"), "updated_at", "loaded_at",
        F.col("pair")["old"].alias("old_strokes"), F.col("pair")["new"].alias("new_strokes"))


__all__ = ["card_states", "score_corrections"]
