"""Ratings that weigh every play against the whole field: player strength and strokes gained.

Both compare what competitors needed with what others needed from the same place, so they take played
holes of finished rounds (``Warehouse.finished``). A hole is a layout's hole number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_PLAYS = 18  # a competitor's effect is drawn toward 0 as if by so many plays at the usual level
TOLERANCE = 0.001  # strokes a hole by which a competitor's effect may be off
HOLE = ["layout_key", "hole_number"]


def _plays(fin: DataFrame) -> DataFrame:
    return fin.select("entry_id", "competitor_id", "layout_key", F.inline("played")).where("competitor_id is not null")


def _on_hole_means(cells: DataFrame, value: str) -> DataFrame:
    """Per competitor, the sum over their plays of how far ``value`` lies above its mean on the hole.

    ``cells`` has one row for each competitor and hole with the number of plays, and ``value`` for one of them.
    """
    means = cells.groupBy(*HOLE).agg((F.sum(F.col("plays") * F.col(value)) / F.sum("plays")).alias("mean"))
    return (cells.join(means, HOLE).groupBy("competitor_id")
            .agg(F.sum(F.col("plays") * (F.col(value) - F.col("mean"))).alias("applied")))


def player_strength(fin: DataFrame, store) -> DataFrame:
    """Expected strokes a hole of every competitor, allowing for how hard the holes they played are.

    Strokes are explained as a level for each hole plus an effect for each competitor, by least squares with
    the effects drawn toward 0. Once the hole levels are taken out, the effects solve a linear system,
    here by conjugate gradients: each step is two aggregations over the plays, already summed for each
    competitor and hole. Steps end when no effect can be off by more than TOLERANCE. ``store`` writes a DataFrame
    under a name and reads it back, which keeps each step's plan short.
    """
    plays = _plays(fin)
    cells = store(plays.groupBy("competitor_id", *HOLE).agg(F.count("*").alias("plays"), F.avg("strokes").alias("strokes")), "cells")
    per_hole = cells.groupBy(*HOLE).agg(F.sum("plays").alias("field"))
    # The system's diagonal: plays, less the share that each competitor has in the hole's own mean.
    diagonal = cells.join(per_hole, HOLE).groupBy("competitor_id").agg(
        (F.sum(F.col("plays") * (1 - F.col("plays") / F.col("field"))) + PRIOR_PLAYS).alias("diagonal"))
    z = F.col("residual") / F.col("diagonal")
    state = store(_on_hole_means(cells, "strokes").withColumnRenamed("applied", "residual").join(diagonal, "competitor_id")
                  .select("competitor_id", "diagonal", "residual", F.lit(0.0).alias("effect"), z.alias("direction")), "effects")
    totals = state.agg(F.sum(F.col("residual") ** 2).alias("size"), F.sum(F.col("residual") * z).alias("scaled")).first()
    # An effect is off by at most the residuals' length over PRIOR_PLAYS.
    while totals.size and math.sqrt(totals.size) > TOLERANCE * PRIOR_PLAYS:
        moved = _on_hole_means(cells.join(state.select("competitor_id", "direction"), "competitor_id"), "direction")
        step = store(state.join(moved, "competitor_id").withColumn("applied", F.col("applied") + PRIOR_PLAYS * F.col("direction")), "steps")
        length = totals.scaled / step.agg(F.sum(F.col("direction") * F.col("applied"))).first()[0]
        step = step.withColumns({"effect": F.col("effect") + length * F.col("direction"), "residual": F.col("residual") - length * F.col("applied")})
        before, totals = totals, step.agg(F.sum(F.col("residual") ** 2).alias("size"), F.sum(F.col("residual") * z).alias("scaled")).first()
        state = step.select("competitor_id", "diagonal", "residual", "effect", (z + totals.scaled / before.scaled * F.col("direction")).alias("direction"))
    own = plays.groupBy("competitor_id").agg(F.count_distinct("entry_id").alias("rounds"), F.count("*").alias("holes"), F.avg("strokes").alias("mean_strokes"))
    usual = cells.agg(F.sum(F.col("plays") * F.col("strokes")) / F.sum("plays")).scalar()
    return own.join(state, "competitor_id").select("competitor_id", "rounds", "holes", "mean_strokes", (usual + F.col("effect")).alias("expected_strokes"))


def _lie(throw: Column) -> Column:
    """Where a throw is made from: the tee of its hole (null) for the first one, else the zone it starts in."""
    return F.when(throw["throw_number"] > 1, throw["throw_from"])


def strokes_gained(fin: DataFrame) -> DataFrame:
    """Strokes that every competitor gains on the field with each type of throw.

    A throw gains what it takes off the strokes that the field still needs, beyond the one it costs. Only holes whose
    throws are recorded in full count. Throws are counted for each competitor, type and pair of lies first,
    so what is joined with the tees' means grows with competitors and holes, not with throws.
    """
    throws = F.col("throws")
    last = F.element_at(throws, -1)
    full = ((F.size(throws) == F.col("strokes")) & (last["throw_to"] == "Basket")
            & F.forall(throws, lambda t: t["throw_to"].isNotNull() & ((t["throw_to"] != "Basket") | (t["throw_number"] == F.col("strokes")))))
    each = F.transform(throws, lambda t, i: F.struct(
        t["throw_type"].alias("throw_type"), _lie(t).alias("lie"), F.get(throws, i + 1)["throw_from"].alias("next_lie"),
        (F.col("strokes") - i).alias("left")))
    rows = _plays(fin).where(full).select("competitor_id", *HOLE, F.inline(each))
    tee = F.col("lie").isNull()
    counted = rows.groupBy("competitor_id", "throw_type", "lie", "next_lie", *[F.when(tee, F.col(c)).alias(c) for c in HOLE]).agg(
        F.count("*").alias("throws"), F.sum("left").alias("left"))
    mean = (F.sum("left") / F.sum("throws")).alias("expected")
    tees = counted.where(tee).groupBy(*HOLE).agg(mean)
    zones = counted.where(~tee).groupBy("lie").agg(mean).agg(F.map_from_entries(F.collect_list(F.struct("lie", "expected")))).scalar()
    known = counted.join(tees, HOLE, "left").withColumn("zones", zones)
    gain = F.coalesce("expected", F.col("zones")[F.col("lie")]) - 1 - F.coalesce(F.col("zones")[F.col("next_lie")], F.lit(0.0))
    return known.withColumn("gain", F.col("throws") * gain).groupBy("competitor_id", "throw_type").agg(
        F.sum("throws").alias("throws"), F.sum("gain").alias("strokes_gained"))
