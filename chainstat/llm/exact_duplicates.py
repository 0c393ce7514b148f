"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Distinct blocks are sorted and numbered;
then adjacent pairs of numbers are sorted and numbered in turn, until each text has
one number. Two texts of as many levels have the same number exactly when they are
equal: numbers stand for content, not for hashes, so nothing can collide. Everything
is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstat.llm.blocks import stored

BLOCK_BYTES = 8192


def _numbered(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Number distinct rows in sorted order. The rows of a partition and their order are fixed, so a task run again gives the same numbers."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def name_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns doc_id, text_sha256, level, name and copies; equal (level, name) means equal texts.

    A null text counts as empty. Rows that repeat both id and text are one document and copies
    counts them; rows that repeat only the id are documents of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    cut = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length("bytes") - 1, F.lit(0)) / BLOCK_BYTES).cast("int")),
                      lambda i: F.substring(F.col("bytes"), i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    blocks = (docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("bytes"))
              .select("doc_id", F.sha2("bytes", 256).alias("text_sha256"), cut.alias("cut"))
              .select("doc_id", "text_sha256", F.size("cut").alias("parts"), F.posexplode("cut").alias("place", "block"))
              .withColumns({"copies": F.lit(1).cast("long"), "mark": F.xxhash64("block")}))
    # Each distinct block moves once, to be sorted and numbered. Texts find its number by a short mark;
    # distinct blocks that share a mark are numbered again, below zero, and found by their content.
    names = stored(_numbered(blocks.groupBy("mark", "block").agg(F.lit(0)), ["mark", "block"]).select("mark", "name"), "block-names")
    shared = names.groupBy("mark").count().where("count > 1").select("mark")
    part = ["doc_id", "text_sha256", "parts", "place", "copies", "name"]
    if shared.isEmpty():
        level = blocks.drop("block").join(names, "mark").select(*part)
    else:
        unclear = blocks.join(shared, "mark")
        again = stored(_numbered(unclear.select("mark", "block").distinct(), ["mark", "block"]).withColumn("name", -2 - F.col("name")), "shared-marks")
        level = (blocks.drop("block").join(names.join(shared, "mark", "left_anti"), "mark").select(*part)
                 .unionByName(unclear.join(again, ["mark", "block"]).select(*part)))
    level = stored(level, "block-places")

    named, depth = level.where("parts = 1").withColumn("level", F.lit(0)), 0
    key = ["doc_id", "text_sha256", "parts"]
    even = F.col("place") % 2 == 0
    while not (rest := level.where("parts > 1")).isEmpty():
        depth += 1
        pairs = stored(
            rest.groupBy(*key, F.floor(F.col("place") / 2).cast("int").alias("place"))
            .agg(F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right"),
                 F.sum(F.when(even, F.col("copies")).otherwise(0)).alias("copies"))
            .withColumns({"right": F.coalesce("right", F.lit(-1)), "parts": F.ceil(F.col("parts") / 2).cast("int")}), "pairs")
        names = stored(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        level = stored(pairs.join(names, ["left", "right"]).select(*part), "pair-places")
        named = named.unionByName(level.where("parts = 1").withColumn("level", F.lit(depth)))
    return named.groupBy("doc_id", "text_sha256", "level", "name").agg(F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id.

    One row for each document: doc_id, keep_id, group_size (in rows), kept, text_sha256, copies
    (rows that repeat both id and text). A null id counts as the smallest.
    """
    named = name_texts(docs, id_column, text_column)
    group = ["level", "name"]
    kept = named.groupBy(*group).agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return named.join(kept, group).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "copies")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    found = stored(exact_duplicates(docs, id_column, text_column).where("not kept or copies > 1")
                   .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"), "kept"), "duplicates")
    same = F.col(id_column).cast("long").eqNullSafe(F.col("_id")) & (
        F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256) == F.col("_sha256"))
    single = docs.join(found, same, "left_anti")
    repeated = found.where("kept")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, same).dropDuplicates(["_id", "_sha256"]).select(*(docs[c] for c in docs.columns)))
