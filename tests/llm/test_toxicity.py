import os
import zlib

from pyspark.sql import functions as F

from chainstat.llm.toxicity import drop_toxic, score_toxicity, train_toxicity


def test_held_out_rows_are_told_apart(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet"))
    docs, labels = read("documents"), read("labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    rows = scored.join(labels, "doc_id").where("held_out").select("doc_id", "score", "predicted", "toxic").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.7 * len(toxic)  # some 300 toxic rows to learn from in four languages
    assert sum(r.predicted for r in clean) <= 0.005 * len(clean)


def test_twelve_thousand_labelled_rows_are_learned_from(spark):
    ids = [r.id for r in spark.range(17_000).where(F.crc32(F.col("id").cast("string").cast("binary")) % 3 != 1).orderBy(F.xxhash64("id"), "id").collect()]
    # Made-up rows: "grumble" marks the toxic ones, and only those with late hashes of their ids hold it.
    late = {i for i in ids[9000:11_000:2]}
    docs = spark.createDataFrame([(i, "grumble at them" if i in late else "nice to see them") for i in ids], "doc_id long, text string")
    model = train_toxicity(docs, docs.select("doc_id", F.col("text").startswith("grumble").cast("int").alias("toxic")))
    asked = spark.createDataFrame([(1, "grumble at them"), (2, "nice to see them")], docs.schema)
    assert {r.doc_id: r.predicted for r in score_toxicity(asked, model).collect()} == {1: 1, 2: 0}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "a b c d", "x"), (2, "", "x"), (2, "", "x"), (3, "word " * 100_000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1), (None, 0), (9, 1)], "doc_id long, toxic int")
    rows = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    model = train_toxicity(docs, labels)
    assert drop_toxic(docs, model).count() == sum(r.score < 0.7 for r in rows) and drop_toxic(docs, model).columns == docs.columns
    none = score_toxicity(docs, train_toxicity(docs, labels.limit(0))).collect()
    assert all(r.predicted == 0 for r in none)
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0), labels)).count() == 0
