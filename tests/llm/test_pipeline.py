import os

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left < ids and len(left) > 0.6 * len(ids), name


def test_the_whole_pipeline_packs_what_is_left(spark, data_dir):
    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).collect()
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert packed and max(ends.values()) <= corpus_pipeline.SEQUENCE_TOKENS


def test_odd_and_empty_tables_pass_every_stage(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    schema = "doc_id long, text string, lang string, source string, n_chars long, label int, kept boolean, name string"
    rows = [(i, t, None, "s", None, 1, None, "n") for i, t in [(1, None), (2, ""), (None, "a b c"), (None, None), (3, "a b c"), (3, "a b c"), (4, "w " * 50_000)]]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for name, stage in STAGES:
            docs = stage(spark, docs, tables)
            docs.collect()
