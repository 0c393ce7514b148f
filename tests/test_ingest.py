"""The streaming load across restarts: files arrive in waves, each run appends only what is new."""

import os

from pyspark.sql import functions as F

from chainstat.streaming import ingest


def test_runs_with_restarts_equal_one_batch_load(spark, tmp_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = spark.read.parquet(f"{tables}/card_loads.parquet")
    landing = f"{tmp_dir}/landing"
    parts = raw.withColumn("_part", F.abs(F.hash("raw_data", "loaded_at")) % 3)
    out, rejects, ckpt = f"{tmp_dir}/raw", f"{tmp_dir}/rejects", f"{tmp_dir}/ckpt"
    for wave in range(3):
        parts.where(F.col("_part") == wave).drop("_part").write.mode("overwrite").parquet(f"{landing}/wave={wave}")
        ingest.ingest_new_snapshots(spark, landing, out, rejects, ckpt)
    # a run with nothing new appends nothing
    ingest.ingest_new_snapshots(spark, landing, out, rejects, ckpt)
    loaded = ingest.read_loaded(spark, out)
    rejected = ingest.read_loaded(spark, rejects)
    ok = F.try_parse_json("raw_data").isNotNull()
    cols = ["raw_data", "user_name", "file_name", "loaded_at"]
    assert loaded.select(*cols).exceptAll(raw.where(ok).select(*cols)).count() == 0
    assert raw.where(ok).select(*cols).exceptAll(loaded.select(*cols)).count() == 0
    assert rejected.count() == raw.where(~ok).count()
    assert loaded.count() + rejected.count() == raw.count()
