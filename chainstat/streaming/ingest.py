"""Streaming load of arriving snapshot rows into the append-only raw table.

Each run (``trigger(availableNow=True)``) processes only files that arrived
since the last run; progress lives in the checkpoint. Every micro-batch writes
its own ``batch=<id>`` folder of the raw table and of the reject set with
overwrite, so a batch replayed after a crash replaces its own output instead of
appending it twice: stops and restarts lose nothing and duplicate nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstat.sources.raw import is_json

RAW_SCHEMA = "raw_data string, user_name string, file_name string, loaded_at timestamp_ntz"
RAW_COLUMNS = ["raw_data", "user_name", "file_name", "loaded_at"]


def _write_batch(raw_path: str, reject_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes; it is kept for both (recomputed from its files if an executor is lost).
        tagged = batch.select(*RAW_COLUMNS, is_json().alias("_ok")).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            tagged.where("_ok").drop("_ok").write.mode("overwrite").parquet(f"{raw_path}/batch={batch_id}")
            tagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(
                f"{reject_path}/batch={batch_id}")
        finally:
            tagged.unpersist()
    return write


def ingest_new_snapshots(spark: SparkSession, source: str, raw_path: str, reject_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, base_path: str | None = None) -> int:
    """Run one incremental load of everything that arrived under ``source``; return batches run.

    ``source`` is a folder (or a file or glob under ``base_path``) of snapshot
    Parquet files with the raw-table columns.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    stream = reader.parquet(source).select(*RAW_COLUMNS)
    query = (stream.writeStream.foreachBatch(_write_batch(raw_path, reject_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return len(query.recentProgress)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The raw table (or reject set) written by the streaming load."""
    return spark.read.schema(RAW_SCHEMA + ", batch long").parquet(path).select(*RAW_COLUMNS)
