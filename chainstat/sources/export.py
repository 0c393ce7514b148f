"""Export of extracted page records as CSV (with header) and JSON lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text so that every CSV cell is flat."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (ArrayType, MapType, StructType))
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def export_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each dataset under ``root/<format>/<name>`` and report rows read back per file set."""
    spark = next(iter(tables.values())).sparkSession
    written = []
    for name, df in tables.items():
        csv_path = f"{root.rstrip('/')}/csv/{name}"
        json_path = f"{root.rstrip('/')}/json/{name}"
        # both formats are written from one extraction of the dataset
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _csv_ready(kept).write.mode("overwrite").option("header", True).csv(csv_path)
            kept.write.mode("overwrite").json(json_path)
        finally:
            kept.unpersist()
        written += [(name, "csv", spark.read.option("header", True).csv(csv_path)),
                    (name, "json", spark.read.text(json_path))]
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(n).alias("dataset"), F.lit(fmt).alias("format"), "rows")
             for n, fmt, df in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
