"""Documents in blocks that ask keyed questions of the whole corpus.

Corpus-wide statistics (how often does this shingle, word or phrase occur?) are
answered without a row for each occurrence: a block of documents packs its keys
into one array for each bucket of the key space, a task for each bucket answers
from the arrays of all blocks, and the answers go back to the blocks. Arrays hold
distinct keys of a block, so a key that many documents share arrives once from
each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstat.session import scratch_path

ROWS_A_BLOCK = 1000
BLOCKS_A_BUCKET = 8
RARITY_QUESTION = "bucket int, block int, keys binary, counts binary"
RARITY = "block int, bucket int, keys binary, levels binary"


def block_count(docs: DataFrame) -> int:
    """Blocks for a table: about a thousand documents each, at any size."""
    return docs.count() // ROWS_A_BLOCK + 1


def bucket_count(blocks: int) -> int:
    """Buckets of the key space: each gets about as many keys as eight blocks hold."""
    return blocks // BLOCKS_A_BUCKET + 12


def in_blocks(docs: DataFrame, blocks: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns block, doc_id and text. Rows that share an id share a block; a null text is empty."""
    return docs.select(
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(blocks)).cast("int").alias("block"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Deal 64-bit keys out to buckets by their upper half: (bucket, positions of its keys in order)."""
    bucket = _bucket_of(keys, buckets).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        yield b, order[edges[b]:edges[b + 1]]


def arrow_table(rows: list[tuple], *columns: tuple[str, pa.DataType]) -> pa.Table:
    """An Arrow table of rows, which may be none."""
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.table({name: pa.array(v, kind) for (name, kind), v in zip(columns, values)})


def rarity_questions(block: int, sets: list[np.ndarray], buckets: int) -> pa.Table:
    """A block's distinct keys, 32 bits of each beside the bucket, with how many of its documents hold them.

    ``sets`` has the distinct keys of each document. Two keys that agree in bucket and 32 bits
    count as one, which can only make them look less rare.
    """
    keys, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
    rows = [(b, block, keys[at].astype(np.uint32).tobytes(), np.minimum(counts[at], 255).astype(np.uint8).tobytes())
            for b, at in by_bucket(keys, buckets)]
    return arrow_table(rows, ("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()))


def rarity_answers(table: pa.Table) -> pa.Table:
    """For each block those of its keys that more than one document holds, with the binary logarithm of their number."""
    keys = [np.frombuffer(k.as_py(), np.uint32) for k in table["keys"]]
    counts = np.concatenate([np.frombuffer(c.as_py(), np.uint8) for c in table["counts"]])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, counts, len(distinct))
    level = np.ceil(np.log2(np.maximum(total, 1))).astype(np.uint8)[at]
    rows, start = [], 0
    for block, own in zip(table["block"].to_pylist(), keys):
        mine = level[start:start + len(own)]
        start += len(own)
        common = mine > 0
        rows.append((block, table["bucket"][0].as_py(), own[common].tobytes(), mine[common].tobytes()))
    return arrow_table(rows, ("block", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("levels", pa.binary()))


def bucket_key(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The part of each key that questions carry: its bucket and its lower 32 bits."""
    return _bucket_of(keys, buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def known_rarity(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's answers as sorted bucket keys and their levels."""
    parts = [(np.uint64(b) << np.uint64(32) | np.frombuffer(k, np.uint32).astype(np.uint64), np.frombuffer(v, np.uint8))
             for b, k, v in zip(*(answers[c].to_pylist() for c in ("bucket", "keys", "levels")))]
    known = np.concatenate([np.empty(0, np.uint64), *(k for k, _ in parts)])
    order = np.argsort(known)
    return known[order], np.concatenate([np.empty(0, np.uint8), *(v for _, v in parts)])[order]


def rarity_of(key: np.ndarray, known: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The level of each bucket key; 0 for one that a single document holds."""
    if not len(known):
        return np.zeros(len(key), np.uint8)
    at = np.minimum(np.searchsorted(known, key), len(known) - 1)
    return np.where(known[at] == key, level[at], 0)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new folder under the shared checkpoint folder and read it back, which cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex[:6]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
