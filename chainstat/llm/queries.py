"""The corpus operators applied to the tables of a folder, one function for each query.

Each function takes a session and a folder that holds ``<table>.parquet`` files and
returns one row for each document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chainstat.llm.alignment import align_tokens
from chainstat.llm.decontamination import find_leaks
from chainstat.llm.exact_duplicates import exact_duplicates as find_exact_duplicates
from chainstat.llm.identifiers import scan_identifiers
from chainstat.llm.language_model import score_documents
from chainstat.llm.lexical_search import search_documents
from chainstat.llm.near_duplicates import near_duplicates as find_near_duplicates
from chainstat.llm.neighbours import nearest_vectors
from chainstat.llm.packing import pack_sequences
from chainstat.llm.repeated_passages import remove_repeats
from chainstat.llm.token_counts import count_tokens
from chainstat.llm.toxicity import score_toxicity, train_toxicity

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each group of equal texts."""
    return find_exact_duplicates(_table(spark, tables_dir, "documents"))


def personal_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document, disguised ones included."""
    return scan_identifiers(_table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from part of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, _table(spark, tables_dir, "labels")))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the word-level vocabulary, and whether they exceed one sequence."""
    return count_tokens(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of one length; a row for each piece."""
    return pack_sequences(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, small edits forgiven; a row for each document and item."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    return remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-likelihood of every document under a recurrent language model and under word counts."""
    return score_documents(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return find_near_duplicates(_table(spark, tables_dir, "documents"))


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one; a row for each of them."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item; a row for each of them."""
    return search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary cover every document."""
    return align_tokens(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
