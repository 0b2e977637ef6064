"""The text operators applied to stored tables: each job takes ``(spark, tables_dir)``.

``documents`` has columns ``doc_id, text, lang, source, n_chars``; ``labels`` has ``doc_id, quality, toxic``;
``benchmark`` has ``item_id, text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idlespan.llm import (
    decontamination, jaccard_join, line_quality, mixing, packing, repeated_passages, resampling, token_files, toxicity, winnowing)
from idlespan.sources.tables import read_table


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close each document's fingerprint is to that of an edited copy and of the next document."""
    return winnowing.edited_likeness(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    return token_files.tokenized_documents(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mixed_sizes(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    return line_quality.quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document once passages that occur earlier are removed."""
    return repeated_passages.without_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts; the others with their scores."""
    return resampling.resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
