"""The corpus operators applied to a folder of tables: ``query(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from readflow.llm import (contamination, divergence, language, packing, phrases, positions, private_data, quality, search, simhash,
                          substrings, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return private_data.find_private_data(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return contamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language.identify_languages(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has."""
    return substrings.remove_repeated_passages(_table(spark, folder, "documents"))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited version of it."""
    return phrases.fingerprint_edits(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best documents for every benchmark item."""
    return search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the byte strings that an earlier one has."""
    return positions.remove_repeated_bytes(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.audit_sources(_table(spark, folder, "documents"))
