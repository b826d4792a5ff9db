"""Runnable jobs over the text tables of a folder.

Each takes (spark, folder) and returns a DataFrame.  A folder holds
``documents.parquet``, ``labels.parquet``, ``benchmark.parquet``,
``embeddings.parquet`` and ``conversations.parquet``.  Vocabulary files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fareline.llm import (conversations, decontaminate, filter_audit, fingerprints, lattice, manifest, near_duplicates,
                          packing, perplexity, secrets, toxicity, vector_duplicates)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a subword lattice model of the corpus."""
    return lattice.language_model_scores(_table(spark, folder, "documents"), vocabulary_file("piece_bpe_32k.model"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations without their earlier snapshots, rendered as chat text."""
    return conversations.chat_texts(_table(spark, folder, "conversations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of near duplicates and the group they form."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is good enough."""
    return perplexity.document_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxic_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def contaminated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontaminate.contaminated_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates; one of each group is kept."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return packing.packed_documents(spark, _table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.span_digest(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how well they match an edited text and the next document."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes from each source, for every order of the filters."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, and whether altered rows fail them."""
    return manifest.document_manifest(_table(spark, folder, "documents"))
