"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder), where ``docs`` is what the
stage before it kept and ``folder`` holds the other tables it needs.
``run`` applies them in order, writing each result as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareline.llm import decontaminate, near_duplicates, packing, perplexity, secrets
from fareline.llm.jobs import vocabulary_file
from fareline.sources.warehouse import Warehouse, shared_folder


#: Documents sent to a Python worker at a time.  Spark's default of 10,000 is meant for short rows, and texts are long.
DOCUMENTS_AT_ONCE = 1000


def _with_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_ONCE)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are unlike any trusted text of their language."""
    _with_small_batches(spark)
    return perplexity.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    _with_small_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    _with_small_batches(spark)
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the texts."""
    _with_small_batches(spark)
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and places them, with their token ids, in sequences of 1024 tokens."""
    _with_small_batches(spark)
    return packing.packed_documents(spark, docs, vocabulary_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_copy),
    ("benchmark text", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    folder = sf_dir.rstrip("/")
    store = Warehouse(spark, f"{shared_folder(spark)}/pipeline/{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = store.write(stage(spark, docs, folder), f"stage-{i}")
    return docs
