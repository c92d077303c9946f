"""Readers for the text tables in a data directory, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremora.sources import filesystem

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one row per document.

    Text processing is CPU-intensive, so a table too small for one split per core is repartitioned.
    """
    documents_df = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/documents.parquet"
    )
    parallelism = spark.sparkContext.defaultParallelism
    if len(documents_df.inputFiles()) < parallelism:
        fs, path = filesystem.get_filesystem_and_path(
            spark, f"{data_dir}/documents.parquet"
        )
        if fs.getContentSummary(path).getLength() < parallelism * _MIN_SPLIT_BYTES:
            return documents_df.repartition(parallelism)
    return documents_df


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )
