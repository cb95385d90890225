"""Helpers for corpus-wide operators: build document keys and join per-document results back to the input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from wickwire.llm.batches import sanitize_text
from wickwire.operators.balance import spread
from wickwire.scratch import new_scratch_path, scratch_scope

DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text` for rows with a non-null ID. The hash disambiguates duplicate IDs."""
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    return texts_df.select(
        "doc_id", xxhash64("text").alias("text_hash"), sanitize_text().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_result(
    docs: DataFrame, results_df: DataFrame, name: str
) -> DataFrame:
    """Left-join column `name` from `results_df`, which must have at most one row per `DOCUMENT_KEY`."""
    id_col, hash_col, result_col = (
        unique_column_name(docs, f"found_{column}") for column in [*DOCUMENT_KEY, name]
    )
    join_condition = (col("doc_id") == col(id_col)) & (
        xxhash64("text") == col(hash_col)
    )
    # Results grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    renamed_df = (
        results_df.select(*DOCUMENT_KEY, name)
        .toDF(id_col, hash_col, result_col)
        .hint("shuffle_hash")
    )
    joined_df = docs.join(renamed_df, join_condition, "left")
    return joined_df.withColumn(name, col(result_col)).drop(
        id_col, hash_col, result_col
    )


def run_staged(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a multi-step job's result in shared scratch storage and clean up its intermediate data."""
    result_path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        result_df = compute()
        result_df.write.parquet(result_path)
    return spark.read.schema(result_df.schema).parquet(result_path)
