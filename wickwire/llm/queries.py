"""Run the operators with production settings on a directory of `documents`, `labels` and `benchmark` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from wickwire.llm.byte_pairs import BytePairCodec, with_round_trip
from wickwire.llm.corpus import read_documents
from wickwire.llm.decontamination import with_contamination
from wickwire.llm.languages import fit_languages, with_language
from wickwire.llm.line_dedup import remove_repeated_runs
from wickwire.llm.near_duplicates import near_duplicate_groups
from wickwire.llm.token_files import TextEncoder, read_token_files, write_token_files
from wickwire.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from wickwire.llm.training import is_held_out
from wickwire.llm.unigram_counts import UnigramCounter, with_token_counts
from wickwire.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2
TOXIC_FROM = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = TextEncoder.load(spark, TOKENIZER_FILE)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, END_ID
    )
    stored = read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% similarity and flag the document to keep in each group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), percent=85)
    return groups.drop("text_hash").withColumn(
        "kept", col("doc_id") == col("component_id")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    counter = UnigramCounter.load(spark, PIECE_FILE)
    return with_token_counts(read_documents(spark, data_dir), counter).select(
        "doc_id", "n_tokens"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each text and the removed byte ranges."""
    return remove_repeated_runs(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and match positions."""
    annotated = with_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        "matches",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    model = fit_languages(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    scored = with_language(read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    round_tripped = with_round_trip(
        read_documents(spark, data_dir),
        BytePairCodec.load(spark, RANK_FILE),
        packed=True,
    )
    return round_tripped.select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scored = with_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir), "score"
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
