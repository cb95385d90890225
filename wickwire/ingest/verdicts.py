"""Validation and deduplication helpers shared by price and news messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when

from wickwire.sources.schemas import MAX_LENGTH


def is_ok() -> Column:
    return col("verdict") == "ok"


def has_valid_length(column: str, shortest: int = 1) -> Column:
    """Check that a string is non-null with a length between `shortest` and the warehouse limit. Never returns null."""
    return col(column).isNotNull() & length(column).between(
        shortest, MAX_LENGTH[column]
    )


def with_verdict(
    df: DataFrame, verdict: Column, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Add `verdict`, keeping the typed `columns` for valid messages and the raw payload for rejected ones."""
    return df.withColumn("verdict", verdict).select(
        "msg_id",
        "sent_at",
        *keep,
        "verdict",
        when(~is_ok(), col("payload")).alias("payload"),
        *(when(is_ok(), col(column)).alias(column) for column in columns),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(is_ok()).drop("verdict", "payload")


def refused(decoded: DataFrame) -> DataFrame:
    """Return the distinct rejected messages with their payload and rejection reason."""
    return (
        decoded.filter(~is_ok())
        .select("msg_id", "sent_at", col("verdict").alias("reason"), "payload")
        .distinct()
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per `msg_id`. Redeliveries are identical, so it does not matter which is kept."""
    return messages.dropDuplicates(["msg_id"])
