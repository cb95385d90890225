"""Streams of valid messages, and deduplication by key across micro-batches.

There are too many bars to keep in Spark's state store indefinitely. Their key includes a timestamp, so they are looked
up in just that time range of a table. URLs have no timestamp, so they are kept in the state store for point lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by, struct

from wickwire.functions.columns import alias_columns
from wickwire.ingest.news_messages import decode_news_messages
from wickwire.ingest.price_messages import decode_valid_bars
from wickwire.ingest.verdicts import accepted
from wickwire.operators.dedup import first_per_key, filter_to_incoming_keys
from wickwire.operators.spans import get_time_span
from wickwire.sources.table import Table
from wickwire.sources.topics import Topic


def stream_valid_bars(spark: SparkSession, prices: Topic) -> DataFrame:
    return decode_valid_bars(prices.stream(spark))


def stream_valid_articles(spark: SparkSession, news: Topic) -> DataFrame:
    return accepted(decode_news_messages(news.stream(spark))).drop("content")


def stream_new_tagged_articles(spark: SparkSession, news: Topic) -> DataFrame:
    """Emit each URL's first version once, in the batch where the URL first appears, if that version has a tag.

    `dropDuplicates` would keep an arbitrary row of the batch and shuffle all duplicates to one task; an aggregation
    avoids both. A URL is new as long as all its rows have the same batch timestamp.
    """
    first_version = min_by(
        struct("tag_name", "created_date", "sentiment_score"), "msg_id"
    )
    urls = (
        stream_valid_articles(spark, news)
        .withColumn("batch_time", current_timestamp())
        .groupBy("url")
        .agg(
            *alias_columns(
                first=first_version, is_new=F.min("batch_time") == F.max("batch_time")
            )
        )
    )
    return urls.filter(col("is_new") & col("first.tag_name").isNotNull()).select(
        "url", "first.*"
    )


def filter_new_records(
    table: Table, df: DataFrame, batch: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the row with the lowest `msg_id` for each key that was not in the table before this batch.

    Callers that have already looked up the keys in an index pass the matches as `existing_df`.
    """
    key_columns = list(table.layout.key)
    time_column = table.layout.time
    deduplicated_df = first_per_key(df, key_columns, "msg_id")
    if not table.is_written(before=batch):
        return deduplicated_df
    if existing_df is None:
        existing_df = filter_to_incoming_keys(
            table.read(
                get_time_span(df, time_column) if time_column else None, before=batch
            ),
            df,
            key_columns,
        )
    return deduplicated_df.join(existing_df, key_columns, "left_anti")


def append_new_records(
    table: Table, df: DataFrame, batch: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Append and return the rows from `filter_new_records`. A retried batch returns the rows it already appended."""
    required_columns = dict.fromkeys(["msg_id", *table.layout.columns])
    table.append(
        filter_new_records(table, df.select(*required_columns), batch, existing_df),
        batch,
    )
    return table.written_by(batch)
