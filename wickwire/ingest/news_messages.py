"""Parse news messages into typed articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from wickwire.functions import strict_json
from wickwire.functions.clock import parse_offset_time
from wickwire.functions.columns import (
    evaluate_once,
    first_matching_label,
    alias_columns,
)
from wickwire.ingest.verdicts import accepted, has_valid_length, with_verdict
from wickwire.operators.balance import spread
from wickwire.operators.dedup import first_per_key
from wickwire.sources.warehouse import read_table

MESSAGE_FIELDS = ["title", "url", "created_date", "tag", "content", "sentiment_score"]
ARTICLE_COLUMNS = ["url", "title", "created_date", "sentiment_score", "tag_name"]


def _parse_article(members: strict_json.Members) -> Column:
    string_fields = {
        name: strict_json.string_text(members[name])
        for name in ("url", "title", "content")
    }
    return struct(
        *alias_columns(
            **string_fields,
            written_date=strict_json.string_text(members["created_date"]),
            sentiment_score=strict_json.number_text(
                members["sentiment_score"]
            ).try_cast("double"),
            tag_name=when(members["tag"].isNull(), "").otherwise(
                strict_json.string_text(members["tag"])
            ),
        )
    )


def decode_news_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each message, returning its `verdict` and, if `ok`, the typed article with its `content`.

    Supports streaming input.
    """
    article = strict_json.parse_object("payload", MESSAGE_FIELDS, _parse_article)
    parsed = evaluate_once(spread(messages, "msg_id"), article=article).select(
        "*", "article.*"
    )
    typed = evaluate_once(parsed, created_date=parse_offset_time("written_date"))
    rejection_rules = {
        "bad_json": col("article").isNull(),
        "bad_url": ~has_valid_length("url"),
        "bad_title": ~has_valid_length("title", shortest=0),
        "bad_date": col("created_date").isNull(),
        "bad_score": col("sentiment_score").isNull() | (F.abs("sentiment_score") > 1),
        "bad_tag": ~has_valid_length("tag_name", shortest=0),
    }
    decoded = with_verdict(
        typed,
        first_matching_label(rejection_rules, "ok"),
        [*ARTICLE_COLUMNS, "content"],
    )
    return decoded.withColumn("tag_name", nullif("tag_name", lit("")))


def deduplicate_articles(messages: DataFrame, *columns: str) -> DataFrame:
    """Return `url`, `msg_id` and `columns` from the first valid message for each URL."""
    valid_articles = accepted(decode_news_messages(messages)).select(
        "url", "msg_id", *columns
    )
    return first_per_key(valid_articles, ["url"], "msg_id")


def extract_message_texts(messages: DataFrame) -> DataFrame:
    """Return `msg_id` and `content` for each message that is a JSON object, even if it fails article validation."""

    def extract_content(members: strict_json.Members) -> Column:
        return coalesce(strict_json.string_text(members["content"]), lit(""))

    content = strict_json.parse_object("payload", ["content"], extract_content)
    return (
        evaluate_once(spread(messages, "msg_id"), content=content)
        .select("msg_id", "content")
        .dropna()
        .distinct()
    )


def news_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct news message, with its typed article or its first validation failure."""
    decoded = decode_news_messages(read_table(spark, data_dir, "news_messages"))
    return decoded.select("msg_id", "verdict", *ARTICLE_COLUMNS).distinct()
