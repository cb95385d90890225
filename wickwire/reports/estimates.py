"""Approximate quantiles, distinct counts and frequent words using mergeable sketches of bounded size per group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    xxhash64,
)

from wickwire.functions.clock import SECOND, to_date, to_micros
from wickwire.functions.columns import first_matching_label, alias_columns
from wickwire.functions.prices import (
    BAR_NATURAL_KEY,
    SERIES_NATURAL_KEY,
    SERIES_KEY,
    bar_return,
    is_valid_bar,
)
from wickwire.functions.text import letter_tokens
from wickwire.ingest.news_messages import decode_news_messages
from wickwire.ingest.price_messages import decode_price_messages
from wickwire.ingest.verdicts import accepted
from wickwire.operators.sentiment import NEUTRAL_THRESHOLD
from wickwire.sources.warehouse import read_table, read_tables

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^16 HyperLogLog registers give distinct counts a standard error of 0.4 percent.
SKETCH_BITS = 16

MIN_WORD_LENGTH = 4
MIN_WORD_SUPPORT = 0.0015
# This many counters keep the error in a word's count below 0.0005 of the total word count.
WORD_COUNTERS = 8_192


def _approx_quantiles(
    column: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one aliased column per approximate quantile. Spark builds the shared sketch only once per group."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the median and tail return quantiles per series, using only valid bars."""
    grouped = bars.filter(is_valid_bar()).groupBy(*SERIES_KEY)
    return grouped.agg(
        count("*").alias("bar_count"),
        *_approx_quantiles(bar_return(), RETURN_QUANTILES),
    )


def estimate_delay_quantiles(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Estimate delay quantiles per topic and day, in seconds from bar close or article creation to `sent_at`."""

    def compute_delays(
        topic: str, decoded: DataFrame, event_time_col: str
    ) -> DataFrame:
        delay = (to_micros("sent_at") - to_micros(event_time_col)) / SECOND
        columns = alias_columns(
            topic=lit(topic), sent_date=to_date("sent_at"), delay=delay
        )
        return accepted(decoded).select("msg_id", *columns)

    delays = compute_delays(
        "prices", decode_price_messages(prices), "close_time"
    ).distinct()
    delays = delays.union(
        compute_delays("news", decode_news_messages(news), "created_date").distinct()
    )
    return delays.groupBy("topic", "sent_date").agg(
        *alias_columns(message_count=count("*"), max_delay=F.max("delay")),
        *_approx_quantiles("delay", DELAY_QUANTILES),
    )


def estimate_distinct_traffic(prices: DataFrame) -> DataFrame:
    """Count valid messages per day, and estimate distinct series, distinct bars and cumulative distinct bars."""
    columns = alias_columns(
        sent_date=to_date("sent_at"),
        series=xxhash64(*SERIES_NATURAL_KEY),
        bar=xxhash64(*BAR_NATURAL_KEY),
    )
    messages = (
        accepted(decode_price_messages(prices)).select("msg_id", *columns).distinct()
    )
    daily_sketches = messages.groupBy("sent_date").agg(
        count("*").alias("message_count"),
        *(
            hll_sketch_agg(column, SKETCH_BITS).alias(column)
            for column in ("series", "bar")
        ),
    )
    # The unpartitioned window is safe because it processes only one sketch per day.
    cumulative_sketch = hll_union_agg("bar").over(Window.orderBy("sent_date"))
    sketches = {
        "series_estimate": col("series"),
        "bar_estimate": col("bar"),
        "bars_so_far": cumulative_sketch,
    }
    return daily_sketches.select(
        "sent_date",
        "message_count",
        *(hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()),
    )


def find_frequent_words(news: DataFrame) -> DataFrame:
    """Return the words that account for more than about 0.15 percent of headline words in each sentiment class."""
    score = col("sentiment_score")
    sentiment = first_matching_label(
        {
            "positive": score >= NEUTRAL_THRESHOLD,
            "negative": score <= -NEUTRAL_THRESHOLD,
        },
        "neutral",
    )
    tokens = news.select(
        sentiment.alias("tone"),
        explode(letter_tokens("title", MIN_WORD_LENGTH)).alias("run"),
    )
    # Upper bound on the number of words that can reach the minimum support, allowing for sketch error.
    max_candidates = lit(int(1.5 / MIN_WORD_SUPPORT))
    top_words = call_function(
        "approx_top_k", lower("run"), max_candidates, lit(WORD_COUNTERS)
    )
    words_by_sentiment = tokens.groupBy("tone").agg(
        *alias_columns(top=top_words, total_words=count("*"))
    )
    word_counts = words_by_sentiment.select(
        "tone", inline("top").alias("word", "count_estimate"), "total_words"
    )
    return word_counts.filter(
        col("count_estimate") >= MIN_WORD_SUPPORT * col("total_words")
    )


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail returns of each series as a measure of risk."""
    return estimate_return_quantiles(read_table(spark, data_dir, "kline_fact"))


def ingest_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the time bars and articles take to reach their topics."""
    return estimate_delay_quantiles(
        *read_tables(spark, data_dir, "price_messages", "news_messages")
    )


def distinct_traffic_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bars and series on the price topic for warehouse capacity planning."""
    return estimate_distinct_traffic(read_table(spark, data_dir, "price_messages"))


def headline_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in positive, negative and neutral headlines."""
    return find_frequent_words(read_table(spark, data_dir, "news_fact"))
