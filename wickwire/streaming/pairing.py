"""Stream-stream interval join between news articles and hourly price bars."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from wickwire.functions.clock import HOUR, floor_time, shift
from wickwire.functions.text import tag_to_symbol
from wickwire.operators.spans import get_time_span
from wickwire.session import run_concurrently
from wickwire.sources.schemas import PRICE, TIME, TableSpec
from wickwire.sources.topics import Topic, get_exported_topic
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.arrivals import (
    stream_new_tagged_articles,
    append_new_records,
    stream_valid_bars,
)
from wickwire.streaming.runner import run_batches

# A bar matches an article when created_date - JOIN_LOOKBACK < open_time <= created_date + JOIN_LOOKAHEAD.
JOIN_LOOKBACK = HOUR
JOIN_LOOKAHEAD = 2 * HOUR

_ARTICLE_COLUMNS = {
    "symbol_name": "string",
    "created_date": TIME,
    "sentiment_score": "double",
}
_PRICE_COLUMNS = {"open_price": PRICE, "close_price": PRICE}

SEEN_ARTICLES = TableSpec(
    "pairing_articles", {"url": "string", **_ARTICLE_COLUMNS}, time="created_date"
)
SEEN_BARS = TableSpec(
    "pairing_bars",
    {"symbol_name": "string", "open_time": TIME, **_PRICE_COLUMNS},
    key=("symbol_name", "open_time"),
    time="open_time",
)
PAIRS = TableSpec(
    "article_bar_pairs",
    {"url": "string", "open_time": TIME, **_ARTICLE_COLUMNS, **_PRICE_COLUMNS},
    time="open_time",
)


def follow_pairs(
    prices: Topic, news: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Append each article-bar pair to `article_bar_pairs` once, in the batch where the later of the two arrives."""
    spark = warehouse.spark
    bars = (
        stream_valid_bars(spark, prices)
        .filter(col("interval_name") == "1h")
        .select("msg_id", *SEEN_BARS.columns)
    )
    articles = stream_new_tagged_articles(spark, news).withColumn(
        "symbol_name", tag_to_symbol("tag_name")
    )
    arrivals = bars.unionByName(articles, allowMissingColumns=True)
    return run_batches(
        arrivals,
        partial(_append_pairs, warehouse),
        warehouse.progress_folder(PAIRS.name),
        period,
    )


def _append_pairs(warehouse: Warehouse, arrivals: DataFrame, batch: str) -> None:
    """Join new articles to new and stored bars, and stored articles to new bars, then append the matches."""
    seen_bars = warehouse.table(SEEN_BARS)
    seen_articles = warehouse.table(SEEN_ARTICLES)
    new_bars = append_new_records(
        seen_bars, arrivals.filter(col("url").isNull()), batch
    )
    new_articles = arrivals.filter(col("url").isNotNull()).select(
        *SEEN_ARTICLES.columns
    )

    pairs = join_articles_to_bars(new_articles, new_bars)
    if seen_bars.is_written(before=batch):
        bar_lookup_span = get_time_span(new_articles, "created_date").widened(
            JOIN_LOOKBACK, JOIN_LOOKAHEAD
        )
        article_lookup_span = get_time_span(new_bars, "open_time").widened(
            JOIN_LOOKAHEAD, JOIN_LOOKBACK
        )
        pairs = pairs.union(
            join_articles_to_bars(
                new_articles, seen_bars.read(bar_lookup_span, before=batch)
            )
        )
        pairs = pairs.union(
            join_articles_to_bars(
                seen_articles.read(article_lookup_span, before=batch), new_bars
            )
        )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(PAIRS).append(pairs, batch),
        lambda: seen_articles.append(new_articles, batch),
    )


def join_articles_to_bars(articles: DataFrame, bars: DataFrame) -> DataFrame:
    """Interval-join articles to bars, using symbol and hour bucket as the join key to limit candidate pairs."""
    lower_bound = shift("created_date", -JOIN_LOOKBACK)
    upper_bound = shift("created_date", JOIN_LOOKAHEAD)
    offsets = range(-JOIN_LOOKBACK, JOIN_LOOKAHEAD + 1, HOUR)
    hour_buckets = array(
        *(shift(floor_time("created_date", HOUR), offset) for offset in offsets)
    )
    return (
        articles.withColumn("hour", explode(hour_buckets))
        .join(
            bars.withColumn("hour", floor_time("open_time", HOUR)),
            ["symbol_name", "hour"],
        )
        .filter((col("open_time") > lower_bound) & (col("open_time") <= upper_bound))
        .select(*PAIRS.columns)
    )


def stream_price_news_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the price and news topics and return each article joined to its symbol's nearby hourly bars."""
    warehouse = Warehouse.temporary(spark)
    follow_pairs(
        get_exported_topic(data_dir, "price_messages"),
        get_exported_topic(data_dir, "news_messages"),
        warehouse,
    )
    return warehouse.read(PAIRS)
