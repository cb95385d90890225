"""Reports that join news to prices by matching an article's tag to a symbol's ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    last,
    lit,
    max_by,
    sequence,
    when,
)

from wickwire.functions.clock import DAY, HOUR, floor_time, shift, to_micros
from wickwire.functions.columns import alias_columns
from wickwire.functions.prices import bar_return, is_valid_bar, ratio
from wickwire.functions.statistics import correlation
from wickwire.operators.lookups import filter_by_interval, with_tagged_symbol
from wickwire.operators.recent import build_lookback_timeline, with_recent_sentiment
from wickwire.sources.warehouse import read_table, read_tables

MAX_PRICE_AGE = 6 * HOUR
MAX_LAG_HOURS = 6
MIN_CORRELATION_PAIRS = 10

# Maps each price column to its offset from the article's timestamp.
_HORIZONS = {"base_price": 0, "hour_later": HOUR, "day_later": DAY}


def read_hourly_bars_and_articles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the hourly bars and the articles that match a symbol, adding `symbol_id` to the articles."""
    bars, intervals, news, tags, symbols = read_tables(
        spark,
        data_dir,
        "kline_fact",
        "interval_dim",
        "news_fact",
        "tag_dim",
        "symbol_dim",
    )
    return filter_by_interval(bars, intervals, "1h"), with_tagged_symbol(
        news, tags, symbols
    )


def join_bars_with_sentiment(
    hourly_bars: DataFrame, articles: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Add the symbol's article count and mean sentiment over the 1-hour and 24-hour windows ending with each bar."""
    bars = hourly_bars.select("symbol_id", "open_time", "close_price")
    scored = with_recent_sentiment(
        bars, articles, shift("open_time", HOUR), {"1h": HOUR, "24h": DAY}
    )
    hourly_metrics = alias_columns(
        article_count=col("count_1h"), mean_score=col("mean_1h")
    )
    return scored.join(symbols, "symbol_id").select(
        "symbol_name",
        "open_time",
        "close_price",
        *hourly_metrics,
        "count_24h",
        "mean_24h",
    )


def compute_price_impact(hourly_bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each article's as-of price and 1h and 24h forward returns, ignoring prices over six hours old."""
    join_keys = ["symbol_id", "created_date"]
    probes = (
        articles.select(*join_keys)
        .distinct()
        .withColumn("ahead", explode(lit(list(_HORIZONS.values()))))
    )
    closes = (
        hourly_bars.filter(col("close_price") > 0)
        .groupBy("symbol_id", to_micros("close_time").alias("at"))
        .agg(max_by("close_price", "open_time").alias("price"))
    )
    timeline, window = build_lookback_timeline(
        probes.withColumn("at", to_micros("created_date") + col("ahead")),
        closes,
        "symbol_id",
        MAX_PRICE_AGE,
    )
    asof_prices = timeline.withColumns(
        {
            "price": last("price", ignorenulls=True).over(window),
            "priced_at": F.max(when(~col("is_probe"), col("at"))).over(window),
        }
    ).filter(col("is_probe") & (col("at") - col("priced_at") <= MAX_PRICE_AGE))
    prices = asof_prices.groupBy(*join_keys).agg(
        *(
            F.max(when(col("ahead") == offset, col("price"))).alias(name)
            for name, offset in _HORIZONS.items()
        )
    )
    returns = alias_columns(
        return_1h=ratio("hour_later", "base_price") - 1,
        return_24h=ratio("day_later", "base_price") - 1,
    )
    with_prices = articles.join(prices.hint("rebalance"), join_keys, "left")
    return with_prices.select(
        "news_id", "symbol_id", "sentiment_score", "base_price", *returns
    )


def compute_lead_lag_correlation(
    hourly_bars: DataFrame, articles: DataFrame
) -> DataFrame:
    """Correlate hourly sentiment with returns per symbol and lag; a positive lag means that sentiment leads."""
    hourly_sentiment = articles.groupBy(
        "symbol_id", floor_time("created_date", HOUR).alias("hour")
    ).agg(avg("sentiment_score").alias("sentiment"))
    lagged = hourly_sentiment.withColumn(
        "lag_hours", explode(sequence(lit(-MAX_LAG_HOURS), lit(MAX_LAG_HOURS)))
    )
    returns = hourly_bars.filter(is_valid_bar()).select(
        "symbol_id", "open_time", bar_return().alias("bar_return")
    )
    return (
        lagged.withColumn("open_time", shift("hour", col("lag_hours") * HOUR))
        .join(returns, ["symbol_id", "open_time"])
        .groupBy("symbol_id", "lag_hours")
        .agg(
            *alias_columns(
                pair_count=count("*"),
                correlation=correlation("sentiment", "bar_return"),
            )
        )
        .filter(col("pair_count") >= MIN_CORRELATION_PAIRS)
    )


def price_sentiment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly bar with its symbol's news sentiment."""
    return join_bars_with_sentiment(
        *read_hourly_bars_and_articles(spark, data_dir),
        read_table(spark, data_dir, "symbol_dim"),
    )


def news_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-hour and 24-hour forward returns of each article's symbol."""
    return compute_price_impact(*read_hourly_bars_and_articles(spark, data_dir))


def sentiment_return_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's correlation between sentiment and returns at lags from -6 to +6 hours."""
    return compute_lead_lag_correlation(*read_hourly_bars_and_articles(spark, data_dir))
