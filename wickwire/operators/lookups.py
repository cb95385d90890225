"""Joins between fact and dimension tables.

Symbols and tags grow with the data, so they have no broadcast hint: Spark broadcasts them while their files are
under the broadcast threshold, and otherwise uses a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wickwire.functions.text import tag_to_symbol


def lookup_interval_ids(intervals: DataFrame, *names: str) -> dict[str, int | None]:
    """Map each interval name to its id, or None if unknown. Literal ids allow predicate pushdown to the bar scan."""
    matched_df = intervals.filter(col("interval_name").isin(*names)).select(
        "interval_name", "interval_id"
    )
    return dict.fromkeys(names) | dict(matched_df.take(len(names)))


def filter_by_interval(bars: DataFrame, intervals: DataFrame, name: str) -> DataFrame:
    return bars.filter(
        col("interval_id") == lit(lookup_interval_ids(intervals, name)[name])
    )


def with_series_names(
    df: DataFrame, symbols: DataFrame, intervals: DataFrame, how: str = "inner"
) -> DataFrame:
    return df.join(symbols, "symbol_id", how).join(intervals, "interval_id", how)


def with_series_ids(
    df: DataFrame, symbols: DataFrame, intervals: DataFrame, how: str = "inner"
) -> DataFrame:
    return df.join(symbols, "symbol_name", how).join(intervals, "interval_name", how)


def with_tagged_symbol(
    articles: DataFrame, tags: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Return the articles whose tag matches a symbol's ticker, adding that `symbol_id`."""
    ticker_tags = tags.join(symbols, tag_to_symbol("tag_name") == col("symbol_name"))
    return articles.join(ticker_tags.select("tag_id", "symbol_id"), "tag_id")
