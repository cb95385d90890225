"""Indicator reports for dashboards: per-bar values, a period sweep and the latest market snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, max_by, struct

from wickwire.functions.clock import DAY, shift
from wickwire.functions.columns import alias_columns
from wickwire.functions.prices import (
    CLOSING_ORDER,
    SERIES_NATURAL_KEY,
    SERIES_KEY,
    ratio,
)
from wickwire.operators.frames import (
    PERIOD,
    compute_indicators_per_period,
    with_frame_indicators,
)
from wickwire.operators.indicators import INDICATORS, with_indicators
from wickwire.operators.lookups import with_series_names
from wickwire.operators.ranking import top_per_group
from wickwire.operators.segments import segment_series
from wickwire.scratch import materialize
from wickwire.sources.warehouse import read_table, read_tables

SWEEP_PERIODS = (7, 20, 50, 200)


def build_indicator_view(
    bars: DataFrame, symbols: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return each bar's close, price change and indicators; a name is null if its dimension row is missing."""
    view = with_series_names(with_indicators(bars), symbols, intervals, "left")
    return view.select(
        "kline_id",
        *SERIES_NATURAL_KEY,
        "close_time",
        "close_price",
        "price_change",
        *INDICATORS,
    )


def sweep_periods(bars: DataFrame, periods: Sequence[int] = SWEEP_PERIODS) -> DataFrame:
    """Compute indicators for all periods with a single sort, keeping only bars preceded by a full period."""
    segments = segment_series(bars, SERIES_KEY, CLOSING_ORDER, before=max(periods))
    period_indicators = segments.own(
        compute_indicators_per_period(segments.numbered, segments.window, periods)
    )
    return period_indicators.filter(col("position") >= col("period")).select(
        "kline_id", "period", *INDICATORS
    )


def build_market_snapshot(
    bars: DataFrame, symbols: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the latest bar per series with its indicators and change since the last close at least 24 hours earlier.

    Only the final window frame and one earlier close are shuffled for each series.
    """
    recent_bars = top_per_group(
        bars,
        SERIES_KEY,
        [desc(column) for column in CLOSING_ORDER],
        PERIOD + 1,
        "recency",
    )
    recent_indicators = with_frame_indicators(
        recent_bars, Window.partitionBy(*SERIES_KEY).orderBy(*CLOSING_ORDER)
    )
    latest_bars = materialize(
        recent_indicators.filter(col("recency") == 1).select(
            *SERIES_KEY, "close_time", "close_price", *INDICATORS
        )
    )

    cutoffs = latest_bars.select(
        *SERIES_KEY, shift("close_time", -DAY).alias("deadline")
    )
    prior_bars = bars.join(cutoffs, SERIES_KEY).filter(
        col("close_time") <= col("deadline")
    )
    base_prices = prior_bars.groupBy(*SERIES_KEY).agg(
        max_by("close_price", struct(*CLOSING_ORDER)).alias("base")
    )
    return with_series_names(
        latest_bars.join(base_prices, SERIES_KEY, "left"), symbols, intervals
    ).select(
        *SERIES_NATURAL_KEY,
        "close_time",
        "close_price",
        *INDICATORS,
        *alias_columns(change_24h=ratio("close_price", "base") - 1),
    )


def indicator_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SMA, RSI and Bollinger bands for every stored bar, with symbol and interval names."""
    return build_indicator_view(
        *read_tables(spark, data_dir, "kline_fact", "symbol_dim", "interval_dim")
    )


def indicator_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report indicators over 7, 20, 50 and 200 bars, excluding warm-up rows."""
    return sweep_periods(read_table(spark, data_dir, "kline_fact"))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest close, indicators and 24-hour change for each series."""
    return build_market_snapshot(
        *read_tables(spark, data_dir, "kline_fact", "symbol_dim", "interval_dim")
    )
