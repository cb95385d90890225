"""Technical indicator signals: market breadth, RSI episodes, Bollinger band breakouts and SMA crossovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, min_by, struct, when

from wickwire.functions.clock import HOUR, floor_time
from wickwire.functions.columns import count_if, first_matching_label, alias_columns
from wickwire.functions.prices import CLOSING_ORDER, SERIES_KEY, ratio
from wickwire.operators.frames import (
    PERIOD,
    exact_mean,
    compare_close_to_mean,
    compare_means,
    rsi_zone,
    with_exact_sums,
    with_frame_indicators,
)
from wickwire.operators.lookups import filter_by_interval
from wickwire.operators.segments import segment_series
from wickwire.sources.warehouse import read_table, read_tables

# Tolerance relative to the close, so that rounding error in a flat window does not count as a breakout.
BREAKOUT_MARGIN = 1e-9
OUTCOME_BARS = 14
SLOW_PERIOD = 50


def compute_market_breadth(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the hourly bars that are advancing, declining, above their SMA, overbought or oversold in each hour."""
    segments = segment_series(
        filter_by_interval(bars, intervals, "1h"),
        SERIES_KEY,
        CLOSING_ORDER,
        before=PERIOD,
    )
    counts = alias_columns(
        bar_count=count("*"),
        advancing=count_if(col("price_change") > 0),
        declining=count_if(col("price_change") < 0),
        above_sma=count_if(compare_close_to_mean() > 0),
        overbought=count_if(col("zone") == "overbought"),
        oversold=count_if(col("zone") == "oversold"),
    )
    indicators = segments.own(
        with_exact_sums(segments.rows, segments.window, PERIOD)
    ).withColumn("zone", rsi_zone())
    hourly_counts = indicators.groupBy(
        floor_time("open_time", HOUR).alias("hour_start")
    ).agg(*counts)
    # The unpartitioned window is safe: there is one row per hour regardless of the number of symbols.
    advance_decline_line = F.sum(col("advancing") - col("declining")).over(
        Window.orderBy("hour_start")
    )
    return hourly_counts.withColumn("advance_decline_line", advance_decline_line)


def find_rsi_episodes(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive bars in the same RSI zone. A null RSI ends a run; a time gap does not."""
    segments = segment_series(
        bars, SERIES_KEY, CLOSING_ORDER, before=PERIOD + 1, after=1
    )
    window, zone = segments.window, col("zone")
    indicators = with_exact_sums(
        with_frame_indicators(segments.numbered, window), window, PERIOD
    )
    flagged = indicators.withColumn("zone", rsi_zone()).withColumns(
        {
            "is_start": ~zone.eqNullSafe(lag(zone).over(window)),
            "is_last": lead("open_time").over(window).isNull(),
        }
    )
    required_cols = [
        *segments.partition,
        *CLOSING_ORDER,
        "zone",
        "rsi",
        "position",
        "is_start",
        "is_last",
    ]
    extreme_bars = segments.settle(
        segments.own(flagged).filter(zone.isNotNull()).select(*required_cols)
    )
    runs = segments.running_max(
        extreme_bars, run=when(col("is_start"), col("position"))
    )
    episodes = runs.groupBy(*SERIES_KEY, "run", "zone").agg(
        *alias_columns(
            start_time=min_by("open_time", "position"),
            end_time=max_by("open_time", "position"),
            bar_count=count("*"),
            extreme_rsi=when(zone == "overbought", F.max("rsi")).otherwise(
                F.min("rsi")
            ),
            ongoing=F.max("is_last"),
        )
    )
    return episodes.select(
        *SERIES_KEY,
        "start_time",
        "end_time",
        "zone",
        "bar_count",
        "extreme_rsi",
        "ongoing",
    )


def find_band_breakouts(bars: DataFrame) -> DataFrame:
    """Find the start of each Bollinger band breakout, with the bars until mean reversion and the forward return."""
    segments = segment_series(
        bars, SERIES_KEY, CLOSING_ORDER, before=PERIOD, after=OUTCOME_BARS
    )
    window = segments.window
    close = col("close_price").cast("double")
    side = col("side")
    margin = F.abs(close) * BREAKOUT_MARGIN
    side_label = first_matching_label(
        {
            "above": close - col("bb_up") > margin,
            "below": col("bb_down") - close > margin,
        }
    )
    indicators = with_exact_sums(
        with_frame_indicators(segments.numbered, window), window, PERIOD
    )
    classified = indicators.withColumns(
        {"side": side_label, "excess": compare_close_to_mean()}
    ).withColumns(
        {
            "band": when(side == "above", col("bb_up")).otherwise(col("bb_down")),
            "not_above": when(col("excess") <= 0, col("position")),
            "not_below": when(col("excess") >= 0, col("position")),
        }
    )
    lookahead = window.rowsBetween(1, OUTCOME_BARS)
    reversion_pos = when(side == "above", F.min("not_above").over(lookahead)).otherwise(
        F.min("not_below").over(lookahead)
    )
    outcomes = classified.withColumns(
        {
            "previous_side": lag(side).over(window),
            "bars_to_revert": (reversion_pos - col("position")).cast("int"),
            "later_close": lead("close_price", OUTCOME_BARS).over(window),
        }
    )
    breakouts = segments.own(outcomes).filter(
        side.isNotNull() & ~side.eqNullSafe(col("previous_side"))
    )
    forward_return = (ratio("later_close", "close_price") - 1).alias("return_14")
    return breakouts.select(
        "kline_id", *SERIES_KEY, "side", "band", "bars_to_revert", forward_return
    )


def find_sma_crossovers(
    bars: DataFrame, fast_period: int = PERIOD, slow_period: int = SLOW_PERIOD
) -> DataFrame:
    """Find the bars where the fast SMA crosses the slow SMA; equality alone is not a crossover."""
    segments = segment_series(bars, SERIES_KEY, CLOSING_ORDER, before=slow_period)
    with_sums = segments.own(
        with_exact_sums(segments.numbered, segments.window, fast_period, slow_period)
    )
    sma_comparison = compare_means(fast_period, slow_period)
    with_direction = with_sums.filter(
        (col("position") >= slow_period - 1) & (sma_comparison != 0)
    ).select(
        "kline_id",
        *segments.partition,
        *CLOSING_ORDER,
        "position",
        when(sma_comparison > 0, "up").otherwise("down").alias("direction"),
        *alias_columns(
            fast_sma=exact_mean(fast_period), slow_sma=exact_mean(slow_period)
        ),
    )
    with_previous = segments.running_max(
        with_direction, earlier_only=True, previous=struct("position", "direction")
    )
    crossovers = segments.settle(
        with_previous.filter(col("direction") != col("previous.direction"))
    )
    with_last_cross = segments.running_max(
        crossovers, earlier_only=True, last_cross=col("position")
    )
    bars_since_cross = (col("position") - col("last_cross")).alias("bars_since_cross")
    return with_last_cross.select(
        "kline_id",
        *SERIES_KEY,
        "close_time",
        "direction",
        "fast_sma",
        "slow_sma",
        bars_since_cross,
    )


def market_breadth_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly market breadth counts and the advance-decline line."""
    return compute_market_breadth(
        *read_tables(spark, data_dir, "kline_fact", "interval_dim")
    )


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a series stayed overbought (RSI >= 70) or oversold (RSI <= 30)."""
    return find_rsi_episodes(read_table(spark, data_dir, "kline_fact"))


def band_breakout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bollinger band breakout and its outcome over the next 14 bars."""
    return find_band_breakouts(read_table(spark, data_dir, "kline_fact"))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the 14-bar SMA crosses the 50-bar SMA."""
    return find_sma_crossovers(read_table(spark, data_dir, "kline_fact"))
