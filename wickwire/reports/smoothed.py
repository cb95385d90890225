"""Exponentially smoothed metrics that depend on a series' full history: EMA, MACD, RSI, ATR and sentiment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from wickwire.functions.clock import DAY, to_micros
from wickwire.functions.columns import alias_columns
from wickwire.functions.prices import CLOSING_ORDER, SERIES_KEY, is_valid_bar
from wickwire.operators.frames import PERIOD
from wickwire.operators.segments import segment_series
from wickwire.operators.smoothing import DecayTerm, with_decayed_sums
from wickwire.sources.warehouse import read_table

FAST, SLOW, SIGNAL = 12, 26, 9
SENTIMENT_HALF_LIFE = DAY

_BARS_PER_BLOCK = 1_024


def _ema_decay_factor(period: int) -> float:
    """Return the per-bar decay factor (1 - alpha) of an EMA."""
    return 1 - 2 / (period + 1)


def _signal_ema(period: int) -> Column:
    """Return the signal-period EMA of the `period`-bar EMA of close prices.

    By partial fractions this is a linear combination of two EMAs of the close, which avoids a second pass.
    """
    inner_decay = _ema_decay_factor(period)
    outer_decay = _ema_decay_factor(SIGNAL)
    weight = inner_decay * (1 - outer_decay) / (inner_decay - outer_decay)
    return weight * col(f"ema_{period}") + (1 - weight) * col(f"ema_{SIGNAL}")


def macd(bars: DataFrame) -> DataFrame:
    """Compute EMAs, MACD and the signal line from positive closes, seeding each EMA with the first close."""
    segments = segment_series(
        bars.filter(col("close_price") > 0), SERIES_KEY, CLOSING_ORDER
    )
    numbered_bars = segments.numbered.select(
        "kline_id", *SERIES_KEY, "close_price", "position"
    )
    terms = {}
    for period in (FAST, SLOW, SIGNAL):
        alpha = when(col("position") == 0, 1.0).otherwise(1 - _ema_decay_factor(period))
        terms[f"ema_{period}"] = DecayTerm(
            col("close_price").cast("double") * alpha,
            -math.log(_ema_decay_factor(period)),
        )
    fast = col(f"ema_{FAST}")
    slow = col(f"ema_{SLOW}")
    return with_decayed_sums(
        numbered_bars, SERIES_KEY, "position", _BARS_PER_BLOCK, **terms
    ).select(
        "kline_id",
        fast,
        slow,
        *alias_columns(
            macd=fast - slow, macd_signal=_signal_ema(FAST) - _signal_ema(SLOW)
        ),
    )


def compute_wilder_indicators(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute RSI and ATR over valid bars with Wilder's smoothing, after a warm-up of `period` price changes."""
    segments = segment_series(
        bars.filter(is_valid_bar()), SERIES_KEY, CLOSING_ORDER, before=1
    )
    close = col("close_price")
    prev_close = col("previous")
    zero = lit(0)
    with_prev_close = segments.numbered.withColumn(
        "previous", lag(close).over(segments.window)
    )
    change_exprs = {
        "rise": greatest(close - prev_close, zero),
        "fall": greatest(prev_close - close, zero),
        "true_range": greatest("high_price", prev_close)
        - least("low_price", prev_close),
    }
    changes = (
        segments.own(with_prev_close)
        .filter(prev_close.isNotNull())
        .select(
            "kline_id",
            *segments.partition,
            *CLOSING_ORDER,
            "position",
            # The first `period` changes share one time step, which seeds the smoothing with their simple mean.
            greatest("position", lit(period)).alias("clock"),
            *(expr.cast("double").alias(name) for name, expr in change_exprs.items()),
        )
    )
    terms = {
        f"mean_{name}": DecayTerm(col(name) / period, -math.log1p(-1 / period))
        for name in change_exprs
    }
    smoothed = with_decayed_sums(
        changes, SERIES_KEY, "clock", min(_BARS_PER_BLOCK, 256 * period), **terms
    )

    # Flat bars decay average gain and loss equally until they underflow, so forward-fill RSI from the last price move.
    rsi = 100 * try_divide("mean_rise", col("mean_rise") + col("mean_fall"))
    rsi_on_change = when(
        col("rise") + col("fall") > 0, struct("position", rsi.alias("rsi"))
    )
    forward_filled = segments.running_max(
        segments.settle(smoothed), last_move=rsi_on_change, has_fallen=col("fall") > 0
    )
    return forward_filled.filter(col("position") >= period).select(
        "kline_id",
        *alias_columns(
            rsi=when(col("has_fallen"), col("last_move.rsi")),
            atr=col("mean_true_range"),
        ),
    )


def compute_decayed_sentiment(
    news: DataFrame, half_life: int = SENTIMENT_HALF_LIFE
) -> DataFrame:
    """Compute each tag's time-decayed article count and weighted mean sentiment as of each of its articles."""
    join_keys = ["tag_id", "created_date"]
    tagged = news.filter(col("tag_id").isNotNull())
    totals = tagged.groupBy(*join_keys).agg(
        *alias_columns(articles=count("*"), scores=F.sum("sentiment_score"))
    )
    decay_rate = math.log(2) / half_life
    decayed_sums = with_decayed_sums(
        totals.withColumn("clock", to_micros("created_date")),
        ["tag_id"],
        "clock",
        min(half_life, DAY),
        attention=DecayTerm(col("articles"), decay_rate),
        weighted=DecayTerm(col("scores"), decay_rate),
    )
    weighted_mean = (col("weighted") / col("attention")).alias("mood")
    return tagged.join(decayed_sums, join_keys).select(
        "news_id", *join_keys, "attention", weighted_mean
    )


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12- and 26-bar EMAs, MACD and 9-bar signal line for each bar."""
    return macd(read_table(spark, data_dir, "kline_fact"))


def smoothed_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-bar RSI and ATR with Wilder's smoothing, as used by charting tools."""
    return compute_wilder_indicators(read_table(spark, data_dir, "kline_fact"))


def decayed_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's time-decayed article count and mean sentiment, using a one-day half-life."""
    return compute_decayed_sentiment(read_table(spark, data_dir, "news_fact"))
