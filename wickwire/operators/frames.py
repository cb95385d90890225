"""Simple moving average, RSI and Bollinger bands over a rolling frame: a bar and the `period - 1` bars before it.

The DataFrame functions take rows together with their series' window spec, which must allow a lookback of `period`
rows. They all use the same window, so Spark sorts the bars once however many of them are combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from wickwire.functions.columns import first_matching_label, alias_columns

PERIOD = 14
BAND_WIDTH = 2
OVERBOUGHT = 70
OVERSOLD = 30

_MAX_SLIDING_BARS = 10
_MAX_SUBFRAMES = 5


def _with_price_change(bars: DataFrame, window: WindowSpec) -> DataFrame:
    if "price_change" in bars.columns:
        return bars
    return bars.withColumn(
        "price_change", col("close_price") - F.lag("close_price").over(window)
    )


def _indicator_inputs(close: Column, change: Column) -> dict[str, Column]:
    return {
        "_close": close,
        "_rise": greatest(change, lit(0)),
        "_fall": greatest(-change, lit(0)),
    }


def _with_double_inputs(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the indicator inputs as doubles, subtracting in decimal first to preserve tiny changes in large prices."""
    double_inputs = _indicator_inputs(
        col("close_price").cast("double"), col("price_change").cast("double")
    )
    return _with_price_change(bars, window).withColumns(double_inputs)


def _indicator_columns(
    mean: Column, stddev: Column, gains: Column, losses: Column
) -> dict[str, Column]:
    return {
        "sma": mean,
        "rsi": when(losses > 0, 100 * (gains / (gains + losses))),
        "bb_up": mean + BAND_WIDTH * stddev,
        "bb_down": mean - BAND_WIDTH * stddev,
    }


def with_frame_indicators(
    bars: DataFrame, window: WindowSpec, period: int = PERIOD
) -> DataFrame:
    """Add `price_change`, `sma`, `rsi`, `bb_up` and `bb_down`.

    Early bars use a partial frame. The bands are null for a single bar, and RSI is null for a frame with no losses.
    """
    frame = window.rowsBetween(1 - period, 0)
    stats = {
        "_mean": avg("_close").over(frame),
        "_deviation": stddev_samp("_close").over(frame),
        "_rises": F.sum("_rise").over(frame),
        "_falls": F.sum("_fall").over(frame),
    }
    return (
        _with_double_inputs(bars, window)
        .withColumns(stats)
        .withColumns(_indicator_columns(*map(col, stats)))
    )


def compute_indicators_per_period(
    bars: DataFrame, window: WindowSpec, periods: Sequence[int]
) -> DataFrame:
    """Return one row per bar and `period` with its indicators, which are valid only where the frame is full."""
    df = _with_double_inputs(bars, window)
    for period in periods:
        df = _with_frame_stats(df, window, period)
    frames = array(
        *(
            col(f"_frame_{period}").withField("period", lit(period))
            for period in periods
        )
    )
    period = col("period")
    stddev = sqrt(try_divide(col("_variance") * period, period - 1))
    indicators = _indicator_columns(col("_mean"), stddev, col("_rises"), col("_falls"))
    return df.select(*bars.columns, inline(frames)).select(
        *bars.columns, period, *alias_columns(**indicators)
    )


def _with_frame_stats(df: DataFrame, window: WindowSpec, size: int) -> DataFrame:
    """Add `_frame_<size>`: the mean and variance of the last `size` closes, and their total gains and losses.

    A sliding window re-aggregates its whole frame for every row, so it is used only for short frames. Longer frames
    are computed by merging the statistics of a few lagged subframes.
    """
    stats_col = f"_frame_{size}"
    if stats_col in df.columns:
        return df
    if size <= _MAX_SLIDING_BARS:
        frame = window.rowsBetween(1 - size, 0)
        stats = alias_columns(
            _mean=avg("_close").over(frame),
            _variance=var_pop("_close").over(frame),
            _rises=F.sum("_rise").over(frame),
            _falls=F.sum("_fall").over(frame),
        )
        return df.withColumn(stats_col, struct(*stats))

    step = _MAX_SLIDING_BARS
    while step * _MAX_SUBFRAMES < size:
        step *= _MAX_SUBFRAMES
    lengths = {lag: min(step, size - lag) for lag in range(0, size, step)}
    for length in lengths.values():
        df = _with_frame_stats(df, window, length)
    subframes = {
        f"_piece_{lag}": F.lag(f"_frame_{length}", lag).over(window)
        for lag, length in lengths.items()
    }
    return df.withColumns(subframes).withColumn(
        stats_col, _merge_frame_stats(dict(zip(subframes, lengths.values())))
    )


def _merge_frame_stats(lengths: Mapping[str, int]) -> Column:
    """Merge subframe statistics, given each one's column name and length. Avoids catastrophic cancellation."""
    size = sum(lengths.values())
    subframes = [(col(name), length) for name, length in lengths.items()]
    mean = sum(stats["_mean"] * length for stats, length in subframes) / size
    sum_squares = sum(
        (stats["_variance"] + (stats["_mean"] - mean) ** 2) * length
        for stats, length in subframes
    )
    gains, losses = (
        sum(stats[field] for stats, _ in subframes) for field in ("_rises", "_falls")
    )
    return struct(
        *alias_columns(
            _mean=mean, _variance=sum_squares / size, _rises=gains, _falls=losses
        )
    )


def with_exact_sums(bars: DataFrame, window: WindowSpec, *periods: int) -> DataFrame:
    """Add `price_change` and, for each period, the rolling decimal sums required by the functions below.

    Each sum is the difference of two running totals. The cost is independent of the period, and exact arithmetic
    means an outlier leaves no rounding error after it drops out of the frame.
    """
    inputs = _indicator_inputs(col("close_price"), col("price_change")) | {
        "_bar": lit(1)
    }
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        f"{name}_total": F.sum(value).over(running_window)
        for name, value in inputs.items()
    }
    rolling_sums = {
        f"{total_col}_{period}": col(total_col)
        - F.lag(total_col, period, 0).over(window)
        for total_col in running_totals
        for period in periods
    }
    return (
        _with_price_change(bars, window)
        .withColumns(running_totals)
        .withColumns(rolling_sums)
    )


def _close_sum_and_count(period: int) -> tuple[Column, Column]:
    return col(f"_close_total_{period}").cast("decimal(27,10)"), col(
        f"_bar_total_{period}"
    ).cast("decimal(7,0)")


def exact_mean(period: int) -> Column:
    close_sum, count = _close_sum_and_count(period)
    return close_sum.cast("double") / count.cast("double")


def compare_close_to_mean(period: int = PERIOD) -> Column:
    """Compare the close to its rolling mean exactly: positive if above, zero if equal, negative if below."""
    close_sum, count = _close_sum_and_count(period)
    return col("close_price") * count - close_sum


def compare_means(period: int, other_period: int) -> Column:
    """Compare two rolling means exactly: positive if the first is higher, zero if equal, negative if lower."""
    (close_sum, count), (other_sum, other_count) = _close_sum_and_count(
        period
    ), _close_sum_and_count(other_period)
    return close_sum * other_count - other_sum * count


def rsi_zone(period: int = PERIOD) -> Column:
    """Return `overbought`, `oversold` or null, based on exact sums rather than the rounded RSI."""
    gains = col(f"_rise_total_{period}")
    losses = col(f"_fall_total_{period}")
    zones = {
        "overbought": gains * (100 - OVERBOUGHT) >= losses * OVERBOUGHT,
        "oversold": gains * (100 - OVERSOLD) <= losses * OVERSOLD,
    }
    return when(losses > 0, first_matching_label(zones))
