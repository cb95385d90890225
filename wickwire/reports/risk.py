"""Risk reports: volatility, drawdowns, outliers, top movers and correlation. Invalid bars are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    least,
    log,
    min_by,
    sqrt,
    struct,
    try_divide,
    try_sum,
    unix_date,
    when,
)

from wickwire.functions.clock import DAY, to_date, to_micros
from wickwire.functions.columns import alias_columns
from wickwire.functions.prices import (
    BAR_KEY,
    SERIES_KEY,
    bar_return,
    exact_ratio_sort_key,
    is_valid_bar,
    ratio,
)
from wickwire.functions.statistics import correlation, slope
from wickwire.operators.lookups import filter_by_interval
from wickwire.operators.medians import exact_medians
from wickwire.operators.ranking import top_per_group
from wickwire.operators.segments import segment_series
from wickwire.scratch import materialize
from wickwire.sources.warehouse import read_table, read_tables

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin (1993).
MODIFIED_Z_SCALE = 0.6745
OUTLIER_Z_THRESHOLD = 3.5
MIN_RETURN_COUNT = 30

TOP_MOVER_COUNT = 10
LEADER_COUNT = 20
MIN_OVERLAPPING_BARS = 24


def compute_daily_volatility(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute daily realized volatility, turnover and VWAP from hourly bars."""
    hourly_bars = filter_by_interval(bars, intervals, "1h").filter(is_valid_bar())
    typical_price = (col("high_price") + col("low_price") + col("close_price")).cast(
        "double"
    ) / 3
    bar_volume = col("volume").cast("double")
    turnover = F.sum(bar_volume * typical_price)
    # The exact decimal sum detects volumes that net to zero; fall back to the double sum on overflow.
    total_volume = coalesce(try_sum("volume").cast("double"), F.sum(bar_volume))
    daily_stats = hourly_bars.groupBy(
        "symbol_id", to_date("open_time").alias("bar_date")
    ).agg(
        *alias_columns(
            bar_count=count("*"),
            volatility=sqrt(F.sum(log(ratio("close_price", "open_price")) ** 2)),
            turnover=turnover,
            vwap=try_divide(turnover, total_volume),
        )
    )
    window_7d = (
        Window.partitionBy("symbol_id")
        .orderBy(unix_date("bar_date"))
        .rangeBetween(-6, 0)
    )
    return daily_stats.withColumn("volatility_7d", avg("volatility").over(window_7d))


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery times."""
    close = col("close_price")
    peak = col("peak")
    time = col("open_time")
    valid_bars = materialize(bars.filter(is_valid_bar()).select(*BAR_KEY, close))
    segments = segment_series(valid_bars, SERIES_KEY, ["open_time"])
    with_peak = segments.running_max(segments.own(segments.rows), peak=close)
    # For a given peak the lowest close is the largest drawdown, so only one bar per peak needs the exact comparison.
    peak_periods = with_peak.groupBy(*SERIES_KEY, peak).agg(
        *alias_columns(
            peak_time=F.min(time),
            low=F.min(struct(close, time)),
            end=F.max(struct(time, close, peak)),
        )
    )
    sort_key = struct(exact_ratio_sort_key("low.close_price", peak), "low.open_time")
    drawdowns = peak_periods.groupBy(*SERIES_KEY).agg(
        *alias_columns(
            worst=min_by(struct(peak, "peak_time", "low"), sort_key), end=F.max("end")
        )
    )
    has_drawdown = col("worst.low.close_price") < col("worst.peak")
    metrics = alias_columns(
        max_drawdown=ratio(
            col("worst.peak") - col("worst.low.close_price"), "worst.peak"
        ),
        last_drawdown=ratio(col("end.peak") - col("end.close_price"), "end.peak"),
        peak_time=when(has_drawdown, col("worst.peak_time")),
        trough_time=when(has_drawdown, col("worst.low.open_time")),
    )
    drawdowns = materialize(drawdowns.select(*SERIES_KEY, *metrics, "worst.peak"))

    recovered = valid_bars.join(drawdowns, SERIES_KEY).filter(
        (time > col("trough_time")) & (close >= peak)
    )
    return drawdowns.drop("peak").join(
        recovered.groupBy(*SERIES_KEY).agg(F.min(time).alias("recovery_time")),
        SERIES_KEY,
        "left",
    )


def find_return_outliers(bars: DataFrame) -> DataFrame:
    """Find outlier returns per series using the modified z-score, based on the median absolute deviation (MAD)."""
    returns = materialize(
        bars.filter(is_valid_bar()).select(
            "kline_id", *BAR_KEY, bar_return().alias("bar_return")
        )
    )
    row_count = returns.count()
    medians = exact_medians(
        returns, SERIES_KEY, "bar_return", "centre", row_count
    ).filter(col("count") >= MIN_RETURN_COUNT)
    deviation = col("bar_return") - col("centre")
    abs_deviations = returns.join(medians, SERIES_KEY).withColumn(
        "distance", F.abs(deviation)
    )
    mads = exact_medians(
        abs_deviations, [*SERIES_KEY, "centre"], "distance", "spread", row_count
    )
    robust_z = try_divide(MODIFIED_Z_SCALE * deviation, "spread").alias("robust_z")
    return (
        returns.join(mads, SERIES_KEY)
        .select(*returns.columns, robust_z)
        .filter(F.abs("robust_z") > OUTLIER_Z_THRESHOLD)
    )


def rank_top_movers(
    bars: DataFrame,
    intervals: DataFrame,
    symbols: DataFrame,
    top_n: int = TOP_MOVER_COUNT,
) -> DataFrame:
    """Rank each day's top gainers and losers by exact daily return, breaking ties by lowest `symbol_id`."""
    close_price = col("close_price")
    open_price = col("open_price")
    daily_bars = filter_by_interval(bars, intervals, "1d").filter(
        is_valid_bar() & (to_micros("open_time") % DAY == 0)
    )
    movers = daily_bars.filter(close_price != open_price).join(symbols, "symbol_id")
    movers = movers.withColumns(
        {
            "bar_date": to_date("open_time"),
            "side": when(close_price > open_price, "gainer").otherwise("loser"),
            "size": exact_ratio_sort_key(
                greatest(close_price, open_price), least(close_price, open_price)
            ),
        }
    )
    ranked = top_per_group(
        movers, ["bar_date", "side"], [desc("size"), "symbol_id"], top_n, "place"
    )
    return ranked.select(
        "bar_date",
        "side",
        "place",
        "symbol_name",
        close_price,
        bar_return().alias("day_return"),
    )


def compute_leader_betas(
    bars: DataFrame, intervals: DataFrame, top_n: int = LEADER_COUNT
) -> DataFrame:
    """Compute the correlation and beta of each symbol's hourly returns against the `top_n` symbols by turnover.

    Leader returns are collected into one small array per hour, so each bar is joined only once.
    """
    hourly_bars = filter_by_interval(bars, intervals, "1h").filter(is_valid_bar())
    # Decimal sums do not depend on row order, so equal turnovers compare equal.
    notional = col("close_price") * col("volume")
    turnovers = hourly_bars.groupBy("symbol_id").agg(
        *alias_columns(exact=try_sum(notional), rough=F.sum(notional.cast("double")))
    )
    turnover_order = [
        coalesce(col("exact").cast("double"), "rough").desc(),
        desc("exact"),
        "symbol_id",
    ]
    leader_ids = [
        row["symbol_id"] for row in turnovers.orderBy(*turnover_order).take(top_n)
    ]

    returns = hourly_bars.select("symbol_id", "open_time", bar_return().alias("own"))
    returns_array = collect_list(
        struct(*alias_columns(leader_id=col("symbol_id"), led=col("own")))
    )
    leader_returns = (
        returns.filter(col("symbol_id").isin(leader_ids))
        .groupBy("open_time")
        .agg(returns_array.alias("all"))
    )
    pairs = returns.join(materialize(leader_returns), "open_time").select(
        "symbol_id", "own", inline("all")
    )
    return (
        pairs.filter(col("symbol_id") != col("leader_id"))
        .groupBy("symbol_id", "leader_id")
        .agg(
            *alias_columns(
                shared_bars=count("*"),
                correlation=correlation("led", "own"),
                beta=slope("led", "own"),
            )
        )
        .filter(col("shared_bars") >= MIN_OVERLAPPING_BARS)
    )


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily volatility, turnover and VWAP, with a seven-day rolling mean of volatility."""
    return compute_daily_volatility(
        *read_tables(spark, data_dir, "kline_fact", "interval_dim")
    )


def series_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' maximum and current drawdown."""
    return compute_max_drawdowns(read_table(spark, data_dir, "kline_fact"))


def bar_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose returns are outliers within their series."""
    return find_return_outliers(read_table(spark, data_dir, "kline_fact"))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return rank_top_movers(
        *read_tables(spark, data_dir, "kline_fact", "interval_dim", "symbol_dim")
    )


def leader_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's correlation and beta against each of the top twenty symbols by turnover."""
    return compute_leader_betas(
        *read_tables(spark, data_dir, "kline_fact", "interval_dim")
    )
