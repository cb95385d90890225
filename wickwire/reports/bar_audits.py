"""Data quality checks for stored bars: invalid values, gaps, coverage and cross-interval reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
)

from wickwire.functions.clock import DAY, to_date, interval_length, shift, to_micros
from wickwire.functions.columns import (
    first_matching_label,
    alias_columns,
    explode_labels,
    integer_divide,
)
from wickwire.functions.prices import (
    BAR_KEY,
    BARS_PER_REQUEST,
    SERIES_NATURAL_KEY,
    POLLED_INTERVALS,
    SERIES_KEY,
    ohlcv_aggregates,
)
from wickwire.operators.lookups import lookup_interval_ids
from wickwire.reports.bars import with_next_open
from wickwire.scratch import materialize
from wickwire.sources.schemas import AMOUNTS
from wickwire.sources.warehouse import read_tables


def _get_interval_lengths(intervals: DataFrame) -> DataFrame:
    return intervals.select(
        "interval_id", interval_length("interval_name").alias("length")
    )


def find_invalid_bars(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. Length and alignment checks require a parsable interval name."""
    open_price, high_price, low_price, close_price, volume = map(col, AMOUNTS)
    rules = {
        "nonpositive_price": least(open_price, high_price, low_price, close_price) <= 0,
        "outside_range": ~(
            open_price.between(low_price, high_price)
            & close_price.between(low_price, high_price)
        ),
        "negative_volume": volume < 0,
        "time_order": col("close_time") <= col("open_time"),
        "wrong_length": to_micros("close_time") - to_micros("open_time")
        != col("length"),
        "off_grid": to_micros("open_time") % col("length") != 0,
    }
    row_violations = explode_labels(
        bars.join(_get_interval_lengths(intervals), "interval_id", "left"),
        "rule",
        rules,
    )
    # Only the overlap rule needs a shuffle, which moves the timestamps but not the OHLCV values.
    overlapping = with_next_open(bars).filter(col("close_time") > col("next_open"))
    columns = ["kline_id", "rule", *BAR_KEY]
    return row_violations.select(*columns).union(
        overlapping.withColumn("rule", lit("overlap")).select(*columns)
    )


def find_gaps(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the gaps between consecutive bars where at least one full bar is missing."""
    missing_count = (
        integer_divide(to_micros("next_open") - to_micros("open_time"), col("length"))
        - 1
    )
    gaps = (
        with_next_open(bars)
        .join(_get_interval_lengths(intervals), "interval_id")
        .withColumn("missing_bars", missing_count)
    )
    return gaps.filter(col("missing_bars") > 0).select(
        *SERIES_KEY,
        *alias_columns(
            gap_start=shift("open_time", col("length")), gap_end=col("next_open")
        ),
        "missing_bars",
        ceil(col("missing_bars") / BARS_PER_REQUEST).alias("requests"),
    )


def check_coverage(
    symbols: DataFrame, intervals: DataFrame, bars: DataFrame
) -> DataFrame:
    """Label each symbol and polled interval as `missing`, `stale` (lags the market by a bar or more) or `current`."""
    interval_ids = lookup_interval_ids(intervals, *POLLED_INTERVALS)
    polled_bars = bars.filter(col("interval_id").isin(*interval_ids.values()))
    aggregates = alias_columns(
        bar_count=count("*"),
        first_open_time=F.min("open_time"),
        last_open_time=F.max("open_time"),
    )
    series_stats = materialize(polled_bars.groupBy(*SERIES_KEY).agg(*aggregates))
    market_times = series_stats.groupBy("interval_id").agg(
        F.max("last_open_time").alias("market_time")
    )

    interval_structs = [
        struct(
            *alias_columns(
                interval_name=lit(name),
                interval_id=lit(interval_ids[name]).cast("long"),
            )
        )
        for name in interval_ids
    ]
    expected_series = symbols.select("*", inline(array(*interval_structs))).filter(
        col("interval_id").isNotNull()
    )
    is_stale = shift("last_open_time", interval_length("interval_name")) <= col(
        "market_time"
    )
    return (
        expected_series.join(series_stats, SERIES_KEY, "left")
        .join(broadcast(market_times), "interval_id", "left")
        .select(
            *SERIES_NATURAL_KEY,
            coalesce("bar_count", lit(0)).alias("bar_count"),
            "first_open_time",
            "last_open_time",
            first_matching_label(
                {"missing": col("last_open_time").isNull(), "stale": is_stale},
                "current",
            ).alias("status"),
        )
    )


def reconcile_days(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compare each daily bar with the OHLCV aggregate of that day's hourly bars."""
    interval_ids = lookup_interval_ids(intervals, "1h", "1d")
    day_key = ["symbol_id", to_date("open_time").alias("bar_date")]
    hourly_rollup = (
        bars.filter(col("interval_id") == lit(interval_ids["1h"]))
        .groupBy(*day_key)
        .agg(*ohlcv_aggregates())
    )
    daily_bars = bars.filter(
        (col("interval_id") == lit(interval_ids["1d"]))
        & (to_micros("open_time") % DAY == 0)
    )
    joined = hourly_rollup.select(
        "symbol_id", "bar_date", "bar_count", struct(*AMOUNTS).alias("summed")
    ).join(
        daily_bars.select(*day_key, struct(*AMOUNTS).alias("daily")),
        ["symbol_id", "bar_date"],
        "full",
    )
    status_rules = {
        "no_daily": col("daily").isNull(),
        "no_hourly": col("summed").isNull(),
        "incomplete": col("bar_count") != 24,
        "match": col("summed") == col("daily"),
    }
    return joined.select(
        "symbol_id",
        "bar_date",
        *alias_columns(
            hourly_bars=coalesce("bar_count", lit(0)),
            hourly_close=col("summed.close_price"),
            daily_close=col("daily.close_price"),
            status=first_matching_label(status_rules, "mismatch"),
        ),
    )


def bar_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored bars with invalid prices, volumes or timestamps."""
    return find_invalid_bars(
        *read_tables(spark, data_dir, "kline_fact", "interval_dim")
    )


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps in each series and the number of exchange requests needed to backfill each gap."""
    return find_gaps(*read_tables(spark, data_dir, "kline_fact", "interval_dim"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol's hourly and daily bars are current, stale or missing."""
    return check_coverage(
        *read_tables(spark, data_dir, "symbol_dim", "interval_dim", "kline_fact")
    )


def daily_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's daily bars against its hourly bars."""
    return reconcile_days(*read_tables(spark, data_dir, "kline_fact", "interval_dim"))
