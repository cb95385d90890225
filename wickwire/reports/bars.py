"""Query, forward-fill, resample and downsample bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wickwire.functions.clock import (
    FIRST_MONDAY,
    HOUR,
    MINUTE,
    WEEK,
    floor_time,
    shift,
    to_micros,
)
from wickwire.functions.columns import alias_columns, integer_divide
from wickwire.functions.prices import (
    BAR_KEY,
    BARS_PER_REQUEST,
    SERIES_KEY,
    ohlcv_aggregates,
)
from wickwire.operators.lookups import filter_by_interval, lookup_interval_ids
from wickwire.operators.ranking import top_per_group
from wickwire.operators.segments import segment_series
from wickwire.scratch import materialize
from wickwire.sources.schemas import AMOUNTS, VOLUME
from wickwire.sources.warehouse import read_table, read_tables

CHART_BUCKETS = 100

# Maps each target interval to (source interval, bucket length, bucket origin).
RESAMPLE_TARGETS = {
    "1m": ("1s", MINUTE, 0),
    "4h": ("1h", 4 * HOUR, 0),
    "1w": ("1h", WEEK, FIRST_MONDAY),
}

_HOURS_PER_CHUNK = 10_000


def get_latest_bars(bars: DataFrame, limit: int = BARS_PER_REQUEST) -> DataFrame:
    """Return the latest `limit` bars per series; `recency` is 1 for the most recent."""
    latest_bars = top_per_group(bars, SERIES_KEY, [desc("open_time")], limit, "recency")
    return latest_bars.select(
        *SERIES_KEY, "recency", "open_time", "close_time", *AMOUNTS
    )


def with_next_open(bars: DataFrame) -> DataFrame:
    """Add `next_open`, the open time of the next bar in the series."""
    segments = segment_series(bars, SERIES_KEY, ["open_time"], after=1)
    return segments.own(
        segments.rows.withColumn("next_open", lead("open_time").over(segments.window))
    )


def forward_fill_hourly(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per symbol and hour from its first hourly bar to its last, forward-filling the close in gaps."""
    aligned_bars = filter_by_interval(bars, intervals, "1h").filter(
        to_micros("open_time") % HOUR == 0
    )
    missing_hours = coalesce(
        integer_divide(to_micros("next_open") - to_micros("open_time"), HOUR) - 1,
        lit(0),
    )
    # Explode the hours up to the next bar in chunks, to avoid building a huge array for a long gap.
    chunks = with_next_open(aligned_bars).withColumn("missing", missing_hours)
    chunks = chunks.withColumn(
        "first", explode(sequence(lit(0), "missing", lit(_HOURS_PER_CHUNK)))
    )
    chunk_end = least("missing", col("first") + _HOURS_PER_CHUNK - 1)
    hours_stale = col("stale")
    return chunks.withColumn("stale", explode(sequence("first", chunk_end))).select(
        "symbol_id",
        *alias_columns(
            open_time=shift("open_time", hours_stale * HOUR),
            close_price=col("close_price"),
            volume=when(hours_stale == 0, col("volume")).otherwise(0).cast(VOLUME),
            filled=hours_stale > 0,
            hours_stale=hours_stale.cast("int"),
        ),
    )


def resample(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    """Resample bars to all target intervals in one scan. Incomplete buckets are kept, along with their bar count."""
    interval_ids = lookup_interval_ids(
        intervals, *{source for source, _, _ in RESAMPLE_TARGETS.values()}
    )
    buckets = [
        when(
            col("interval_id") == lit(interval_ids[source]),
            struct(
                *alias_columns(
                    target=lit(target),
                    bucket_start=floor_time("open_time", length, origin),
                )
            ),
        )
        for target, (source, length, origin) in RESAMPLE_TARGETS.items()
    ]
    bucketed = bars.filter(col("interval_id").isin(*interval_ids.values())).select(
        "*", inline(array(*buckets))
    )
    return (
        bucketed.filter(col("target").isNotNull())
        .groupBy("symbol_id", "target", "bucket_start")
        .agg(*ohlcv_aggregates())
    )


def downsample(bars: DataFrame, num_buckets: int = CHART_BUCKETS) -> DataFrame:
    """Split each series into `num_buckets` equal time buckets; keep the first, last, lowest and highest close of each.

    These points render the same line chart as the full series (Jugel et al., "M4", 2014).
    """
    start = to_micros(F.min("open_time"))
    end = to_micros(F.max("open_time"))
    time_spans = materialize(
        bars.groupBy(*SERIES_KEY).agg(
            *alias_columns(start=start, length=greatest(end - start, lit(1)))
        )
    )
    elapsed = (to_micros("open_time") - col("start")).cast("decimal(20,0)")
    bucket = least(
        integer_divide(elapsed * num_buckets, col("length")), lit(num_buckets - 1)
    ).cast("int")

    open_time = col("open_time")
    close_price = col("close_price")
    aggregates = {
        "earliest": F.min(struct(open_time, close_price)),
        "latest": F.max(struct(open_time, close_price)),
        "lowest": F.min(struct(close_price, open_time)),
        "highest": F.min(struct(-close_price, open_time, close_price)),
    }
    distinct_points = array_distinct(
        array(
            *(struct(f"{name}.open_time", f"{name}.close_price") for name in aggregates)
        )
    )
    extrema = (
        bars.join(time_spans, SERIES_KEY)
        .groupBy(*SERIES_KEY, bucket.alias("slot"))
        .agg(*alias_columns(**aggregates))
    )
    return extrema.select("*", inline(distinct_points)).select(
        *BAR_KEY, "slot", "close_price"
    )


def latest_bars_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 bars per series, equivalent to a single exchange request."""
    return get_latest_bars(read_table(spark, data_dir, "kline_fact"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's hourly close prices with gaps forward-filled."""
    return forward_fill_hourly(
        *read_tables(spark, data_dir, "kline_fact", "interval_dim")
    )


def bar_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-second bars to one-minute candles, and hourly bars to four-hour and weekly candles."""
    return resample(*read_tables(spark, data_dir, "kline_fact", "interval_dim"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most 400 bars, preserving its peaks and troughs."""
    return downsample(read_table(spark, data_dir, "kline_fact"))
