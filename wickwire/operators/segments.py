"""Exact ordered windows over series of any length.

A plain window sorts a whole series in one task. `segment_series` first measures each series and splits only the
skewed ones. Their rows are counted in narrow range buckets on the sort column, and consecutive buckets are packed
into segments of roughly equal size. Each segment also gets a copy of the neighbouring buckets that its window
frames overlap. The rows are still shuffled only once, by series and segment.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log2,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from wickwire.functions.clock import to_micros
from wickwire.functions.columns import alias_columns
from wickwire.operators.balance import task_count
from wickwire.scratch import materialize

# Config key for the maximum number of rows a series may have before it is split.
MAX_SERIES_LENGTH_KEY = "spark.wickwire.longestSeries"

_MIN_SKEW_THRESHOLD = 20_000
_MAX_SKEW_THRESHOLD = 10_000_000
_SEGMENTS_PER_TASK = 4
_BUCKETS_PER_SEGMENT = 32


@dataclass(frozen=True)
class Segments:
    """Rows prepared for window functions. Compute over `window`, then drop the overlap rows with `own`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @property
    def partition(self) -> list[str]:
        return [*self.keys, "_segment"] if self.is_cut else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def numbered(self) -> DataFrame:
        """The rows with `position`, each row's zero-based index within its whole series."""
        local_index = row_number().over(self.window).cast("long") - 1
        return self.rows.withColumn(
            "position",
            local_index + coalesce("_offset", lit(0)) if self.is_cut else local_index,
        )

    def own(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows copied from other segments, so each input row appears exactly once."""
        return (
            df.filter(coalesce("_own", lit(True))).drop("_own", "_offset")
            if self.is_cut
            else df
        )

    def running_max(
        self, df: DataFrame, *, earlier_only: bool = False, **values: Column
    ) -> DataFrame:
        """Add each value's running maximum per series, excluding the current row if `earlier_only`. Apply `own` first."""
        return self._running(df, values, F.max, greatest, earlier_only)

    def running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running sum per series. Apply `own` first."""
        return self._running(
            df, values, F.sum, lambda a, b: coalesce(a + b, a, b), earlier_only=False
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if a running aggregate would otherwise compute it twice."""
        return materialize(df) if self.is_cut else df

    def _running(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        earlier_only: bool,
    ) -> DataFrame:
        frame = self.window.rowsBetween(
            Window.unboundedPreceding, -1 if earlier_only else 0
        )
        partial_df = df.withColumns(
            {name: aggregate(value).over(frame) for name, value in values.items()}
        )
        if not self.is_cut:
            return partial_df
        carry_cols = {name: f"_carried_{name}" for name in values}
        segment_totals = (
            df.filter(col("_segment").isNotNull())
            .groupBy(*self.partition)
            .agg(
                *(
                    aggregate(value).alias(carry_cols[name])
                    for name, value in values.items()
                )
            )
        )
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy("_segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = segment_totals.withColumns(
            {carry: aggregate(carry).over(preceding) for carry in carry_cols.values()}
        )
        return (
            partial_df.join(materialize(carry_df), self.partition, "left")
            .withColumns(
                {
                    name: combine(col(name), col(carry))
                    for name, carry in carry_cols.items()
                }
            )
            .drop(*carry_cols.values())
        )


def segment_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: int = 0,
    after: int = 0,
) -> Segments:
    """Segment the series identified by `keys` for windows of at most `before` preceding and `after` following rows.

    The keys and the first sort column, a timestamp or integer, must not be null. Rows that tie on these stay in one
    segment. These columns are scanned to measure the series, so materialize the input if it is expensive to compute.
    """
    is_timestamp = isinstance(df.schema[order_by[0]].dataType, TimestampNTZType)

    def to_double(value: Column) -> Column:
        return (to_micros(value) if is_timestamp else value).cast("double")

    # Hash collisions are harmless: the colliding series just share a bucket width.
    series_hash = xxhash64(*keys).alias("_series")
    size = col("_size")
    stats = alias_columns(
        _size=count("*"),
        _spacing=(to_double(F.max(order_by[0])) - to_double(F.min(order_by[0])))
        / count("*"),
    )
    skewed_series, skew_threshold = _find_skewed_series(
        df, df.groupBy(series_hash).agg(*stats)
    )
    if skewed_series is None:
        return Segments(df, keys, order_by, is_cut=False)

    # Narrow the buckets until none is oversized. Another pass is needed only where rows are clustered.
    segment_size = max(skew_threshold // _SEGMENTS_PER_TASK, _BUCKETS_PER_SEGMENT)
    spacings = skewed_series.select("_series", "_spacing")
    bucket_id = floor(
        to_double(col(order_by[0])) / _bucket_width(col("_spacing"), segment_size)
    )
    while True:
        bucketed_df = (
            df.select("*", series_hash)
            .join(spacings, "_series", "left")
            .select(*df.columns, bucket_id.alias("_cell"))
        )
        buckets = materialize(
            bucketed_df.dropna(subset="_cell").groupBy(*keys, "_cell").agg(*stats)
        )
        oversized_df = buckets.filter(
            (size > segment_size / 2) & (col("_spacing") > 0)
        ).select(series_hash, "_spacing")
        if oversized_df.isEmpty():
            break
        spacings = materialize(
            spacings.union(oversized_df)
            .groupBy("_series")
            .agg(F.min("_spacing").alias("_spacing"))
        )

    assignments = materialize(
        _assign_buckets_to_segments(buckets, keys, segment_size, before, after)
    )
    return Segments(
        bucketed_df.join(assignments, [*keys, "_cell"], "left").drop("_cell"),
        keys,
        order_by,
        is_cut=True,
    )


def _find_skewed_series(
    df: DataFrame, series_stats: DataFrame
) -> tuple[DataFrame | None, int]:
    """Return the statistics of the skewed series (None if there are none) and the skew threshold in rows.

    Unless configured, the threshold is the average row count per task, clamped to a fixed range.
    """
    num_tasks = task_count(df.sparkSession)
    configured_threshold = int(df.sparkSession.conf.get(MAX_SERIES_LENGTH_KEY, "0"))
    splittable_df = series_stats.filter(col("_spacing") > 0)
    total_rows, max_size = series_stats.agg(
        F.sum("_size"), F.max(when(col("_spacing") > 0, col("_size")))
    ).first()
    threshold = configured_threshold or min(
        max((total_rows or 0) // num_tasks, _MIN_SKEW_THRESHOLD), _MAX_SKEW_THRESHOLD
    )
    return (
        materialize(splittable_df.filter(col("_size") > threshold))
        if (max_size or 0) > threshold
        else None
    ), threshold


def _bucket_width(spacing: Column, segment_size: int) -> Column:
    """Return the bucket width as a whole power of two, so dividing doubles by it is exact; null if `spacing` is null."""
    exponent = floor(log2(spacing * segment_size / _BUCKETS_PER_SEGMENT))
    return F.pow(2.0, when(exponent < 0, 0).otherwise(exponent))


def _assign_buckets_to_segments(
    buckets: DataFrame, keys: Sequence[str], segment_size: int, before: int, after: int
) -> DataFrame:
    """Return one row per bucket and segment that owns or overlaps it, with the offset of the segment's first row."""
    series_window = Window.partitionBy(*keys)
    assigned_df = (
        buckets.withColumn("_end", F.sum("_size").over(series_window.orderBy("_cell")))
        .withColumn("_start", col("_end") - col("_size"))
        .withColumn("_home", floor(col("_start") / segment_size))
    )
    target_segments = [array("_home")]
    if before:
        by_start = series_window.orderBy("_start")
        assigned_df = assigned_df.withColumn(
            "_starting", collect_set("_home").over(by_start.rangeBetween(0, before - 1))
        )
        target_segments.append(coalesce(lead("_starting").over(by_start), array()))
    if after:
        by_end = series_window.orderBy("_end")
        assigned_df = assigned_df.withColumn(
            "_ending", collect_set("_home").over(by_end.rangeBetween(1 - after, 0))
        )
        target_segments.append(coalesce(lag("_ending").over(by_end), array()))
    return (
        assigned_df.withColumn("_segments", array_distinct(concat(*target_segments)))
        .withColumn("_segment", explode("_segments"))
        .select(
            *keys,
            "_cell",
            "_segment",
            (col("_segment") == col("_home")).alias("_own"),
            F.min("_start")
            .over(Window.partitionBy(*keys, "_segment"))
            .alias("_offset"),
        )
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum of `value_col` over the preceding rows of each series; null for the first row."""
    segments = segment_series(df, keys, order_by)
    with_max_df = segments.running_max(
        segments.own(segments.rows), earlier_only=True, **{output_col: col(value_col)}
    )
    return with_max_df.select(*df.columns, output_col)


def filter_strictly_increasing(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Keep the rows whose `value_col` exceeds that of every preceding row in their series."""
    with_max_df = with_preceding_max(df, keys, order_by, value_col, "_highest")
    return with_max_df.filter(
        col("_highest").isNull() | (col(value_col) > col("_highest"))
    ).drop("_highest")
