"""Find the stored bars affected by a change, using one summary row per series and month.

Bars are partitioned by the month of their open time but ordered by close time, and no constraint links the two.
An *extent* maps one to the other: a series has at least `bar_count` bars that open in the month `month_start`, and
all of them close between `first_close` and `last_close`. Extents never shrink, so they also cover the previous close
times of updated bars.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from wickwire.functions.clock import DAY, to_date, to_year_month
from wickwire.functions.columns import alias_columns
from wickwire.operators.spans import TimeSpan, get_time_span
from wickwire.scratch import materialize

EXTENT_COLUMNS = {
    "month_start": "timestamp_ntz",
    "bar_count": "bigint",
    "first_close": "timestamp_ntz",
    "last_close": "timestamp_ntz",
}


def _truncate_to_month(time_col: str) -> Column:
    return trunc(to_date(time_col), "month")


def _month_start() -> Column:
    return _truncate_to_month("open_time").cast("timestamp_ntz").alias("month_start")


def compute_extents(
    changes: DataFrame, keys: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Compute the extents covering the changed bars, merged with any matching `existing` extents.

    The `gain` column of `changes` is 1 for an insert, 0 for an update and -1 for a delete.
    """
    aggregates = alias_columns(
        bar_count=F.sum("gain"),
        first_close=F.min("close_time"),
        last_close=F.max("close_time"),
    )
    extents = changes.groupBy(*keys, _month_start()).agg(*aggregates)
    if existing is None:
        return extents
    join_keys = [*keys, "month_start"]
    merged_cols = alias_columns(
        bar_count=col("bar_count") + coalesce("old.bar_count", lit(0)),
        first_close=least("first_close", "old.first_close"),
        last_close=greatest("last_close", "old.last_close"),
    )
    return extents.join(
        existing.select(*join_keys, struct(*EXTENT_COLUMNS).alias("old")),
        join_keys,
        "left",
    ).select(*join_keys, *merged_cols)


@dataclass(frozen=True)
class AffectedRanges:
    """Close-time ranges, from `since` to `until`, whose window frames are affected by a change. Ranges may overlap.

    `opened` spans the open times of the bars in these ranges and of the lookback bars their first frames require.
    """

    stretches: DataFrame
    keys: list[str]
    opened: TimeSpan

    def within(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return the rows whose `time_col` falls within an affected range of their series."""
        ranges = self.stretches.select(
            struct(*self.keys, "since", "until").alias("stretch")
        )
        same_series = [col(key) == col("stretch")[key] for key in self.keys]
        in_range = col(time_col).between(col("stretch.since"), col("stretch.until"))
        return df.join(ranges, [*same_series, in_range], "left_semi")

    def closed(self, bars: DataFrame) -> TimeSpan:
        """Return the span of current and previous close times in the affected ranges, given the bars they contain."""
        months = sequence(
            _truncate_to_month("since"),
            _truncate_to_month("last_change"),
            expr("INTERVAL 1 MONTH"),
        )
        changed = self.stretches.select(
            explode(array_append(months.cast("array<timestamp_ntz>"), col("until")))
        )
        return get_time_span(
            self.within(bars, "close_time").select("close_time").union(changed),
            "close_time",
        )


def find_affected_ranges(
    changes: DataFrame, extents: DataFrame, keys: Sequence[str], period: int
) -> AffectedRanges:
    """Find the ranges affected by `changes` for a lookback of `period` bars. `extents` must already include `changes`.

    Each month's changes form a separate range, so an outlier bar dated 1970 does not pull in all the years after it.
    """
    keys = list(keys)
    range_keys = [*keys, "since", "last_change"]
    window = Window.partitionBy(*range_keys)
    bar_count = col("bar_count")
    running_counts = {
        "is_back": F.sum(when(expr("last_close < since"), bar_count)).over(
            window.orderBy(desc("first_close"))
        ),
        "is_ahead": F.sum(when(expr("first_close > last_change"), bar_count)).over(
            window.orderBy("last_close")
        ),
    }
    bounds = alias_columns(
        run_up_from=coalesce(
            F.max(when(col("is_back"), col("first_close"))), F.min("first_close")
        ),
        until=coalesce(
            F.min(when(col("is_ahead"), col("last_close"))), F.max("last_close")
        ),
        months=collect_list(struct("month_start", "first_close", "last_close")),
    )
    joined = _get_changed_ranges(changes, extents, keys).join(extents, keys)
    flagged = joined.withColumns(
        {name: count >= period for name, count in running_counts.items()}
    )
    overlapping = F.filter(
        "months",
        lambda m: (m.last_close >= col("run_up_from"))
        & (m.first_close <= col("until")),
    )
    ranges = materialize(
        flagged.groupBy(*range_keys)
        .agg(*bounds)
        .withColumn("months", overlapping["month_start"])
    )
    open_span = get_time_span(
        ranges.select(explode("months").alias("month_start")), "month_start"
    )
    return AffectedRanges(
        ranges.drop("months"), keys, replace(open_span, end=open_span.end + 31 * DAY)
    )


def _get_changed_ranges(
    changes: DataFrame, extents: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the first and last changed close time per series and month.

    Updated and deleted bars use their whole extent, since the previous close time could be anywhere within it.
    """
    bounds = alias_columns(since=F.min("close_time"), last_change=F.max("close_time"))
    inserted = (
        changes.filter("gain > 0")
        .groupBy(*keys, to_year_month("close_time").alias("month"))
        .agg(*bounds)
        .drop("month")
    )
    modified = extents.join(
        changes.filter("gain <= 0").select(*keys, _month_start()),
        [*keys, "month_start"],
        "semi",
    )
    return inserted.union(
        modified.select(*keys, "first_close", "last_close")
    ).distinct()
