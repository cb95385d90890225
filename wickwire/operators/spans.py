"""Time and id ranges of a batch, expressed as filters that can be pushed down to scans of a much longer history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from wickwire.functions.clock import from_micros, to_year_month, to_micros
from wickwire.functions.columns import ColumnOrName

_MAX_LISTED_MONTHS = 240
_MAX_TIMESTAMP_MICROS = 2**58


@dataclass(frozen=True)
class TimeSpan:
    """An inclusive range from `start` to `end` in microseconds. If set, `months` lists the only relevant months."""

    start: int
    end: int
    months: tuple[int, ...] | None = None

    def widened(self, before: int = 0, after: int = 0) -> TimeSpan:
        return TimeSpan(self.start - before, self.end + after)

    def onward(self) -> TimeSpan:
        return TimeSpan(self.start, _MAX_TIMESTAMP_MICROS)

    def holds(self, time_col: str) -> Column:
        return col(time_col).between(from_micros(self.start), from_micros(self.end))

    def holds_month(self, month_col: str) -> Column:
        if self.months is not None:
            return col(month_col).isin(*self.months)
        return col(month_col).between(
            to_year_month(from_micros(self.start)), to_year_month(from_micros(self.end))
        )


def get_time_span(df: DataFrame, time_col: ColumnOrName) -> TimeSpan:
    """Return the span of `time_col` with its distinct months, so one outlier date does not force a full history scan."""
    start, end, months = df.agg(
        to_micros(F.min(time_col)),
        to_micros(F.max(time_col)),
        collect_set(to_year_month(time_col)),
    ).first()
    if start is None:
        return TimeSpan(_MAX_TIMESTAMP_MICROS, _MAX_TIMESTAMP_MICROS)
    return TimeSpan(
        start, end, tuple(months) if len(months) <= _MAX_LISTED_MONTHS else None
    )


def filter_to_value_range(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Keep the rows whose `column` lies between its minimum and maximum in `reference_df`.

    Unlike a join, this is pushed down to the scan, which skips files of older ids, or all if `reference_df` is empty.
    """
    min_value, max_value = reference_df.agg(F.min(column), F.max(column)).first()
    return df.filter(col(column).between(min_value, max_value))
