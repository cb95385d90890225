"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Spark's built-in truncation and epoch functions convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers avoid that conversion. Durations are integer microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    find_in_set,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    split_part,
    substr,
    timestamp_add,
    try_multiply,
    when,
)

from wickwire.functions.columns import ColumnOrName, as_column

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
FIRST_MONDAY = 4 * DAY

_MAX_INTERVAL_MICROS = 2**62
_LAST_MILLISECOND_OF_9999 = 253_402_300_799_999
_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}

_WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_TIME_PATTERN = rf"{_HOUR_PATTERN}:[0-5]\d:[0-5]\d"
_FEED_DATE_PATTERN = rf"\A(?:{'|'.join(_WEEKDAYS)}), \d\d? (?:{'|'.join(_MONTHS)}) \d{{4}} {_TIME_PATTERN} [+-]{_HOUR_PATTERN}[0-5]\d\z"
_OFFSET_TIME_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d {_TIME_PATTERN}[+-]{_HOUR_PATTERN}:[0-5]\d\z"
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((as_column(timestamp) - _epoch()).cast("decimal(18,6)") * SECOND).cast(
        "long"
    )


def from_micros(micros: Column | int) -> Column:
    return shift(_epoch(), micros)


def shift(timestamp: ColumnOrName, micros: Column | int) -> Column:
    return timestamp_add("MICROSECOND", lit(micros).cast("long"), timestamp)


def floor_time(
    timestamp: ColumnOrName, duration: Column | int, origin: Column | int = 0
) -> Column:
    """Floor a timestamp to the start of its bucket. Buckets have the given duration and are aligned to `origin`."""
    return shift(timestamp, -pmod(to_micros(timestamp) - origin, lit(duration)))


def round_to_second(timestamp: ColumnOrName) -> Column:
    """Round half up to the nearest second, matching how the warehouse stores timestamps."""
    return floor_time(shift(timestamp, SECOND // 2), SECOND)


def to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def to_year_month(timestamp: ColumnOrName) -> Column:
    """Return the year and month as a yyyyMM integer, e.g. 202503."""
    return F.year(to_date(timestamp)) * 100 + F.month(to_date(timestamp))


def interval_length(interval: ColumnOrName) -> Column:
    """Parse an interval like `15m` to microseconds; null unless it is a positive integer followed by s, m, h or d."""
    interval = as_column(interval)
    amount = substr(interval, lit(1), length(interval) - 1).try_cast("long")
    unit = coalesce(
        *(when(interval.endswith(suffix), micros) for suffix, micros in _UNITS.items())
    )
    return when(
        interval.rlike(r"\A0*[1-9]\d*[smhd]\z"),
        coalesce(try_multiply(amount, unit), lit(_MAX_INTERVAL_MICROS)),
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse integer epoch milliseconds to a timestamp; null if invalid or outside the years 1970 to 9999."""
    millis = text.try_cast("long")
    return when(
        millis.between(0, _LAST_MILLISECOND_OF_9999), from_micros(millis * MILLISECOND)
    )


def feed_date_to_offset_time(text: ColumnOrName) -> Column:
    """Rewrite `Tue, 4 Mar 2025 09:30:00 +0700` as `2025-03-04 09:30:00+07:00`; null for any other form."""
    day, month, year, time_of_day, offset = (
        split_part(text, lit(" "), lit(position)) for position in range(2, 7)
    )
    month_number = find_in_set(month, lit(",".join(_MONTHS))).cast("string")
    date = concat_ws("-", year, lpad(month_number, 2, "0"), lpad(day, 2, "0"))
    iso_offset = when(offset == "-0000", "+00:00").otherwise(
        overlay(offset, lit(":"), 4, 0)
    )
    return when(
        as_column(text).rlike(_FEED_DATE_PATTERN),
        concat(date, lit(" "), time_of_day, iso_offset),
    )


def parse_offset_time(text: ColumnOrName) -> Column:
    """Parse a string like `2025-03-04 09:30:00+07:00` to a UTC timestamp; null for other formats or invalid dates."""
    text = as_column(text)
    local_time = text.substr(1, 19).try_cast("timestamp_ntz")
    offset = (
        text.substr(21, 2).try_cast("long") * HOUR
        + text.substr(24, 2).try_cast("long") * MINUTE
    )
    to_utc_sign = when(text.substr(20, 1) == "+", -1).otherwise(1)
    return when(
        text.rlike(_OFFSET_TIME_PATTERN), shift(local_time, to_utc_sign * offset)
    )
