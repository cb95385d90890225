"""Key and sort columns for OHLCV bars, and arithmetic on their decimal prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    max_by,
    min_by,
    rint,
    struct,
    try_sum,
    when,
)

from wickwire.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    integer_divide,
)

SERIES_KEY = ["symbol_id", "interval_id"]
SERIES_NATURAL_KEY = ["symbol_name", "interval_name"]
BAR_KEY = [*SERIES_KEY, "open_time"]
BAR_NATURAL_KEY = [*SERIES_NATURAL_KEY, "open_time"]
CLOSING_ORDER = ["close_time", "open_time"]

# Intervals polled from the exchange, and the maximum number of bars it returns per request.
POLLED_INTERVALS = ("1h", "1d")
BARS_PER_REQUEST = 1_000

# A tick is the smallest increment of a stored price.
TICKS_PER_UNIT = 10**10

_DIGITS_PER_STEP = 14


def is_valid_bar() -> Column:
    """Check that a bar's low is positive and that its open and close are between its low and high."""
    low = col("low_price")
    high = col("high_price")
    return (
        (low > 0)
        & col("open_price").between(low, high)
        & col("close_price").between(low, high)
    )


def ratio(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Return `price / base`, or null if `base` is not positive.

    Doubles represent integer ticks exactly, unlike decimal fractions, so scaling makes 1.1/1.0 equal to 3.3/3.0.
    """
    numerator, denominator = (
        rint(as_column(amount).cast("double") * TICKS_PER_UNIT)
        for amount in (price, base)
    )
    return when(denominator > 0, numerator / denominator)


def bar_return() -> Column:
    return ratio("close_price", "open_price") - 1


def bar_range() -> Column:
    return ratio(col("high_price") - col("low_price"), "close_price")


def exact_ratio_sort_key(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Build a sort key that orders ratios of positive prices exactly.

    Distinct ratios of 20-digit numbers differ within 40 decimal places; the long division computes 42.
    """
    dividend, divisor = (
        (as_column(amount) * TICKS_PER_UNIT).cast("decimal(20,0)")
        for amount in (price, base)
    )
    integer_part = ((dividend - dividend % divisor) / divisor).cast("decimal(20,0)")
    fraction_chunks = []
    for _ in range(3):
        dividend = dividend % divisor * 10**_DIGITS_PER_STEP
        fraction_chunks.append(integer_divide(dividend, divisor))
    return struct(
        integer_part.alias("whole"), array(*fraction_chunks).alias("decimals")
    )


def ohlcv_aggregates() -> list[Column]:
    """Return aggregates that roll up bars with distinct open times into one bar. Volume is null on overflow."""
    return alias_columns(
        open_price=min_by("open_price", "open_time"),
        high_price=F.max("high_price"),
        low_price=F.min("low_price"),
        close_price=max_by("close_price", "open_time"),
        volume=try_sum("volume"),
        bar_count=count("*"),
    )
