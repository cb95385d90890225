"""Exact medians of groups too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    get,
    greatest,
    least,
    median,
    percentile_approx,
    when,
)

from wickwire.scratch import materialize


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_group_size: int,
) -> DataFrame:
    """Compute each group's `count` and median of `value_col` in two passes, using about O(sqrt(n)) memory per group.

    A quantile sketch gives lower and upper bounds for the middle values. Clamping to those bounds preserves the
    median and leaves few distinct values for the exact aggregate to count.
    """
    accuracy = max(math.isqrt(max_group_size), 100)
    margin = 4 / accuracy
    bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    # Skip the bounds for small groups, where the margin is less than one row and clamping is unnecessary.
    bounds_df = df.groupBy(*keys).agg(
        when(count("*") > accuracy, bounds).alias("_bracket")
    )
    clamped = least(greatest(value_col, get("_bracket", 0)), get("_bracket", 1))
    joined_df = df.join(materialize(bounds_df), list(keys))
    return materialize(
        joined_df.groupBy(*keys).agg(
            median(clamped).alias(output_col), count("*").alias("count")
        )
    )
