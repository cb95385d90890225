"""Deduplication by key. Uses aggregates so that duplicates are combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    values = struct(*(column for column in df.columns if column not in keys))
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(values, sort_key).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` columns."""
    return _select_per_key(df, keys, order_by, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` columns."""
    return _select_per_key(df, keys, order_by, max_by)


def filter_to_incoming_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key appears in `incoming`.

    As long as `incoming` is small, `existing` is scanned but not shuffled. Use this before an anti or left join,
    which can only broadcast the existing side and would otherwise shuffle the full history for every batch.
    """
    return existing.join(incoming.select(*keys).distinct(), list(keys), "left_semi")
