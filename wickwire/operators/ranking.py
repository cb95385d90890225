"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from wickwire.functions.columns import ColumnOrName
from wickwire.operators.balance import task_count

# Up to this rank, Spark applies the per-group limit in each map task, before the shuffle.
MAX_TOP_N = 1_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group in the given order, numbered from 1 in `rank_col`."""
    if n > MAX_TOP_N:
        # Take the top N per salted key first, so that no single task sorts all rows of a hot key.
        salt = pmod(xxhash64(*df.columns), lit(task_count(df.sparkSession)))
        salted_rank = row_number().over(
            Window.partitionBy(*keys, salt).orderBy(*order_by)
        )
        df = df.withColumn(rank_col, salted_rank).filter(col(rank_col) <= n)
    group_rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, group_rank).filter(col(rank_col) <= n)
