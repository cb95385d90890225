"""Ids and row numbers without a global window."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
)

from wickwire.operators.balance import task_count
from wickwire.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def with_unique_ids(df: DataFrame, id_col: str, after: int = 0) -> DataFrame:
    """Assign unique ids greater than `after` without an extra pass. Write the result before using it.

    Ids are interleaved across partitions to keep gaps small; Spark's built-in ids jump by billions between partitions.
    """
    num_partitions = task_count(df.sparkSession)
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return df.coalesce(num_partitions).withColumn(
        id_col, row_index * num_partitions + spark_partition_id() + (after + 1)
    )


def number_rows(
    df: DataFrame, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows consecutively from `after + 1`, following any sort order, and return them with the row count.

    Rows are numbered within each partition and materialized, so losing an executor cannot change the numbering.
    Only one count per partition is collected, to compute the partition offsets.
    """
    staged_df = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    partition_id = shiftright("_serial", _ROW_BITS).cast("int")
    row_counts = dict(staged_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    offset = get(
        split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>"), partition_id
    )
    numbered_df = staged_df.withColumn(
        output_col, offset + col("_serial").bitwiseAND(2**_ROW_BITS - 1)
    )
    return numbered_df.drop("_serial"), sum(row_counts.values())


def iter_ordered_batches(
    df: DataFrame, order_col: str, batch_size: int | None
) -> Iterator[DataFrame]:
    """Yield non-empty batches of at most `batch_size` rows in `order_col` order, or all rows if the size is None."""
    if batch_size is None:
        yield from () if df.isEmpty() else (df,)
        return
    if batch_size < 1:
        raise ValueError("the size of a part must be positive")
    numbered_df, row_count = number_rows(df.orderBy(order_col), "_place")
    for offset in range(0, row_count, batch_size):
        yield numbered_df.filter(
            col("_place").between(offset + 1, offset + batch_size)
        ).drop("_place")
