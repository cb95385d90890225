"""Exponentially decayed sums, parallelized within each series and computed entirely in the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, exp, lit, pmod, struct

from wickwire.scratch import materialize

# exp(-x) underflows to zero in double precision at or above this exponent.
_UNDERFLOW_EXPONENT = 746
# Below this exponent, values up to 1e90 can be multiplied by exp(x) without overflow.
_MAX_GROWTH_EXPONENT = 500


class DecayTerm(NamedTuple):
    """A value whose weight is `exp(-rate * age)`."""

    value: Column
    rate: float


def with_decayed_sums(
    df: DataFrame, keys: Sequence[str], clock: str, block: int, **terms: DecayTerm
) -> DataFrame:
    """Add each term's decayed sum per key, over the rows at or before the current row's integer `clock` value.

    Rows are partitioned into blocks of `block` ticks. Within a block, values are scaled to the block's start, which
    turns the recurrence into a running sum. The totals of all preceding blocks are then added, decayed by their
    distance. A task therefore holds only one block's rows, or one total per block.
    """
    rates = [term.rate for term in terms.values()]
    if max(rates) * block > _MAX_GROWTH_EXPONENT:
        raise ValueError("the block is too long for so fast a rate")
    partition_cols = [*keys, "_block"]
    offset = pmod(col(clock), lit(block))
    scaled_values = {
        name: term.value * exp(offset * term.rate) for name, term in terms.items()
    }
    scaled_df = materialize(
        df.withColumns({"_block": col(clock) - offset, **scaled_values})
    )

    lookback = math.ceil(_UNDERFLOW_EXPONENT / min(rates)) + block
    preceding = Window.partitionBy(*keys).orderBy("_block").rangeBetween(-lookback, -1)
    block_end_sums = [
        (F.sum(name) * math.exp(-block * term.rate)).alias(name)
        for name, term in terms.items()
    ]
    block_totals = scaled_df.groupBy(*partition_cols).agg(*block_end_sums)
    carry_df = block_totals.withColumn(
        "_earlier", collect_list(struct("_block", *terms)).over(preceding)
    ).select(
        *partition_cols,
        *(
            _sum_preceding_blocks(name, term.rate, block).alias(f"_carried_{name}")
            for name, term in terms.items()
        ),
    )

    running_window = Window.partitionBy(*partition_cols).orderBy(clock)
    decayed_sums = {
        name: (col(f"_carried_{name}") + F.sum(name).over(running_window))
        * exp(-offset * term.rate)
        for name, term in terms.items()
    }
    return (
        scaled_df.join(carry_df, partition_cols)
        .withColumns(decayed_sums)
        .select(*df.columns, *terms)
    )


def _sum_preceding_blocks(name: str, rate: float, block: int) -> Column:
    def add_decayed_total(acc: Column, block_total: Column) -> Column:
        return acc + block_total[name] * exp(
            (block_total["_block"] + block - col("_block")) * rate
        )

    return aggregate("_earlier", lit(0.0), add_decayed_total)
