"""Per-key throttling: accept a row, then suppress that key's rows for a cooldown period."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wickwire.functions.clock import to_micros
from wickwire.functions.columns import alias_columns
from wickwire.operators.ranking import MAX_TOP_N, top_per_group
from wickwire.operators.segments import filter_strictly_increasing
from wickwire.scratch import materialize


def throttle_per_key(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cooldown_us: int,
    step: int = MAX_TOP_N,
) -> DataFrame:
    """Accept, in `msg_id` order, each row at least `cooldown_us` microseconds after its key's last accepted row.

    `history` holds previously accepted rows, numbered per key from 1 by `pass_no`. Each decision depends on the
    previous one, but a key's rows are never all collected at once: each iteration evaluates its next `step` eligible
    rows, then a parallel filter drops those suppressed by the latest accepted row. Most batches need one iteration.
    """
    keys = list(keys)
    pending = df.select(*keys, "msg_id", to_micros(time_col).alias("at"))
    state = history.groupBy(*keys).agg(
        *alias_columns(last_at=to_micros(F.max(time_col)), passes=F.max("pass_no"))
    )
    pending = pending.join(state.hint("rebalance"), keys, "left")
    results = []
    while True:
        # Rows already evaluated fall before the end of the cooldown, so they are never reprocessed.
        pending = pending.filter(
            _is_cooldown_elapsed(col("at"), col("last_at"), cooldown_us)
        )
        evaluated = materialize(
            _apply_cooldown(
                top_per_group(pending, keys, ["msg_id"], step, "_turn"),
                keys,
                cooldown_us,
            )
        )
        results.append(evaluated)
        unfinished = evaluated.filter(col("considered") == step)
        if unfinished.isEmpty():
            break
        state = unfinished.select(
            *keys,
            *alias_columns(
                last_at=element_at("chosen", -1)["at"],
                passes=col("passes") + size("chosen"),
            ),
        )
        pending = pending.select(*keys, "msg_id", "at").join(state, keys)
        pending = materialize(
            pending.filter(_is_cooldown_elapsed(col("at"), col("last_at"), cooldown_us))
        )
        if len(results) == 1:
            # A cooldown that suppresses a row also suppresses every subsequent row with an equal or earlier timestamp.
            pending = materialize(
                filter_strictly_increasing(pending, keys, ["msg_id"], "at")
            )

    accepted = reduce(DataFrame.union, results).select(
        "passes", posexplode("chosen").alias("place", "row")
    )
    return df.join(
        accepted.select(
            "row.msg_id", (col("passes") + col("place") + 1).alias("pass_no")
        ),
        "msg_id",
    )


def _is_cooldown_elapsed(
    event_time: Column, last_accepted_at: Column, cooldown_us: int
) -> Column:
    return last_accepted_at.isNull() | (event_time >= last_accepted_at + cooldown_us)


def _apply_cooldown(
    candidates: DataFrame, keys: list[str], cooldown_us: int
) -> DataFrame:
    def accept_if_eligible(acc: Column, row: Column) -> Column:
        last_accepted_at = coalesce(try_element_at(acc, lit(-1))["at"], col("last_at"))
        return when(
            _is_cooldown_elapsed(row["at"], last_accepted_at, cooldown_us),
            concat(acc, array(row)),
        ).otherwise(acc)

    queues = candidates.groupBy(*keys, "last_at", "passes").agg(
        sort_array(collect_list(struct("msg_id", "at"))).alias("queue")
    )
    empty_array = array().cast("array<struct<msg_id: bigint, at: bigint>>")
    return queues.select(
        *keys,
        *alias_columns(
            passes=coalesce("passes", lit(0)),
            considered=size("queue"),
            chosen=aggregate("queue", empty_array, accept_if_eligible),
        ),
    )
