"""Time-bounded lookback from probe rows to events, without a range join.

Probes and events are unioned into one timeline, partitioned by key and time block. Events near the end of a block
are replicated into the next, so each block covers the full lookback of its probes. The cost is one sort regardless
of either side's density, and hot keys are spread across blocks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    try_divide,
)

from wickwire.functions.clock import to_micros
from wickwire.functions.columns import ColumnOrName, alias_columns


def build_lookback_timeline(
    probes: DataFrame, events: DataFrame, key: str, lookback: int
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of both inputs, flagged with `is_probe`, and its window. Both need `key` and `at` (microseconds).

    The window contains every event of a probe's key up to `lookback` before it. Events should be unique per timestamp.
    """
    block_size = 4 * lookback
    block, next_block = (
        (col("at") + offset) - pmod(col("at") + offset, lit(block_size))
        for offset in (0, lookback)
    )
    probes = probes.withColumns({"_block": block, "is_probe": lit(True)})
    events = events.withColumn(
        "_block", explode(array_distinct(array(block, next_block)))
    )
    timeline = probes.unionByName(
        events.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )
    return timeline, Window.partitionBy(key, "_block").orderBy("at")


def with_recent_sentiment(
    df: DataFrame, articles: DataFrame, end: ColumnOrName, lookbacks: Mapping[str, int]
) -> DataFrame:
    """Add the symbol's article count (`count_<name>`) and mean score (`mean_<name>`) for each lookback before `end`.

    Each range is start-inclusive and end-exclusive. With no articles, the count is 0 and the mean is null.
    """
    events = articles.groupBy("symbol_id", to_micros("created_date").alias("at")).agg(
        *alias_columns(_articles=F.count("*"), _scores=F.sum("sentiment_score"))
    )
    timeline, window = build_lookback_timeline(
        df.withColumn("at", to_micros(end)),
        events,
        "symbol_id",
        max(lookbacks.values()),
    )
    # Running totals cost one update per row, whereas a sliding frame would be re-aggregated for every row.
    totals = {
        f"{column}_{offset}": F.sum(coalesce(column, lit(0))).over(
            window.rangeBetween(Window.unboundedPreceding, -offset - 1)
        )
        for column in ("_articles", "_scores")
        for offset in (0, *lookbacks.values())
    }
    metrics = {}
    for name, lookback in lookbacks.items():
        count, score_sum = (
            col(f"{column}_0") - col(f"{column}_{lookback}")
            for column in ("_articles", "_scores")
        )
        metrics |= {
            f"count_{name}": count,
            f"mean_{name}": try_divide(score_sum, count),
        }
    return (
        timeline.withColumns(totals)
        .filter("is_probe")
        .fillna(0, list(totals))
        .select(*df.columns, *alias_columns(**metrics))
    )
