"""Incremental change detection: the bars written since a job last ran, and the ranges they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wickwire.functions.prices import SERIES_KEY
from wickwire.operators.extents import (
    EXTENT_COLUMNS,
    compute_extents,
    find_affected_ranges,
)
from wickwire.operators.frames import PERIOD
from wickwire.operators.indicators import bars_to_recompute, indicators_by_time
from wickwire.session import run_concurrently
from wickwire.sources.schemas import KLINE_FACT, TableSpec
from wickwire.sources.table import Table
from wickwire.sources.warehouse import Warehouse

# Each row records the bar table version it reflects, so an interrupted run cannot cause double counting.
BAR_EXTENTS = TableSpec(
    "bar_extents",
    {**dict.fromkeys(SERIES_KEY, "bigint"), **EXTENT_COLUMNS, "version": "bigint"},
    key=(*SERIES_KEY, "month_start"),
)


def update_extents(warehouse: Warehouse) -> None:
    """Update the `bar_extents` table from the bars written since its last update."""
    bars = warehouse.table(KLINE_FACT)
    extents = warehouse.table(BAR_EXTENTS)
    current_version = bars.version()
    processed_version = (
        extents.read().agg(F.max("version")).first()[0]
        if extents.is_written()
        else None
    )
    if processed_version == current_version:
        return
    changed_bars = (
        None if processed_version is None else bars.written_since(processed_version)
    )
    if changed_bars is None:
        all_bars = bars.read().withColumn("gain", lit(1))
        extents.replace(
            compute_extents(all_bars, SERIES_KEY).withColumn(
                "version", lit(current_version)
            )
        )
    else:
        extents.upsert(
            compute_extents(changed_bars, SERIES_KEY, extents.read()).withColumn(
                "version", lit(current_version)
            )
        )


def get_affected_indicators(
    warehouse: Warehouse, indicator_table: Table, processed_version: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the recomputed and the stored indicators that bars written after `processed_version` can affect.

    Only the months containing those bars and their neighbours in the series are scanned. If `processed_version` is
    None, or the change history since then is no longer available, all indicators are recomputed.
    """
    spark = warehouse.spark
    bars = warehouse.table(KLINE_FACT)
    changed_bars = (
        None if processed_version is None else bars.written_since(processed_version)
    )
    if changed_bars is None:
        recomputed_df, _ = run_concurrently(
            spark,
            lambda: indicators_by_time(bars.read()),
            lambda: update_extents(warehouse),
        )
        return recomputed_df, indicator_table.read()
    update_extents(warehouse)
    ranges = find_affected_ranges(
        changed_bars, warehouse.read(BAR_EXTENTS), SERIES_KEY, PERIOD
    )
    input_bars = bars_to_recompute(bars.read(ranges.opened), ranges)
    recomputed_df, close_span = run_concurrently(
        spark, lambda: indicators_by_time(input_bars), lambda: ranges.closed(input_bars)
    )
    return ranges.within(recomputed_df, "bar_time"), ranges.within(
        indicator_table.read(close_span), "bar_time"
    )
