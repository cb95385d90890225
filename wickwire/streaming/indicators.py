"""Streaming indicators that are recomputed when bars arrive late."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wickwire.functions.prices import BAR_NATURAL_KEY, SERIES_NATURAL_KEY
from wickwire.operators.extents import (
    EXTENT_COLUMNS,
    compute_extents,
    find_affected_ranges,
)
from wickwire.operators.frames import PERIOD
from wickwire.operators.indicators import INDICATORS, bars_to_recompute, with_indicators
from wickwire.scratch import materialize
from wickwire.sources.schemas import PRICE, TIME, TableSpec
from wickwire.sources.topics import Topic, get_exported_topic
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.arrivals import filter_new_records, stream_valid_bars
from wickwire.streaming.runner import run_batches

_BAR_COLUMNS = {
    **dict.fromkeys(SERIES_NATURAL_KEY, "string"),
    "open_time": TIME,
    "close_time": TIME,
    "close_price": PRICE,
}

LIVE_INDICATORS = TableSpec(
    "live_indicators",
    _BAR_COLUMNS | dict.fromkeys(INDICATORS, "double"),
    key=tuple(BAR_NATURAL_KEY),
    time="open_time",
)
LIVE_EXTENTS = TableSpec(
    "live_indicator_extents",
    dict.fromkeys(SERIES_NATURAL_KEY, "string") | EXTENT_COLUMNS,
    key=(*SERIES_NATURAL_KEY, "month_start"),
)


def follow_indicators(
    prices: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Maintain the `live_indicators` table with one row per bar, keeping each bar's first message."""
    bars = stream_valid_bars(warehouse.spark, prices).select("msg_id", *_BAR_COLUMNS)
    return run_batches(
        bars,
        partial(_update_live_indicators, warehouse),
        warehouse.progress_folder(LIVE_INDICATORS.name),
        period,
    )


def _update_live_indicators(
    warehouse: Warehouse, messages: DataFrame, batch: str
) -> None:
    """Recompute each series over the range affected by its new bars. An in-order bar affects only itself."""
    table = warehouse.table(LIVE_INDICATORS)
    extents = warehouse.table(LIVE_EXTENTS)
    new_bars = materialize(
        filter_new_records(table, messages, batch).select(*_BAR_COLUMNS)
    )
    changes_df = new_bars.withColumn("gain", lit(1))
    extents.upsert(
        compute_extents(changes_df, SERIES_NATURAL_KEY, extents.read(before=batch)),
        batch,
    )
    if table.is_written(before=batch):
        affected_ranges = find_affected_ranges(
            changes_df, extents.read(), SERIES_NATURAL_KEY, PERIOD
        )
        input_bars = bars_to_recompute(
            table.read(affected_ranges.opened, before=batch)
            .select(*_BAR_COLUMNS)
            .union(new_bars),
            affected_ranges,
        )
        table.upsert(
            affected_ranges.within(
                with_indicators(input_bars, SERIES_NATURAL_KEY), "close_time"
            ),
            batch,
        )
    else:
        table.append(with_indicators(new_bars, SERIES_NATURAL_KEY), batch)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the price topic and return every bar's final SMA, RSI and Bollinger Bands from the live table."""
    warehouse = Warehouse.temporary(spark)
    follow_indicators(get_exported_topic(data_dir, "price_messages"), warehouse)
    return warehouse.read(LIVE_INDICATORS).select(
        *BAR_NATURAL_KEY, "close_price", *INDICATORS
    )
