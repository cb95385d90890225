"""Streaming quotes, candles and alerts from the price topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from wickwire.functions.clock import HOUR, floor_time
from wickwire.functions.columns import alias_columns
from wickwire.functions.prices import (
    BAR_NATURAL_KEY,
    SERIES_NATURAL_KEY,
    bar_return,
    ohlcv_aggregates,
)
from wickwire.ingest.verdicts import deduplicate_messages
from wickwire.operators.cooldown import throttle_per_key
from wickwire.operators.dedup import last_per_key, filter_to_incoming_keys
from wickwire.operators.segments import with_preceding_max
from wickwire.operators.spans import get_time_span
from wickwire.scratch import materialize
from wickwire.session import run_concurrently
from wickwire.sources.schemas import AMOUNTS, PRICE, TIME, VOLUME, TableSpec
from wickwire.sources.topics import Topic, get_exported_topic
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.arrivals import append_new_records, stream_valid_bars
from wickwire.streaming.runner import run_batches

CANDLE_DURATION = 6 * HOUR
ALERT_PERCENT = 2
ALERT_COOLDOWN = 6 * HOUR

_SERIES_COLUMNS = dict.fromkeys(SERIES_NATURAL_KEY, "string")
_QUOTE_COLUMNS = {
    "msg_id": "bigint",
    "open_time": TIME,
    "close_price": PRICE,
    "volume": VOLUME,
}

LIVE_QUOTES = TableSpec(
    "live_quotes",
    {
        **_SERIES_COLUMNS,
        **_QUOTE_COLUMNS,
        "message_count": "bigint",
        "late_count": "bigint",
    },
)
QUOTED_MESSAGES = TableSpec(
    "live_quoted_messages",
    {**_QUOTE_COLUMNS, **_SERIES_COLUMNS},
    key=("msg_id",),
    time="open_time",
)
CANDLE_BARS = TableSpec(
    "live_candle_bars",
    {
        "symbol_name": "string",
        "open_time": TIME,
        "bucket_start": TIME,
        "msg_id": "bigint",
        **AMOUNTS,
    },
    key=("symbol_name", "bucket_start", "open_time"),
    time="bucket_start",
)
LIVE_CANDLES = TableSpec(
    "live_candles",
    {"symbol_name": "string", "bucket_start": TIME, **AMOUNTS, "bar_count": "bigint"},
    key=("symbol_name", "bucket_start"),
    time="bucket_start",
)
PRICE_ALERTS = TableSpec(
    "price_alerts",
    {"msg_id": "bigint", **_SERIES_COLUMNS, "open_time": TIME, "bar_return": "double"},
    time="open_time",
)


def follow_quotes(
    prices: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Maintain `live_quotes` with the latest version of each series' newest bar, plus total and late message counts."""
    bars = stream_valid_bars(warehouse.spark, prices).select(
        *SERIES_NATURAL_KEY, *_QUOTE_COLUMNS
    )
    return run_batches(
        bars,
        partial(_update_quotes, warehouse),
        warehouse.progress_folder(LIVE_QUOTES.name),
        period,
    )


def _update_quotes(warehouse: Warehouse, bars: DataFrame, batch: str) -> None:
    """Merge a batch into `live_quotes`, counting each message once even if it arrives out of `msg_id` order."""
    table = warehouse.table(LIVE_QUOTES)
    stored_quotes = table.read(before=batch)
    new_messages = append_new_records(warehouse.table(QUOTED_MESSAGES), bars, batch)
    with_running_max = with_preceding_max(
        new_messages, SERIES_NATURAL_KEY, ["msg_id"], "open_time", "newest"
    )
    with_quote_time = with_running_max.join(
        stored_quotes.select(*SERIES_NATURAL_KEY, col("open_time").alias("quoted")),
        SERIES_NATURAL_KEY,
        "left",
    )
    late_flag = when(col("open_time") < greatest("newest", "quoted"), 1).otherwise(0)
    count_columns = {"message_count": lit(1), "late_count": late_flag}
    merged_quotes = (
        stored_quotes.union(
            with_quote_time.withColumns(count_columns).select(*LIVE_QUOTES.columns)
        )
        .groupBy(*SERIES_NATURAL_KEY)
        .agg(
            *alias_columns(
                quote=max_by(struct(*_QUOTE_COLUMNS), struct("open_time", "msg_id")),
                message_count=F.sum("message_count"),
                late_count=F.sum("late_count"),
            )
        )
    )
    table.replace(merged_quotes.select("*", "quote.*"), batch)


def follow_candles(
    prices: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Maintain `live_candles` with six-hour candles aggregated from the latest version of each hourly bar."""
    hourly_bars = stream_valid_bars(warehouse.spark, prices).filter(
        col("interval_name") == "1h"
    )
    bars = hourly_bars.withColumn(
        "bucket_start", floor_time("open_time", CANDLE_DURATION)
    ).select(*CANDLE_BARS.columns)
    return run_batches(
        bars,
        partial(_update_candles, warehouse),
        warehouse.progress_folder(LIVE_CANDLES.name),
        period,
    )


def _update_candles(warehouse: Warehouse, bars: DataFrame, batch: str) -> None:
    """Recompute each affected candle from its bars, since a revised bar can lower the candle's high."""
    bars_table = warehouse.table(CANDLE_BARS)
    candles_table = warehouse.table(LIVE_CANDLES)
    if bars_table.is_written(before=batch):
        stored_bars = bars_table.read(get_time_span(bars, "bucket_start"), before=batch)
        bars = bars.unionByName(
            filter_to_incoming_keys(stored_bars, bars, LIVE_CANDLES.key)
        )
    latest_bars = materialize(last_per_key(bars, CANDLE_BARS.key, "msg_id"))
    run_concurrently(
        warehouse.spark,
        lambda: bars_table.upsert(latest_bars, batch),
        lambda: candles_table.upsert(
            latest_bars.groupBy(*LIVE_CANDLES.key).agg(*ohlcv_aggregates()), batch
        ),
    )


def _meets_alert_threshold() -> Column:
    abs_change = F.abs(col("close_price") - col("open_price"))
    open_price = col("open_price")
    return (open_price > 0) & (abs_change * 100 >= open_price * ALERT_PERCENT)


def follow_alerts(
    prices: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Append to `price_alerts` when a bar moves by at least 2 percent, with a six-hour cooldown per series."""
    candidate_bars = stream_valid_bars(warehouse.spark, prices).filter(
        _meets_alert_threshold()
    )
    moves = candidate_bars.select(
        "msg_id", *BAR_NATURAL_KEY, bar_return().alias("bar_return")
    )
    return run_batches(
        moves,
        partial(_raise_alerts, warehouse),
        warehouse.progress_folder(PRICE_ALERTS.name),
        period,
    )


def _raise_alerts(warehouse: Warehouse, moves: DataFrame, batch: str) -> None:
    table = warehouse.table(PRICE_ALERTS)
    recent_alerts = table.read(
        get_time_span(moves, "open_time").widened(before=ALERT_COOLDOWN).onward(),
        before=batch,
    )
    previously_emitted = filter_to_incoming_keys(
        recent_alerts, moves, SERIES_NATURAL_KEY
    ).withColumn("pass_no", lit(0))
    table.append(
        throttle_per_key(
            deduplicate_messages(moves),
            previously_emitted,
            SERIES_NATURAL_KEY,
            "open_time",
            ALERT_COOLDOWN,
        ),
        batch,
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the price topic and return each series' latest bar with its total and late message counts."""
    warehouse = Warehouse.temporary(spark)
    follow_quotes(get_exported_topic(data_dir, "price_messages"), warehouse)
    return warehouse.read(LIVE_QUOTES)


def stream_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the price topic and return six-hour candles with all revisions and late bars applied."""
    warehouse = Warehouse.temporary(spark)
    follow_candles(get_exported_topic(data_dir, "price_messages"), warehouse)
    return warehouse.read(LIVE_CANDLES)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the price topic and return the resulting alerts."""
    warehouse = Warehouse.temporary(spark)
    follow_alerts(get_exported_topic(data_dir, "price_messages"), warehouse)
    return warehouse.read(PRICE_ALERTS)
