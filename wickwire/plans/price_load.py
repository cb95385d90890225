"""Load the price topic into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickwire.functions.prices import BAR_KEY, BAR_NATURAL_KEY, SERIES_NATURAL_KEY
from wickwire.ingest.price_messages import (
    BAR_COLUMNS,
    decode_price_messages,
    round_bar_times,
)
from wickwire.ingest.verdicts import accepted, refused
from wickwire.operators.dedup import first_per_key, filter_to_incoming_keys
from wickwire.operators.lookups import with_series_ids, with_series_names
from wickwire.operators.spans import get_time_span
from wickwire.plans.dimensions import upsert_dimension
from wickwire.plans.quarantine import BAD_PRICE_MESSAGES, set_aside
from wickwire.scratch import materialize
from wickwire.session import run_concurrently
from wickwire.sources.schemas import INTERVAL_DIM, KLINE_FACT, SYMBOL_DIM
from wickwire.sources.topics import Topic, get_exported_topic
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.runner import run_batches


def load_prices(
    topic: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Load deduplicated bars, keeping the first message for each. Existing bars are never updated.

    `period` is the trigger interval in seconds. Without it, the job processes all pending messages and stops.
    """
    decoded = round_bar_times(decode_price_messages(topic.stream(warehouse.spark)))
    checkpoint_path = warehouse.progress_folder("load_prices")
    return run_batches(
        decoded, lambda df, _: store_bars(warehouse, df), checkpoint_path, period
    )


def store_bars(warehouse: Warehouse, decoded: DataFrame) -> None:
    """Write one micro-batch of decoded messages, dimensions before facts. Each step inserts only missing rows."""
    table = warehouse.table(KLINE_FACT)
    valid = accepted(decoded)
    symbols, intervals, time_span, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_dimension(warehouse, SYMBOL_DIM, valid),
        lambda: upsert_dimension(warehouse, INTERVAL_DIM, valid),
        lambda: get_time_span(valid, "open_time"),
        lambda: set_aside(warehouse, BAD_PRICE_MESSAGES, refused(decoded)),
    )
    bars = with_series_ids(valid, symbols, intervals).drop(
        *SERIES_NATURAL_KEY, "sent_at"
    )
    existing_bars = filter_to_incoming_keys(
        with_series_names(table.read(time_span), symbols, intervals),
        valid,
        BAR_NATURAL_KEY,
    )
    new_bars = first_per_key(bars, BAR_KEY, "msg_id").join(
        existing_bars, BAR_KEY, "left_anti"
    )
    # The initial load is large and rarely empty, so avoid materializing it just for the emptiness check.
    if not table.has_appends() or not (new_bars := materialize(new_bars)).isEmpty():
        table.insert(new_bars)


def price_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price topic into a warehouse seeded from the exports and return the new bars."""
    warehouse = Warehouse.temporary(spark, data_dir)
    load_prices(get_exported_topic(data_dir, "price_messages"), warehouse)
    new_bars = warehouse.table(KLINE_FACT).appended_since(0)
    return with_series_names(
        new_bars, warehouse.read(SYMBOL_DIM), warehouse.read(INTERVAL_DIM)
    ).select(*BAR_COLUMNS)
