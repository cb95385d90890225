"""Quarantine tables for rejected rows, so that invalid input neither fails a job nor is silently dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickwire.operators.spans import get_time_span
from wickwire.scratch import materialize
from wickwire.sources.schemas import INDICATOR_KEY, TIME, TableSpec
from wickwire.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MESSAGE_COLUMNS = {
    "msg_id": "bigint",
    "sent_at": TIME,
    "reason": "string",
    "payload": "string",
}

BAD_PRICE_MESSAGES = TableSpec(
    "quarantined_price_messages",
    _MESSAGE_COLUMNS,
    key=("msg_id", "sent_at"),
    time="sent_at",
)
BAD_NEWS_MESSAGES = TableSpec(
    "quarantined_news_messages",
    _MESSAGE_COLUMNS,
    key=("msg_id", "sent_at"),
    time="sent_at",
)
BAD_DUMP_LINES = TableSpec(
    "quarantined_dump_lines", _MESSAGE_COLUMNS, key=("msg_id", "payload")
)
BAD_RESPONSES = TableSpec(
    "quarantined_responses",
    {
        "response_id": "bigint",
        "element_no": "int",
        "fetched_at": TIME,
        "reason": "string",
        "payload": "string",
    },
    key=("response_id", "element_no"),
    time="fetched_at",
)
BAD_FEED_ITEMS = TableSpec(
    "quarantined_feed_items",
    {
        "snapshot_id": "bigint",
        "item_no": "int",
        "fetched_at": TIME,
        **dict.fromkeys(["reason", "feed_host", "url", "title", "pub_date"], "string"),
    },
    key=("snapshot_id", "item_no"),
    time="fetched_at",
)
OVERSIZED_VALUES = TableSpec(
    "quarantined_indicators",
    {**INDICATOR_KEY, "indicator_value": "double"},
    key=tuple(INDICATOR_KEY),
)

QUARANTINE_TABLES = (
    BAD_PRICE_MESSAGES,
    BAD_NEWS_MESSAGES,
    BAD_DUMP_LINES,
    BAD_RESPONSES,
    BAD_FEED_ITEMS,
    OVERSIZED_VALUES,
)


def set_aside(warehouse: Warehouse, layout: TableSpec, rows: DataFrame) -> None:
    """Append rows that are not already in the quarantine table, using null-safe key comparison."""
    table = warehouse.table(layout)
    if table.is_written() and not rows.isEmpty():
        existing_rows = table.read(
            get_time_span(rows, layout.time) if layout.time else None
        )
        join_conditions = [
            col(f"refused.{column}").eqNullSafe(col(f"known.{column}"))
            for column in layout.key
        ]
        rows = materialize(
            rows.alias("refused").join(
                existing_rows.alias("known"), join_conditions, "left_anti"
            )
        )
    if not rows.isEmpty():
        table.append(rows)
        log.warning("rows were set aside in %s", table.path)
