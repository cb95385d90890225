"""Hourly ingestion metrics for the price and news topics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wickwire.functions.clock import HOUR, floor_time
from wickwire.functions.columns import count_if, alias_columns
from wickwire.functions.prices import BAR_NATURAL_KEY, SERIES_NATURAL_KEY
from wickwire.ingest.news_messages import decode_news_messages
from wickwire.ingest.price_messages import decode_price_messages
from wickwire.ingest.verdicts import is_ok
from wickwire.session import run_concurrently
from wickwire.sources.schemas import TIME, TableSpec
from wickwire.sources.topics import Topic, get_exported_topic
from wickwire.sources.url_index import UrlIndex
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.arrivals import append_new_records
from wickwire.streaming.runner import run_batches

_COUNT_COLUMNS = ["deliveries", "redelivered", "rejected", "repeated", "fresh"]
_DELIVERY_COLUMNS = {
    "topic": "string",
    "msg_id": "bigint",
    "sent_at": TIME,
    "verdict": "string",
}

INGEST_COUNTS = TableSpec(
    "live_ingest_counts",
    {"topic": "string", "hour_start": TIME, **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
    key=("topic", "hour_start"),
)
INGESTED_URLS = UrlIndex(
    TableSpec("ingested_articles", {**_DELIVERY_COLUMNS, "url": "string"}, key=("url",))
)
# Deduplication tables that store the first delivery of each message, bar and article.
FIRST_DELIVERY_TABLES = (
    TableSpec(
        "ingested_messages", _DELIVERY_COLUMNS, key=("topic", "msg_id"), time="sent_at"
    ),
    TableSpec(
        "ingested_bars",
        {
            **_DELIVERY_COLUMNS,
            **dict.fromkeys(SERIES_NATURAL_KEY, "string"),
            "open_time": TIME,
        },
        key=tuple(BAR_NATURAL_KEY),
        time="open_time",
    ),
    INGESTED_URLS.source,
)


def follow_ingest(
    prices: Topic, news: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Maintain the `live_ingest_counts` table: delivery counts per topic and hour, broken down by outcome."""
    bars = decode_price_messages(prices.stream(warehouse.spark)).withColumn(
        "topic", lit("prices")
    )
    articles = decode_news_messages(news.stream(warehouse.spark)).withColumn(
        "topic", lit("news")
    )
    deliveries = bars.select(*_DELIVERY_COLUMNS, *BAR_NATURAL_KEY).unionByName(
        articles.select(*_DELIVERY_COLUMNS, "url"), allowMissingColumns=True
    )
    return run_batches(
        deliveries,
        partial(_update_ingest_counts, warehouse),
        warehouse.progress_folder(INGEST_COUNTS.name),
        period,
    )


def _update_ingest_counts(
    warehouse: Warehouse, deliveries: DataFrame, batch: str
) -> None:
    def append_first_deliveries(spec: TableSpec) -> DataFrame:
        keyed_df = deliveries.dropna(subset=spec.key)
        existing_df = (
            INGESTED_URLS.find(warehouse, keyed_df, before=batch)
            if spec is INGESTED_URLS.source
            else None
        )
        return append_new_records(warehouse.table(spec), keyed_df, batch, existing_df)

    messages, bars, articles = run_concurrently(
        warehouse.spark,
        *(partial(append_first_deliveries, spec) for spec in FIRST_DELIVERY_TABLES),
    )
    event_sources = [
        ("delivery", deliveries),
        ("message", messages),
        ("record", bars),
        ("record", articles),
    ]
    events = reduce(
        DataFrame.union,
        (
            df.select(*_DELIVERY_COLUMNS, lit(kind).alias("kind"))
            for kind, df in event_sources
        ),
    )

    is_delivery, is_message, is_record = (
        col("kind") == kind for kind in ("delivery", "message", "record")
    )
    batch_counts = events.groupBy(
        "topic", floor_time("sent_at", HOUR).alias("hour_start")
    ).agg(
        *alias_columns(
            deliveries=count_if(is_delivery),
            redelivered=count_if(is_delivery) - count_if(is_message),
            rejected=count_if(is_message & ~is_ok()),
            repeated=count_if(is_message & is_ok()) - count_if(is_record),
            fresh=count_if(is_record),
        )
    )
    table = warehouse.table(INGEST_COUNTS)
    grouped_counts = (
        table.read(before=batch).unionByName(batch_counts).groupBy(*INGEST_COUNTS.key)
    )
    table.replace(
        grouped_counts.agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS)),
        batch,
    )


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per topic and hour, split into redeliveries, rejects, duplicates and new records."""
    warehouse = Warehouse.temporary(spark)
    follow_ingest(
        get_exported_topic(data_dir, "price_messages"),
        get_exported_topic(data_dir, "news_messages"),
        warehouse,
    )
    return warehouse.read(INGEST_COUNTS)
