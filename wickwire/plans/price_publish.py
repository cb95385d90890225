"""Publish landed exchange responses as keyed price messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    inline,
    translate,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wickwire.functions import strict_json
from wickwire.functions.prices import BAR_NATURAL_KEY, SERIES_NATURAL_KEY
from wickwire.ingest.price_messages import MESSAGE_FIELDS, TIME_COLUMNS
from wickwire.ingest.responses import (
    ARRIVAL_ORDER,
    KLINE_FIELD_ORDER,
    decode_responses,
    entry,
)
from wickwire.ingest.verdicts import is_ok
from wickwire.operators.segments import filter_strictly_increasing
from wickwire.plans.quarantine import BAD_RESPONSES, set_aside
from wickwire.session import run_concurrently
from wickwire.sources.schemas import AMOUNTS, KLINE_RESPONSES, TIME, TableSpec
from wickwire.sources.topics import FolderTopic, Topic, stream_landing_files
from wickwire.sources.warehouse import Warehouse, export_path
from wickwire.streaming.runner import run_batches

# Trigger interval in seconds for picking up new responses.
PRICE_PERIOD = 10

PUBLISH_WATERMARKS = TableSpec(
    "published_up_to",
    {**dict.fromkeys(SERIES_NATURAL_KEY, "string"), "last_open_time": TIME},
)


def publish_prices(
    responses_path: str,
    topic: Topic,
    warehouse: Warehouse,
    period: float | None = PRICE_PERIOD,
    closed_only: bool = False,
) -> StreamingQuery:
    """Publish each bar in `responses_path` whose open time is later than that of all previous bars in its series.

    This drops duplicates from overlapping responses, revisions and late bars. An unclosed bar is published as first seen,
    unless `closed_only` requires a response fetched after its close. The warehouse stores the checkpoint, per-series
    open time watermarks and quarantined rows. With `period=None`, the job processes the available files and stops.
    """
    elements = decode_responses(
        stream_landing_files(warehouse.spark, responses_path, KLINE_RESPONSES)
    )
    if closed_only:
        elements = elements.filter(~is_ok() | (col("fetched_at") > col("close_time")))
    checkpoint_path = warehouse.progress_folder("publish_prices")
    return run_batches(
        _with_payload(elements),
        partial(_publish, topic, warehouse),
        checkpoint_path,
        period,
    )


def _with_payload(decoded: DataFrame) -> DataFrame:
    """Build `payload`: a JSON message with values exactly as received, or the raw text for rejected elements."""
    message = strict_json.build_object(
        symbol=strict_json.quoted("symbol_name"),
        interval=strict_json.quoted("interval_name"),
        **{MESSAGE_FIELDS[name]: entry(name) for name in KLINE_FIELD_ORDER},
        fetched_at=strict_json.quoted(
            translate(col("fetched_at").cast("string"), " ", "T")
        ),
    )
    payload = when(is_ok(), message).otherwise(col("received"))
    return decoded.select(
        *ARRIVAL_ORDER,
        *BAR_NATURAL_KEY,
        "fetched_at",
        "verdict",
        payload.alias("payload"),
    )


def _publish(
    topic: Topic, warehouse: Warehouse, elements: DataFrame, batch: str
) -> None:
    table = warehouse.table(PUBLISH_WATERMARKS)
    watermarks = table.read(before=batch)
    valid = elements.filter(is_ok())

    def publish_new_bars() -> None:
        is_after_watermark = col("last_open_time").isNull() | (
            col("open_time") > col("last_open_time")
        )
        unpublished = valid.join(watermarks, SERIES_NATURAL_KEY, "left").filter(
            is_after_watermark
        )
        if unpublished.isEmpty():
            return
        messages = filter_strictly_increasing(
            unpublished, SERIES_NATURAL_KEY, ARRIVAL_ORDER, "open_time"
        )
        topic.publish(
            messages.withColumn("msg_key", concat_ws("-", *SERIES_NATURAL_KEY)),
            ARRIVAL_ORDER,
            batch,
        )
        open_times = watermarks.union(valid.select(*BAR_NATURAL_KEY))
        table.replace(
            open_times.groupBy(*SERIES_NATURAL_KEY).agg(
                F.max("last_open_time").alias("last_open_time")
            ),
            batch,
        )

    rejected = elements.filter(~is_ok()).withColumnRenamed("verdict", "reason")
    run_concurrently(
        warehouse.spark,
        publish_new_bars,
        partial(set_aside, warehouse, BAD_RESPONSES, rejected),
    )


def price_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all landed responses to a new topic and return the parsed messages."""
    warehouse = Warehouse.temporary(spark)
    topic = FolderTopic(warehouse.topic_folder("prices"))
    publish_prices(
        export_path(data_dir, "kline_responses"), topic, warehouse, period=None
    )
    column_types = {
        **dict.fromkeys(SERIES_NATURAL_KEY, "string"),
        **dict.fromkeys(TIME_COLUMNS, "bigint"),
        **AMOUNTS,
    }
    message = from_json(
        "payload",
        ", ".join(
            f"`{MESSAGE_FIELDS[name]}` {data_type}"
            for name, data_type in column_types.items()
        ),
    )
    bar_columns = [*SERIES_NATURAL_KEY, "open_ms", "close_ms"]
    parsed = topic.read(spark).select(
        "msg_key", inline(array(message)).alias(*bar_columns, *AMOUNTS)
    )
    return parsed.select(*bar_columns, "msg_key", *AMOUNTS)
