"""Back up the price topic as JSON Lines and rebuild the bar history from the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    url_decode,
    url_encode,
    when,
)

from wickwire.functions.clock import to_date
from wickwire.functions.columns import alias_columns
from wickwire.functions.prices import BAR_NATURAL_KEY
from wickwire.ingest.price_messages import decode_price_messages, round_bar_times
from wickwire.ingest.verdicts import accepted, refused
from wickwire.operators.dedup import first_per_key
from wickwire.plans.quarantine import BAD_DUMP_LINES, set_aside
from wickwire.scratch import materialize, new_scratch_path
from wickwire.session import run_concurrently
from wickwire.sources.schemas import AMOUNTS, PRICE_MESSAGES, TIME, TableSpec
from wickwire.sources.warehouse import Warehouse, read_table

PARTITION_COLUMNS = {"interval_name": "string", "bar_date": "date"}
BAR_HISTORY = TableSpec(
    "bar_history",
    {
        "symbol_name": "string",
        "open_time": TIME,
        "close_time": TIME,
        **AMOUNTS,
        **PARTITION_COLUMNS,
    },
)

_DUMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def dump_topic(messages: DataFrame, dump_path: str) -> None:
    """Write one JSON line per delivered message to the new directory `dump_path`."""
    messages.write.options(**_DUMP_OPTIONS).json(dump_path)


def rebuild_history(dump_path: str, warehouse: Warehouse) -> None:
    """Write each bar's first message to `bar_history`, overwriting the affected interval and date partitions."""
    reader = warehouse.spark.read.schema(f"{PRICE_MESSAGES.ddl}, damaged_line string")
    lines = reader.options(
        columnNameOfCorruptRecord="damaged_line", **_DUMP_OPTIONS
    ).json(dump_path)
    is_corrupt = col("damaged_line").isNotNull() | col("msg_id").isNull()
    decoded = round_bar_times(
        decode_price_messages(lines, keep=["damaged_line"])
    ).withColumns(
        {
            "verdict": when(is_corrupt, "bad_line").otherwise(col("verdict")),
            "payload": coalesce("damaged_line", "payload"),
        }
    )
    decoded = materialize(decoded.drop("damaged_line"))

    # URL-encode so that unexpected interval names still form valid partition paths. Names like 1h are unchanged.
    partition_values = {
        "interval_name": url_encode("interval_name"),
        "bar_date": to_date("open_time"),
    }
    bars = first_per_key(accepted(decoded), BAR_NATURAL_KEY, "msg_id").withColumns(
        partition_values
    )
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    writer = (
        bars.select(*BAR_HISTORY.columns)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.partitionBy(*PARTITION_COLUMNS)
    )
    run_concurrently(
        warehouse.spark,
        lambda: writer.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(_history_path(warehouse)),
        lambda: set_aside(warehouse, BAD_DUMP_LINES, refused(decoded)),
    )


def _history_path(warehouse: Warehouse) -> str:
    return f"{warehouse.location}/{BAR_HISTORY.name}"


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the counts, time range and exact sum of close prices for each partition of the rebuilt history."""
    history = warehouse.spark.read.schema(BAR_HISTORY.ddl).parquet(
        _history_path(warehouse)
    )
    return history.groupBy(
        url_decode("interval_name").alias("interval_name"), "bar_date"
    ).agg(
        *alias_columns(
            bar_count=count("*"),
            symbol_count=count_distinct("symbol_name"),
            first_open_time=F.min("open_time"),
            last_open_time=F.max("open_time"),
            close_total=F.sum(col("close_price").cast("decimal(38,10)")),
        )
    )


def price_dump_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the price topic, rebuild the history from the dump alone, and return control totals per partition."""
    dump_path = new_scratch_path(spark, "dump")
    warehouse = Warehouse.temporary(spark)
    dump_topic(read_table(spark, data_dir, "price_messages"), dump_path)
    rebuild_history(dump_path, warehouse)
    return control_totals(warehouse)
