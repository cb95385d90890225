"""Streaming sources for landing files and message topics, and sinks for topics.

On every backend, a message has the columns `msg_id` (its position in the topic), `sent_at`, `msg_key` and `payload`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    encode,
    make_valid_utf8,
    regexp_extract,
    shiftleft,
    unix_micros,
)

from wickwire.functions.clock import from_micros
from wickwire.operators.balance import is_under_partitioned
from wickwire.operators.numbering import number_rows
from wickwire.sources.files import locate
from wickwire.sources.schemas import MESSAGES, TableSpec
from wickwire.sources.table import Table
from wickwire.sources.warehouse import export_path

_KAFKA_SCHEME = "kafka://"
_KAFKA_PARTITION_BITS = 16


def read_landing_files(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file, or a landing folder recursively, excluding uncommitted writes."""
    df = spark.read.schema(spec.ddl).option("recursiveFileLookup", True).parquet(path)
    return _exclude_uncommitted_writes(df, Table(spark, path, spec))


def stream_landing_files(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Stream the same files that `read_landing_files` reads.

    Each micro-batch takes all pending files. File names and timestamps do not reflect id order, so splitting the
    files across batches could deliver messages out of order. The jobs sort each batch by id themselves.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source requires a directory unless it is given a glob pattern.
    pattern = f"{parent or '.'}/{{{name}}}"
    raw_df = (
        spark.readStream.schema(spec.ddl)
        .option("recursiveFileLookup", True)
        .parquet(pattern)
    )
    committed_df = _exclude_uncommitted_writes(raw_df, Table(spark, path, spec))
    if is_under_partitioned(read_landing_files(spark, path, spec)):
        return committed_df.repartition(
            spark.sparkContext.defaultParallelism, spec.id_column
        )
    return committed_df


def _exclude_uncommitted_writes(df: DataFrame, table: Table) -> DataFrame:
    """Drop uncommitted rows. Streamed tables stage their writes, so a visible one with no marker will never commit."""
    if not (uncommitted_folders := table.unfinished()):
        return df
    return df.filter(
        ~regexp_extract("_metadata.file_path", "/(write=[^/]+)/", 1).isin(
            uncommitted_folders
        )
    )


class Topic(Protocol):
    def stream(
        self, spark: SparkSession, messages_per_batch: int | None = None
    ) -> DataFrame:
        """Stream messages from the start of the topic, limiting the batch size if the backend supports it."""

    def publish(self, messages: DataFrame, sort_columns: list[str], batch: str) -> None:
        """Publish `msg_key` and `payload` for the micro-batch `batch`, ordered by `sort_columns` within each key."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Every micro-batch is published exactly once."""

    path: str

    def stream(
        self, spark: SparkSession, messages_per_batch: int | None = None
    ) -> DataFrame:
        return stream_landing_files(spark, self.path, MESSAGES)

    def create(self, spark: SparkSession) -> FolderTopic:
        """Create the folder so that consumers can start before the first message."""
        file_system, path = locate(spark, self.path)
        file_system.mkdirs(path)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return Table(spark, self.path, MESSAGES).read()

    def publish(self, messages: DataFrame, sort_columns: list[str], batch: str) -> None:
        table = Table(messages.sparkSession, self.path, MESSAGES)
        numbered_df, _ = number_rows(
            messages.orderBy(*sort_columns).select("msg_key", "payload"),
            "msg_id",
            table.max_id(),
        )
        table.append(
            numbered_df.withColumn(
                "sent_at", from_micros(unix_micros(current_timestamp()))
            ),
            batch,
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Retries may publish duplicates, which the load jobs ignore."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, messages_per_batch: int | None = None) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(messages_per_batch)}
            if messages_per_batch
            else {}
        )
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**source_options, **rate_limit, **self.options}

    def stream(
        self, spark: SparkSession, messages_per_batch: int | None = None
    ) -> DataFrame:
        # A hot key skews one partition; minPartitions splits its offset range across several tasks.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            reader.options(**self.read_options(messages_per_batch)).load()
        )

    def publish(self, messages: DataFrame, sort_columns: list[str], batch: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages, sort_columns).write.format("kafka").options(
            **options
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `msg_id` is unique in the topic and increases within each partition."""
    return records.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias("msg_id"),
        from_micros(unix_micros("timestamp")).alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(messages: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Convert messages to UTF-8 Kafka records.

    Kafka preserves a key's order only if one task sends all its messages. Unkeyed messages are distributed by payload.
    """
    repartitioned_df = messages.repartition(
        coalesce("msg_key", "payload")
    ).sortWithinPartitions(*sort_columns)
    return repartitioned_df.select(
        encode("msg_key", "UTF-8").alias("key"),
        encode("payload", "UTF-8").alias("value"),
    )


def open_topic(address: str) -> Topic:
    """Open the topic at `address`: either `kafka://host:port[,host:port]/topic` or a folder or file path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}servers/topic, got {address}")
    return KafkaTopic(servers, name)


def get_exported_topic(data_dir: str, name: str) -> FolderTopic:
    return FolderTopic(export_path(data_dir, name))
