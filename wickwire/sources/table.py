"""Parquet tables with atomic, retry-safe writes.

Every write goes to a new numbered folder and is committed only once Spark has written its `_SUCCESS` marker there.
Nothing is overwritten or deleted. Spark's file streams ignore commit markers, so writes to a streamed table are also
staged in a hidden folder until they complete. A table supports one writer at a time.
"""

from __future__ import annotations

import logging
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from wickwire.functions.clock import to_year_month
from wickwire.functions.columns import map_lookup
from wickwire.operators.dedup import last_per_key
from wickwire.operators.numbering import with_unique_ids
from wickwire.operators.spans import TimeSpan
from wickwire.sources import files
from wickwire.sources.schemas import TableSpec

log = logging.getLogger(__name__)

DELETED = "deleted"
NO_MONTH = 0

_DATA_FILE_PATTERN = "/write=([^/]+)/month=([^/]+)/[^/]+$"
_COMPACTION = "fold"
_MAX_ID_PREFIX = "_max_id-"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _WriteInfo(NamedTuple):
    """The components of a write's folder name. `kind` is append, upsert, replace or merge."""

    number: str
    kind: str
    batch: str
    attempt: str

    @property
    def folder(self) -> str:
        return "write=" + "-".join(self)


def month_number() -> Column:
    return coalesce("month", lit(NO_MONTH))


class Table:
    """A table stored as a folder of versioned writes, optionally on top of the read-only Parquet export `history`.

    Streams pass their micro-batch label as `batch` when writing and as `before` when reading. A batch that is
    retried after a failure then reads the same snapshot as its first attempt and skips writes it already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        history: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.history = history

    def read(
        self, span: TimeSpan | None = None, before: str | None = None
    ) -> DataFrame:
        """Return the current rows. If `span` is given, filter to it and prune the other month partitions."""
        writes = self._in_force(before)
        appended_df = self._scan(
            [write for write in writes if write.kind != "upsert"], span
        )
        base_df = self._unmerged(appended_df, writes).select(*self.layout.columns)
        if self.history and not any(write.kind == "replace" for write in writes):
            base_df = base_df.union(self._scan_history(span))
        upserts = [write for write in writes if write.kind == "upsert"]
        if not upserts:
            return base_df
        key_columns = list(self.layout.key)
        changes_df = self._scan(upserts, span)
        latest_df = (
            last_per_key(changes_df, key_columns, "write")
            if len(upserts) > 1
            else changes_df
        )
        upserted_df = latest_df.filter(~col(DELETED)).select(*self.layout.columns)
        return upserted_df.unionByName(
            base_df.join(changes_df, key_columns, "left_anti")
        )

    def version(self, before: str | None = None) -> int:
        """Return the table version, which increases with every commit and is 0 before the first."""
        return max((int(write.number) for write in self._finished(before)), default=0)

    def appended_since(
        self, version: int, before: str | None = None
    ) -> DataFrame | None:
        """Return the rows appended after `version`, or None if rows were also modified or writes have been deleted."""
        new_writes = self._changes_since(version, before)
        if new_writes is None or any(write.kind == "upsert" for write in new_writes):
            return None
        return self._scan(new_writes).select(*self.layout.columns)

    def written_since(self, version: int) -> DataFrame | None:
        """Return rows appended, upserted or deleted after `version`, with a `gain` of 1, 0 or -1; None if unknown."""
        new_writes = self._changes_since(version)
        if new_writes is None:
            return None
        row_delta = (
            when(col("write").contains("-append-"), 1)
            .when(col(DELETED), -1)
            .otherwise(0)
        )
        return self._scan(new_writes).select(
            *self.layout.columns, (row_delta if new_writes else lit(0)).alias("gain")
        )

    def unfinished(self) -> list[str]:
        """List the write folders that have no commit marker."""
        folders = files.glob(self.spark, self.path, "write=*")
        return (
            sorted({*folders} - {write.folder for write in self._finished()})
            if folders
            else []
        )

    def written_by(self, batch: str) -> DataFrame:
        return self._scan(
            [write for write in self._finished() if write.batch == batch]
        ).select(*self.layout.columns)

    def is_written(self, before: str | None = None) -> bool:
        return bool(self._in_force(before))

    def has_appends(self) -> bool:
        return any(write.kind == "append" for write in self._finished())

    def max_id(self) -> int:
        """Return the maximum id, or 0. Ids increase across writes, so it is in the latest rows or a merge of them."""
        running_max = 0
        for write in reversed(self._in_force()):
            if markers := files.glob(
                self.spark, f"{self.path}/{write.folder}", f"{_MAX_ID_PREFIX}*"
            ):
                return max(running_max, int(markers[0].removeprefix(_MAX_ID_PREFIX)))
            write_max = (
                None
                if write.kind == "upsert"
                else self._highest_id(self._scan([write]))
            )
            running_max = max(running_max, write_max or 0)
            if write_max is not None and write.kind != "merge":
                return running_max
        return (
            max(running_max, self._highest_id(self._scan_history()) or 0)
            if self.history
            else running_max
        )

    def note_max_id(self) -> None:
        """Record the maximum id in the latest write's folder, so the next insert need not scan data files for it."""
        marker_path = (
            f"{self.path}/{self._finished()[-1].folder}/{_MAX_ID_PREFIX}{self.max_id()}"
        )
        if not files.exists(self.spark, marker_path):
            files.write_text(self.spark, marker_path, "")

    def insert(self, df: DataFrame) -> None:
        """Append rows with generated ids, which are unique but not consecutive."""
        self.append(with_unique_ids(df, self.layout.id_column, after=self.max_id()))
        self.note_max_id()

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows. Their keys must never have existed in the table."""
        self._write("append", self._conform(df), batch)

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Insert or replace rows by key; a row whose optional `deleted` column is true is a tombstone for its key."""
        changes_df = df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
        self._write("upsert", self._conform(changes_df, DELETED), batch)

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Replace the table's entire contents with `df`."""
        self._write("replace", self._conform(df), batch)

    def compact(self) -> list[str]:
        """Compact all writes into one sorted by time and key, and return the folders that are no longer read."""
        if len(self._in_force()) > 1:
            df = self.read()
            sort_columns = [*filter(None, [self.layout.time]), *self.layout.key]
            self.replace(
                df.orderBy(*sort_columns) if sort_columns else df.hint("rebalance"),
                f"{_COMPACTION}{self.version()}",
            )
        return self.unused_folders()

    def has_upserts(self) -> bool:
        return any(write.kind == "upsert" for write in self._in_force())

    def data_files(self) -> DataFrame:
        """Return the `write`, `month` and `length` of each active data file, excluding upserts and history."""
        writes = [write for write in self._in_force() if write.kind != "upsert"]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(
            [f"{self.path}/{write.folder}" for write in writes]
        ).filter(col("path").rlike(_DATA_FILE_PATTERN))
        write_name, month = (
            regexp_extract("path", _DATA_FILE_PATTERN, group) for group in (1, 2)
        )
        metadata_df = files_df.withColumns(
            {"write": write_name, "month": month.try_cast("int")}
        )
        return self._unmerged(metadata_df, writes).select(
            "write", month_number().alias("month"), "length"
        )

    def merge_months(self, files_per_month: dict[int, int]) -> None:
        """Rewrite the given month partitions, each into at most the specified number of files.

        The new files supersede the old ones atomically, and only if every month's row count is unchanged.
        """
        writes = [write for write in self._in_force() if write.kind != "upsert"]
        source_df = self._unmerged(self._scan(writes), writes).filter(
            month_number().isin(*files_per_month)
        )
        bucket = pmod(
            xxhash64(self.layout.id_column), map_lookup(files_per_month, month_number())
        )
        num_partitions = sum(files_per_month.values())
        repartitioned_df = source_df.select(
            *self.layout.columns, "month"
        ).repartitionByRange(num_partitions, "month", bucket)
        merge = self._next_write("merge", None)
        writer = repartitioned_df.sortWithinPartitions(
            "month", self.layout.time
        ).write.partitionBy("month")
        writer.option(_SUCCESS_MARKER_CONF, False).parquet(
            f"{self.path}/{merge.folder}"
        )
        source_counts, merged_counts = (
            dict(df.groupBy("month").count().collect())
            for df in (source_df, self._scan([merge]))
        )
        if source_counts != merged_counts:
            raise RuntimeError(
                f"merging {self.path} would change its rows per month from {source_counts} to {merged_counts}"
            )
        files.write_text(self.spark, f"{self.path}/{merge.folder}/_SUCCESS", "")

    def unused_folders(self) -> list[str]:
        """List the write folders that are no longer read."""
        writes = self._in_force()
        active_folders = {write.folder for write in writes}
        if self.layout.time and len(writes) > 1:
            active_folders = {
                f"write={name}"
                for (name,) in self.data_files().select("write").distinct().collect()
            }
            active_folders |= {
                write.folder
                for write in writes
                if write.kind == "upsert" or write is writes[-1]
            }
            # Keep a replace write even if it has no active rows, because it masks earlier writes and history.
            if writes[0].kind == "replace" and (
                self.history or writes[0] != self._finished()[0]
            ):
                active_folders.add(writes[0].folder)
        return [
            f"{self.path}/{name}"
            for name in files.glob(self.spark, self.path, "write=*")
            if name not in active_folders
        ]

    def _unmerged(self, df: DataFrame, writes: list[_WriteInfo]) -> DataFrame:
        """Prune each write's month partitions that a later merge superseded. Their files are not opened."""
        for merge in (write for write in writes if write.kind == "merge"):
            partition_names = files.glob(
                self.spark, f"{self.path}/{merge.folder}", "month=*"
            )
            months = [
                int(name.removeprefix("month=")) if name[-1].isdigit() else NO_MONTH
                for name in partition_names
            ]
            df = df.filter((col("write") > merge.number) | ~month_number().isin(months))
        return df

    def _next_write(self, kind: str, batch: str | None) -> _WriteInfo:
        return _WriteInfo(
            f"{self.version() + 1:010d}", kind, batch or "job", uuid4().hex[:8]
        )

    def _conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        casts = [
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in self.layout.columns.items()
        ]
        return df.selectExpr(*casts, *extra_columns)

    def _write(self, kind: str, df: DataFrame, batch: str | None) -> None:
        if batch and any(write.batch == batch for write in self._finished()):
            return
        folder_name = self._next_write(kind, batch).folder
        target_path = f"{self.path}/{folder_name}"
        staging_path = f"{self.path}/_writing/{folder_name}"
        writer = df.write
        if self.layout.time:
            writer = df.withColumn(
                "month", to_year_month(self.layout.time)
            ).write.partitionBy("month")
        writer.option(_SUCCESS_MARKER_CONF, True).parquet(
            staging_path if self.layout.streamed else target_path
        )
        if self.layout.streamed:
            files.rename(self.spark, staging_path, target_path)
        log.info("wrote %s", target_path)

    def _finished(self, before: str | None = None) -> list[_WriteInfo]:
        markers = files.glob(self.spark, self.path, "write=*/_SUCCESS")
        writes = (
            _WriteInfo(
                *marker.removeprefix("write=").removesuffix("/_SUCCESS").split("-")
            )
            for marker in markers
        )
        return list(takewhile(lambda write: write.batch != before, writes))

    def _changes_since(
        self, version: int, before: str | None = None
    ) -> list[_WriteInfo] | None:
        """List appends and upserts after `version`; None if writes are missing or a non-compaction replace occurred."""
        new_writes = [
            write for write in self._finished(before) if int(write.number) > version
        ]
        has_gaps = new_writes and int(new_writes[-1].number) - version > len(new_writes)
        if has_gaps or any(
            write.kind == "replace" and not write.batch.startswith(_COMPACTION)
            for write in new_writes
        ):
            return None
        return [write for write in new_writes if write.kind in ("append", "upsert")]

    def _in_force(self, before: str | None = None) -> list[_WriteInfo]:
        """List the committed writes from the latest replace onward, oldest first."""
        writes: list[_WriteInfo] = []
        for write in self._finished(before):
            if write.kind == "replace":
                writes.clear()
            writes.append(write)
        return writes

    def _scan(
        self, writes: list[_WriteInfo], span: TimeSpan | None = None
    ) -> DataFrame:
        if not writes:
            null_columns = ", ".join(
                f"CAST(NULL AS {data_type}) AS {column}"
                for column, data_type in self.layout.columns.items()
            )
            return self.spark.sql(f"SELECT {null_columns} LIMIT 0")
        reader = self.spark.read.schema(
            f"{self.layout.ddl}, {DELETED} boolean, write string, month int"
        )
        df = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{write.folder}" for write in writes)
        )
        return (
            df.filter(span.holds_month("month") & span.holds(self.layout.time))
            if span
            else df
        )

    def _scan_history(self, span: TimeSpan | None = None) -> DataFrame:
        df = self.spark.read.schema(self.layout.ddl).parquet(self.history)
        return df.filter(span.holds(self.layout.time)) if span else df

    def _highest_id(self, df: DataFrame) -> int | None:
        max_row = (
            df.select(self.layout.id_column)
            .orderBy(desc(self.layout.id_column))
            .first()
        )
        return max_row[0] if max_row else None
