"""A secondary index for looking up a few URLs in a large table without a full scan.

The index is a copy of the required columns, sorted by URL hash. A small batch's hashes are pushed down to the scan
as a filter, and Parquet statistics then skip all but one page per hash and write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from wickwire.operators.dedup import filter_to_incoming_keys
from wickwire.sources.schemas import TableSpec
from wickwire.sources.warehouse import Warehouse

# Batches with more URLs fall back to a join against a full table scan, which returns the same rows.
MOST_PROBES = 256
# Up to this many recent writes are read directly from the source table, to keep the index's file count low.
MOST_UNINDEXED_WRITES = 16


@dataclass(frozen=True)
class UrlIndex:
    """An index on the `url` column of the table `source` that also covers `columns`."""

    source: TableSpec
    columns: tuple[str, ...] = ()

    @property
    def layout(self) -> TableSpec:
        covered_columns = {
            column: self.source.columns[column] for column in ("url", *self.columns)
        }
        return TableSpec(
            f"{self.source.name}_by_url",
            {"url_hash": "bigint", **covered_columns},
            key=("url_hash",),
        )

    def find(
        self, warehouse: Warehouse, incoming_df: DataFrame, before: str | None = None
    ) -> DataFrame:
        """Return the source rows whose URL is in `incoming_df`. May return duplicates after an interrupted run."""
        table = warehouse.table(self.source)
        columns = ["url", *self.columns]
        if not (table.history or table.is_written(before)):
            return table.read(before=before).select(*columns)
        hashes = [
            value
            for (value,) in incoming_df.select(xxhash64("url"))
            .distinct()
            .take(MOST_PROBES + 1)
        ]
        if len(hashes) > MOST_PROBES:
            return filter_to_incoming_keys(
                table.read(before=before).select(*columns), incoming_df, ["url"]
            )
        unindexed_df = self.catch_up(warehouse, before, MOST_UNINDEXED_WRITES)
        candidates_df = filter_by_hashes(warehouse.read(self.layout), hashes)
        return filter_to_incoming_keys(
            candidates_df.select(*columns).union(unindexed_df.select(*columns)),
            incoming_df,
            ["url"],
        )

    def catch_up(
        self, warehouse: Warehouse, before: str | None = None, max_lag: int = 0
    ) -> DataFrame:
        """Update the index if it is more than `max_lag` writes behind, and return the source rows not yet indexed."""
        table = warehouse.table(self.source)
        index = warehouse.table(self.layout)
        source_version = table.version(before)
        indexed_version = warehouse.mark(self.layout.name)
        appended_df = (
            table.appended_since(indexed_version, before)
            if indexed_version is not None and index.is_written()
            else None
        )
        if appended_df is not None and source_version - indexed_version <= max_lag:
            return appended_df
        write_index, df = (
            (index.replace, table.read(before=before))
            if appended_df is None
            else (index.append, appended_df)
        )
        write_index(
            df.select(xxhash64("url").alias("url_hash"), "url", *self.columns).orderBy(
                "url_hash"
            )
        )
        warehouse.set_mark(self.layout.name, source_version)
        return table.appended_since(source_version, before)


def filter_by_hashes(index_df: DataFrame, hashes: Sequence[int]) -> DataFrame:
    """Filter to the given hashes. Uses ORed equalities because Parquet prunes an IN list only by its min and max."""
    return index_df.filter(_build_hash_predicate(hashes) if hashes else "false")


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    mid = len(hashes) // 2
    return (
        f"({_build_hash_predicate(hashes[:mid])} OR {_build_hash_predicate(hashes[mid:])})"
        if mid
        else f"url_hash = {hashes[0]}L"
    )
