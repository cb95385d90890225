"""Table maintenance and compaction for a warehouse written by streaming jobs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, format_string, lit, when

from wickwire.functions.clock import to_date, to_year_month
from wickwire.functions.columns import count_if, alias_columns
from wickwire.operators.numbering import number_rows
from wickwire.plans.bar_changes import BAR_EXTENTS
from wickwire.plans.news_load import STORED_URLS
from wickwire.plans.news_publish import PUBLISHED_INDEX, PUBLISHED_URLS
from wickwire.plans.page_files import PAGE_FILES, PREFERRED_PAGE_FILES
from wickwire.plans.price_publish import PUBLISH_WATERMARKS
from wickwire.plans.quarantine import QUARANTINE_TABLES
from wickwire.plans.revisions import INDICATOR_RECORD
from wickwire.session import run_concurrently
from wickwire.sources.schemas import (
    EXPORT_SPECS_BY_TABLE,
    INDICATOR_FACT,
    KLINE_FACT,
    NEWS_FACT,
    STAR_SCHEMA,
    TableSpec,
)
from wickwire.sources.table import NO_MONTH, Table, month_number
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.indicators import LIVE_EXTENTS, LIVE_INDICATORS
from wickwire.streaming.monitor import (
    FIRST_DELIVERY_TABLES,
    INGEST_COUNTS,
    INGESTED_URLS,
)
from wickwire.streaming.news import (
    DEDUPLICATED_NEWS,
    DEDUPLICATED_URLS,
    TAG_SESSIONS,
    TAG_WINDOWS,
)
from wickwire.streaming.pairing import PAIRS, SEEN_ARTICLES, SEEN_BARS
from wickwire.streaming.prices import (
    CANDLE_BARS,
    LIVE_CANDLES,
    LIVE_QUOTES,
    PRICE_ALERTS,
    QUOTED_MESSAGES,
)

FACT_TABLES = (KLINE_FACT, INDICATOR_FACT, NEWS_FACT)
TARGET_FILE_BYTES = 2**27

_STREAMING_TABLES = (
    LIVE_INDICATORS,
    LIVE_QUOTES,
    LIVE_CANDLES,
    PRICE_ALERTS,
    TAG_WINDOWS,
    TAG_SESSIONS,
    DEDUPLICATED_NEWS,
    PAIRS,
)
_BOOKKEEPING_TABLES = (
    INGEST_COUNTS,
    INDICATOR_RECORD,
    PUBLISH_WATERMARKS,
    PUBLISHED_URLS,
)
_URL_INDEXES = (
    STORED_URLS,
    PUBLISHED_INDEX,
    DEDUPLICATED_URLS,
    INGESTED_URLS,
    PAGE_FILES,
    PREFERRED_PAGE_FILES,
)
_PAGE_MANIFESTS = (PAGE_FILES.source, PREFERRED_PAGE_FILES.source)
_DERIVED_TABLES = (
    BAR_EXTENTS,
    LIVE_EXTENTS,
    *_PAGE_MANIFESTS,
    *(index.layout for index in _URL_INDEXES),
)
_DEDUP_TABLES = (
    CANDLE_BARS,
    QUOTED_MESSAGES,
    SEEN_ARTICLES,
    SEEN_BARS,
    *FIRST_DELIVERY_TABLES,
)

# Registry of all warehouse tables, keyed by name.
TABLES = {
    layout.name: layout
    for layout in (
        *STAR_SCHEMA,
        *_STREAMING_TABLES,
        *QUARANTINE_TABLES,
        *_BOOKKEEPING_TABLES,
        *_DEDUP_TABLES,
        *_DERIVED_TABLES,
    )
}


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Merge small files by month in fact tables without upserts, and compact every other table into a single write.

    Run this only between successful jobs, never concurrently with them. Returns the unreferenced directories, which
    are not deleted because a running report may still need them.
    """
    for index in _URL_INDEXES:
        if warehouse.table(index.layout).is_written():
            index.catch_up(warehouse)
    unused_dirs = []
    for table in map(warehouse.table, TABLES.values()):
        if (
            table.layout in FACT_TABLES
            and table.is_written()
            and not table.has_upserts()
        ):
            merge_small_files(table, target_bytes)
            unused_dirs += table.unused_folders()
        else:
            unused_dirs += table.compact()
        if table.layout in FACT_TABLES and table.is_written():
            table.note_max_id()
    return unused_dirs


def merge_small_files(table: Table, target_bytes: int) -> None:
    """Rewrite month partitions that have new small files and would fit into fewer files of about `target_bytes`."""
    is_small = col("length") < target_bytes / 2
    partition_stats = (
        table.data_files()
        .groupBy("month")
        .agg(
            *alias_columns(
                wanted=ceil(F.sum("length") / target_bytes),
                found=count("*"),
                gained=count_if(is_small & ~col("write").contains("-merge-")),
            )
        )
    )
    if target_file_counts := dict(
        partition_stats.filter("gained > 0 AND found > wanted")
        .select("month", "wanted")
        .collect()
    ):
        table.merge_months(target_file_counts)


def _append_daily_files(table: Table, df: DataFrame) -> None:
    """Append rows as one file per day to simulate daily loads."""
    day = to_date(table.layout.time)
    days, day_count = number_rows(df.select(day.alias("day")).distinct(), "day_no")
    numbered = df.join(days, day.eqNullSafe(col("day")))
    table.append(
        numbered.repartitionById(max(day_count, 1), (col("day_no") - 1).cast("int"))
    )


def _count_files_per_month(table: Table, output_col: str) -> DataFrame:
    return table.data_files().groupBy("month").agg(count("*").alias(output_col))


def _summarize_compaction(table: Table, files_before: DataFrame) -> DataFrame:
    layout, month = table.layout, col("month")
    aggregates = alias_columns(
        row_count=count("*"),
        id_total=F.sum(col(layout.id_column).cast("decimal(38,0)")),
        first_time=F.min(layout.time),
        last_time=F.max(layout.time),
    )
    monthly_stats = (
        table.read()
        .withColumn("month", to_year_month(layout.time))
        .groupBy(month_number().alias("month"))
        .agg(*aggregates)
    )
    summary = monthly_stats.join(files_before, "month").join(
        _count_files_per_month(table, "files_after"), "month"
    )
    month_label = when(month == NO_MONTH, "none").otherwise(
        format_string("%04d-%02d", floor(month / 100), month % 100)
    )
    return summary.withColumn("month", month_label).select(
        lit(EXPORT_SPECS_BY_TABLE[layout.name].name).alias("table_name"), "*"
    )


def warehouse_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported facts as daily files, compact them, and return row statistics and file counts per month."""
    source_warehouse = Warehouse.temporary(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def load_and_count_files(layout: TableSpec) -> DataFrame:
        _append_daily_files(warehouse.table(layout), source_warehouse.read(layout))
        return _count_files_per_month(warehouse.table(layout), "files_before")

    files_before = run_concurrently(
        spark, *(partial(load_and_count_files, layout) for layout in FACT_TABLES)
    )
    compact_warehouse(warehouse)
    return reduce(
        DataFrame.union,
        map(_summarize_compaction, map(warehouse.table, FACT_TABLES), files_before),
    )
