"""Create the star schema and import the exported rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wickwire.functions.columns import alias_columns
from wickwire.session import run_concurrently
from wickwire.sources.schemas import (
    EXPORT_SPECS_BY_TABLE,
    INDICATOR_TYPE_DIM,
    STAR_SCHEMA,
    TIME,
    TableSpec,
)
from wickwire.sources.table import Table
from wickwire.sources.warehouse import Warehouse, find_exports, build_indicator_type_dim


class SchemaMismatch(ValueError):
    """Raised when an export does not match its declared schema."""


def initialize_warehouse(warehouse: Warehouse, export_dir: str | None = None) -> None:
    """Create any of the seven star schema tables that are missing, loading each from its export if one exists.

    All export schemas are validated before anything is written. Table creation is atomic and idempotent, so a rerun
    completes an interrupted setup and leaves a fully initialized warehouse unchanged.
    """
    spark = warehouse.spark
    paths = find_exports(spark, export_dir) if export_dir else {}
    if paths:
        run_concurrently(
            spark,
            *(
                partial(
                    _validate_export_schema, spark, path, EXPORT_SPECS_BY_TABLE[name]
                )
                for name, path in paths.items()
            ),
        )
    importable_layouts = [
        layout for layout in STAR_SCHEMA if layout.name in EXPORT_SPECS_BY_TABLE
    ]
    create_tasks = [
        partial(_create_table, warehouse.table(layout), paths.get(layout.name))
        for layout in importable_layouts
    ]
    run_concurrently(spark, partial(seeded_types, warehouse), *create_tasks)


def _validate_export_schema(spark: SparkSession, path: str, layout: TableSpec) -> None:
    actual_schema = dict(spark.read.parquet(path).dtypes)
    if actual_schema != layout.columns:
        raise SchemaMismatch(
            f"{path} has the columns {actual_schema}, not {layout.columns}"
        )


def _create_table(table: Table, export: str | None) -> None:
    if table.is_written():
        return
    df = (
        table.spark.read.schema(table.layout.ddl).parquet(export)
        if export
        else table.read()
    )
    table.replace(df)


def seeded_types(warehouse: Warehouse) -> DataFrame:
    """Return the indicator type dimension, seeding it on first use."""
    table = warehouse.table(INDICATOR_TYPE_DIM)
    if not table.is_written():
        table.replace(build_indicator_type_dim(warehouse.spark).coalesce(1))
    return table.read()


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, ID range and time range for reconciliation with the source."""

    def summarize_table(layout: TableSpec) -> DataFrame:
        id_col = col(layout.id_column).cast("long")
        time_col = col(layout.time) if layout.time else lit(None)
        return warehouse.read(layout).agg(
            *alias_columns(
                table_name=lit(layout.name),
                row_count=count("*"),
                min_id=F.min(id_col),
                max_id=F.max(id_col),
                first_time=F.min(time_col.cast(TIME)),
                last_time=F.max(time_col.cast(TIME)),
            )
        )

    return reduce(DataFrame.union, map(summarize_table, STAR_SCHEMA))


def warehouse_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exports into a new warehouse, and summarize its seven tables."""
    warehouse = Warehouse.temporary(spark)
    initialize_warehouse(warehouse, data_dir)
    return summarize_tables(warehouse)
