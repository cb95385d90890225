"""Replicate the star schema to a relational database for dashboards that cannot read Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wickwire.functions.prices import BAR_KEY
from wickwire.scratch import materialize, scratch_scope
from wickwire.sources.database import Database
from wickwire.sources.schemas import (
    INDICATOR_FACT,
    INDICATOR_KEY,
    KLINE_FACT,
    NEWS_FACT,
    STAR_SCHEMA,
    TableSpec,
)
from wickwire.sources.warehouse import Warehouse

# Natural keys that identify fact rows regardless of their surrogate ids. Dimensions use the name column.
_FACT_KEYS = {
    KLINE_FACT.name: BAR_KEY,
    INDICATOR_FACT.name: INDICATOR_KEY,
    NEWS_FACT.name: ["url"],
}


def mirror_tables(
    warehouse: Warehouse, database: Database, specs: Sequence[TableSpec] = STAR_SCHEMA
) -> None:
    """Upsert warehouse rows into the database, dimensions first to satisfy foreign keys.

    A fact that exists in the database under a different id keeps that id, and nothing is deleted. If the database uses
    an id for a different row or maps a name to a different id, the run fails before writing to that table. Target tables
    must exist and should have their id as primary key, so that the next run can complete an interrupted one.
    """
    for spec in specs:
        with scratch_scope(warehouse.spark):
            _mirror_table(warehouse.read(spec), database, spec)


def _mirror_table(source: DataFrame, database: Database, spec: TableSpec) -> None:
    surrogate_key = [spec.id_column]
    natural_key = list(_FACT_KEYS.get(spec.name, spec.key))
    cast_columns = [
        col(column).cast(data_type).alias(column)
        for column, data_type in spec.columns.items()
    ]
    target = materialize(database.read(spec).select(*cast_columns))
    conflicts = _find_changed_rows(source, target, surrogate_key, natural_key)
    if spec.name not in _FACT_KEYS:
        conflicts = conflicts.unionByName(
            _find_changed_rows(source, target, natural_key, surrogate_key)
        )
    if conflict := conflicts.select(*surrogate_key, *natural_key).first():
        raise ValueError(
            f"the database numbers the rows of {spec.name} differently, for one {conflict.asDict()}"
        )

    if value_columns := [
        column
        for column in spec.columns
        if column not in (*surrogate_key, *natural_key)
    ]:
        database.update(
            spec,
            _find_changed_rows(source, target, natural_key, value_columns).select(
                f"copy.{spec.id_column}", *value_columns
            ),
        )
    new_rows = source.join(target, surrogate_key, "left_anti").join(
        target, natural_key, "left_anti"
    )
    database.append(spec, new_rows.select(*spec.columns))


def _find_changed_rows(
    source: DataFrame,
    target: DataFrame,
    join_keys: list[str],
    compare_columns: list[str],
) -> DataFrame:
    """Return source rows that match on `join_keys` but differ in `compare_columns`, with the target row in `copy`."""
    joined = source.join(
        target.select(*join_keys, struct(*target.columns).alias("copy")), join_keys
    )
    return joined.filter(
        struct(*compare_columns)
        != struct(*(f"copy.{column}" for column in compare_columns))
    )
