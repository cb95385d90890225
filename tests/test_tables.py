from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.building import (
    FailingWarehouse,
    at,
    bars,
    write_input_tables,
    create_df,
    raises_injected_failure,
)
from wickwire.operators.spans import get_time_span
from wickwire.plans.setup import SchemaMismatch, initialize_warehouse, summarize_tables
from wickwire.scratch import materialize, scratch_scope
from wickwire.sources.schemas import STAR_SCHEMA, SYMBOL_DIM, TIME, TableSpec
from wickwire.sources.table import DELETED, Table
from wickwire.sources.warehouse import Warehouse, read_table

NOTES = TableSpec(
    "notes",
    {"note_id": "bigint", "noted_at": TIME, "text": "string"},
    key=("note_id",),
    time="noted_at",
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my notes, all"), NOTES)


def _create_notes_df(spark, texts_by_id):
    return create_df(
        spark,
        NOTES,
        [(note_id, at(note_id * 1_000), text) for note_id, text in texts_by_id.items()],
    )


def _collect_texts(df):
    return sorted((row["note_id"], row["text"]) for row in df.collect())


def test_reads_latest_record_per_key_before_and_after_compaction(spark, table):
    table.append(_create_notes_df(spark, {1: "a", 2: "b", 3: "c"}))
    table.upsert(_create_notes_df(spark, {1: "x", 4: "d"}))
    table.upsert(
        _create_notes_df(spark, {1: "y", 2: "b"}).withColumn(
            DELETED, col("note_id") == 2
        )
    )
    assert _collect_texts(table.read()) == [(1, "y"), (3, "c"), (4, "d")]

    obsolete_dirs = table.compact()

    assert _collect_texts(table.read()) == [(1, "y"), (3, "c"), (4, "d")]
    assert len(obsolete_dirs) == 3 and all(
        Path(directory).exists() for directory in obsolete_dirs
    )


def test_uncommitted_write_is_ignored(spark, table):
    table.append(_create_notes_df(spark, {1: "half written"}))
    next(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert (_collect_texts(table.read()), table.max_id()) == ([], 0)
    table.append(_create_notes_df(spark, {1: "a"}))
    assert _collect_texts(table.read()) == [(1, "a")]


def test_replayed_batch_reads_previous_snapshot_and_skips_write(spark, table):
    table.replace(_create_notes_df(spark, {1: "a"}), "b0")
    table.replace(_create_notes_df(spark, {1: "b"}), "b1")
    table.replace(_create_notes_df(spark, {1: "c"}), "b1")
    assert (_collect_texts(table.read(before="b1")), _collect_texts(table.read())) == (
        [(1, "a")],
        [(1, "b")],
    )


def test_appended_since_returns_new_rows_until_an_upsert(spark, table):
    table.append(_create_notes_df(spark, {1: "a"}))
    version = table.version()
    table.insert(_create_notes_df(spark, {1: "b"}))
    assert _collect_texts(table.appended_since(version)) == [(2, "b")]
    table.upsert(_create_notes_df(spark, {1: "c"}))
    assert table.appended_since(version) is None


def test_time_span_read_prunes_month_partitions(spark, table):
    table.append(_create_notes_df(spark, {1: "April", 2: "May"}))
    for path in Path(table.path).glob("*/month=202504/*.parquet"):
        path.write_text("damaged on purpose")
    assert _collect_texts(
        table.read(get_time_span(_create_notes_df(spark, {2: ""}), "noted_at"))
    ) == [(2, "May")]


def test_materialized_files_stay_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope(spark):
        path = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_initialization_resumes_after_failure_and_is_idempotent(warehouse, tmp_path):
    exports = write_input_tables(
        tmp_path / "exports",
        kline_fact=bars([1, 2]),
        indicator_keys=[(1, 1, 1, 1, None)],
    )
    with raises_injected_failure():
        initialize_warehouse(FailingWarehouse(warehouse), exports)
    next(Path(warehouse.location).glob("kline_fact/*/_SUCCESS")).unlink()
    initialize_warehouse(warehouse, exports)
    initialize_warehouse(warehouse, exports)

    counts = {
        row["table_name"]: row["row_count"]
        for row in summarize_tables(warehouse).collect()
        if row["row_count"]
    }
    assert counts == {"kline_fact": 2, "indicator_fact": 1, "indicator_type_dim": 4}
    assert [warehouse.table(spec).version() for spec in STAR_SCHEMA] == [1] * 7


def test_export_with_schema_mismatch_is_rejected_before_any_write(warehouse, tmp_path):
    exports = write_input_tables(tmp_path / "exports")
    pq.write_table(
        pa.table({"tag_id": ["1"], "tag_name": ["a"]}), f"{exports}/tag_dim.parquet"
    )
    with pytest.raises(SchemaMismatch, match="tag_dim"):
        initialize_warehouse(warehouse, exports)
    assert not Path(warehouse.location).exists()


def test_read_table_combines_warehouse_with_base_exports(spark, tmp_path):
    exports = write_input_tables(tmp_path / "exports", symbol_dim=[(1, "AAAUSD")])
    location = str(tmp_path / "warehouse")
    Warehouse.on_top_of(spark, exports, location).table(SYMBOL_DIM).append(
        create_df(spark, SYMBOL_DIM, [(2, "BBBUSD")])
    )
    assert [
        read_table(spark, data_dir, "symbol_dim").count()
        for data_dir in (location, exports)
    ] == [2, 1]
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse.on_top_of(spark, write_input_tables(tmp_path / "others"), location)
