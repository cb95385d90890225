from pathlib import Path

import pytest

from tests.building import at, bars, write_input_tables, create_df
from tests.comparing import assert_same_rows, collect_rows
from wickwire.plans.upkeep import compact_warehouse, warehouse_compaction_job
from wickwire.sources import files
from wickwire.sources.schemas import KLINE_FACT

MARCH, APRIL = 0, 800


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(KLINE_FACT)
    for kline_id, hour in enumerate([MARCH, MARCH + 1, APRIL], 1):
        table.append(
            create_df(spark, KLINE_FACT, bars([5], first_id=kline_id, first_hour=hour))
        )
    return table


def test_compacts_only_multi_file_partitions_and_preserves_incremental_reads(
    spark, warehouse, table
):
    rows_before = collect_rows(table.read())
    obsolete_paths = compact_warehouse(warehouse)

    assert_same_rows(collect_rows(table.read()), rows_before)
    assert [path.name for path in Path(table.path).glob("*-merge-*/month=*")] == [
        "month=202503"
    ]
    assert (len(obsolete_paths), table.data_files().count(), table.max_id()) == (
        2,
        2,
        3,
    )
    assert sorted(row.kline_id for row in table.appended_since(1).collect()) == [2, 3]
    assert compact_warehouse(warehouse) == obsolete_paths and table.version() == 4

    table.insert(create_df(spark, KLINE_FACT, bars([6], first_hour=MARCH + 2)))
    compact_warehouse(warehouse)
    assert (table.read().count(), table.data_files().count()) == (4, 2)


def test_failure_before_commit_marker_leaves_table_unchanged(
    warehouse, table, monkeypatch
):
    def fail_write(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_text", fail_write)
        compact_warehouse(warehouse)
    assert (table.read().count(), table.data_files().count()) == (3, 3)
    compact_warehouse(warehouse)
    assert (table.read().count(), table.data_files().count()) == (3, 2)


def test_compaction_job_reports_every_partition_including_null_timestamps(
    spark, tmp_path
):
    keys = [(1, 1, 1, 1, None), (2, 1, 1, 1, None), (3, 1, 1, 1, at(0))]
    data_dir = write_input_tables(
        tmp_path, kline_fact=bars([5] * 50), indicator_keys=keys
    )
    assert [
        tuple(row.values())
        for row in collect_rows(warehouse_compaction_job(spark, data_dir).orderBy(1, 2))
    ] == [
        ("indicator_keys", "2025-03", 1, 3, at(0), at(0), 1, 1),
        ("indicator_keys", "none", 2, 3, None, None, 1, 1),
        ("kline_fact", "2025-03", 50, 1275, at(0), at(49), 3, 1),
    ]
