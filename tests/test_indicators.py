import logging
import random
from decimal import Decimal

import pytest

from tests.building import at, bars, write_input_tables, create_df
from tests.comparing import assert_same_rows, collect_rows
from wickwire.plans.flows import stored_indicator_view
from wickwire.plans.revisions import (
    INDICATOR_RECORD,
    record_indicators,
    restate_indicators,
)
from wickwire.sources.schemas import KLINE_FACT


def _append_bars(warehouse, rows):
    warehouse.table(KLINE_FACT).append(
        create_df(warehouse.spark, KLINE_FACT, rows).coalesce(1)
    )


def test_restatement_matches_full_recompute(warehouse):
    history = bars([5, 4, 9, *range(10, 30)])
    late_bar = history.pop(4)
    _append_bars(warehouse, history)
    record_indicators(warehouse)
    _append_bars(warehouse, [late_bar])

    assert {row["action"] for row in restate_indicators(warehouse).collect()} == {
        "update",
        "delete",
    }
    assert restate_indicators(warehouse).isEmpty()
    restated = collect_rows(warehouse.read(INDICATOR_RECORD))
    record_indicators(warehouse)
    recomputed = collect_rows(warehouse.read(INDICATOR_RECORD))
    assert_same_rows(restated, recomputed)


def test_restatement_covers_bars_appended_after_indicators_were_recorded(warehouse):
    history = bars([5, 4, 9, *range(10, 49)])
    late_bar = history.pop(30)
    _append_bars(warehouse, history[:20])
    record_indicators(warehouse)
    _append_bars(warehouse, history[20:])
    assert restate_indicators(warehouse).isEmpty()
    _append_bars(warehouse, [late_bar])
    assert (
        min(row["bar_time"] for row in collect_rows(restate_indicators(warehouse)))
        > late_bar["close_time"]
    )

    restated = collect_rows(warehouse.read(INDICATOR_RECORD))
    record_indicators(warehouse)
    assert_same_rows(restated, collect_rows(warehouse.read(INDICATOR_RECORD)))


def test_stored_view_resolves_dimension_names_for_existing_and_new_rows(
    spark, tmp_path
):
    dimensions = {"symbol_dim": [(1, "AAAUSD")], "interval_dim": [(1, "1h")]}
    exports = write_input_tables(
        tmp_path,
        kline_fact=bars([2]),
        indicator_keys=[(5, 9, 1, 2, at(0))],
        **dimensions
    )
    existing_row, new_row = (
        tuple(row.values())
        for row in collect_rows(
            stored_indicator_view(spark, exports).orderBy("indicator_id")
        )
    )
    assert existing_row == (5, 9, None, "1h", "RSI", at(0), None, False)
    assert new_row[0] > 5 and new_row[1:] == (
        1,
        "AAAUSD",
        "1h",
        "SMA",
        at(1),
        Decimal(2),
        True,
    )
