"""Incremental indicator runs scan only the month partitions near changed bars and still match a full recompute."""

import random

import pytest

from tests.building import (
    FailingWarehouse,
    at,
    bars,
    create_df,
    raises_injected_failure,
)
from tests.comparing import collect_rows
from wickwire.plans.bar_changes import BAR_EXTENTS, update_extents
from wickwire.plans.revisions import record_indicators, restate_indicators
from wickwire.sources.schemas import KLINE_FACT

DAYS = 200
HOUR_OFFSET_1970 = -55 * 365 * 24
MAY_TO_JULY_GLOB = "*/*/month=20250[567]/*.parquet"


def daily_bar(day, close=None):
    return bars([close or 10 + day * 7 % 11], first_id=day, first_hour=24 * day)[0]


def write(warehouse, method_name, rows):
    getattr(warehouse.table(KLINE_FACT), method_name)(
        create_df(warehouse.spark, KLINE_FACT, rows).coalesce(1)
    )


def test_retry_after_writing_extents_does_not_double_count_bars(warehouse):
    write(warehouse, "append", bars([1, 2]))
    update_extents(warehouse)
    write(warehouse, "append", bars([3], first_id=3, first_hour=2))
    with raises_injected_failure():
        update_extents(FailingWarehouse(warehouse))
    update_extents(warehouse)
    (extent,) = collect_rows(warehouse.read(BAR_EXTENTS))
    assert (extent["bar_count"], extent["first_close"], extent["last_close"]) == (
        3,
        at(1),
        at(3),
    )
