"""Compare the skew-handling operators with plain Python reference implementations."""

import math
import random
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql.functions import col, lag, lead

from tests.building import at, create_df_from_columns
from wickwire.functions.clock import HOUR
from wickwire.operators.components import connected_components
from wickwire.operators.cooldown import throttle_per_key
from wickwire.operators.medians import exact_medians
from wickwire.operators.numbering import number_rows, with_unique_ids
from wickwire.operators.segments import segment_series, filter_strictly_increasing
from wickwire.operators.smoothing import DecayTerm, with_decayed_sums
from wickwire.reports.mentions import find_co_mention_pairs
from wickwire.sources.schemas import TIME


@pytest.fixture
def dice():
    return random.Random(11)


def test_skewed_series_is_segmented_evenly_despite_clustered_rows(cramped_spark):
    ticks = [*range(300), *range(10**9, 10**9 + 100_000, 1_000), 10**15]
    df = create_df_from_columns(
        cramped_spark,
        [(1, tick) for tick in ticks] + [(2, 5)],
        key="int",
        tick="bigint",
    )
    segments = segment_series(df, ["key"], ["tick"], before=3, after=2)
    offset_columns = {
        "back": lag("tick", 3).over(segments.window),
        "ahead": lead("tick", 2).over(segments.window),
    }
    actual_df = segments.own(segments.numbered.withColumns(offset_columns)).filter(
        "key = 1"
    )

    padded = [None] * 3 + ticks + [None] * 2
    expected = [
        (tick, position, padded[position], padded[position + 5])
        for position, tick in enumerate(ticks)
    ]
    assert (
        sorted(actual_df.select("tick", "position", *offset_columns).collect())
        == expected
    )
    assert (
        max(
            row["count"]
            for row in segments.rows.groupBy(*segments.partition).count().collect()
        )
        <= 80
    )


def test_filter_strictly_increasing_keeps_only_new_maxima(cramped_spark, dice):
    values = [position + dice.randint(-60, 60) for position in range(300)]
    df = create_df_from_columns(
        cramped_spark,
        [(1, *row) for row in enumerate(values)],
        key="int",
        place="int",
        value="int",
    )
    expected = [
        value
        for position, value in enumerate(values)
        if all(value > previous for previous in values[:position])
    ]
    assert (
        sorted(
            row["value"]
            for row in filter_strictly_increasing(
                df, ["key"], ["place"], "value"
            ).collect()
        )
        == expected
    )


def test_rows_are_numbered_in_order_across_partitions(spark):
    numbered_df, count = number_rows(
        spark.range(1_000).repartitionByRange(7, "id").sortWithinPartitions("id"),
        "no",
        50,
    )
    assert (count, sorted(numbered_df.collect())) == (
        1_000,
        [(value, value + 51) for value in range(1_000)],
    )


def test_unique_ids_stay_small_with_many_partitions(spark):
    ids = {
        row["no"]
        for row in with_unique_ids(
            spark.range(0, 1_000, 1, 200), "no", after=50
        ).collect()
    }
    assert len(ids) == 1_000
    assert 50 < min(ids) and max(ids) < 2_500


def test_medians_are_exact(spark, dice):
    groups = {
        size: [round(dice.gauss(0, 1), 3) for _ in range(size)]
        for size in (1, 2, 101, 102, 20_000)
    }
    df = create_df_from_columns(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        key="int",
        value="double",
    )
    actual_df = exact_medians(df, ["key"], "value", "middle", 20_000)
    assert {row["key"]: row["middle"] for row in actual_df.collect()} == {
        key: median(groups[key]) for key in groups
    }


def test_decayed_sums_carry_across_blocks_and_gaps(spark, dice):
    values = [(tick, dice.random()) for tick in [*range(100), 99, 400, 10**6]]
    df = create_df_from_columns(
        spark, [(1, *row) for row in values], key="int", clock="bigint", value="double"
    )
    actual = with_decayed_sums(
        df, ["key"], "clock", 16, faded=DecayTerm(col("value"), 0.01)
    ).collect()
    assert len(actual) == len(values)
    for row in actual:
        current_tick = row["clock"]
        expected = sum(
            value * math.exp((tick - current_tick) * 0.01)
            for tick, value in values
            if tick <= current_tick
        )
        assert row["faded"] == pytest.approx(expected, rel=1e-12)


def test_chunked_throttling_matches_sequential_reference(spark, dice):
    events = [
        (msg_id, msg_id % 5 // 4, msg_id // 4 + dice.randint(-6, 6))
        for msg_id in range(150)
    ]
    last_pass_hour = {0: 2}
    pass_counts = {0: 7, 1: 0}
    expected = {}
    for msg_id, key, hour in events:
        if key not in last_pass_hour or hour >= last_pass_hour[key] + 3:
            last_pass_hour[key], pass_counts[key] = hour, pass_counts[key] + 1
            expected[msg_id] = pass_counts[key]

    events_df = create_df_from_columns(
        spark,
        [(*ids, at(hour)) for *ids, hour in events],
        msg_id="bigint",
        key="int",
        time=TIME,
    )
    prior_state_df = create_df_from_columns(
        spark, [(0, at(2), 7)], key="int", time=TIME, pass_no="int"
    )
    passed_df = throttle_per_key(
        events_df, prior_state_df, ["key"], "time", 3 * HOUR, step=8
    )
    assert sorted(passed_df.select("msg_id", "pass_no").collect()) == sorted(
        expected.items()
    )


def test_connected_components_converge_on_long_chains(spark, dice):
    chain = dice.sample(range(1, 25), 24)
    edges = [tuple(sorted(pair)) for pair in zip(chain, chain[1:])] + [
        (spoke, 99) for spoke in range(50, 60)
    ]
    roots = dict(
        connected_components(
            create_df_from_columns(spark, edges, low="bigint", high="bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(2, 25), 1) | dict.fromkeys(
        [*range(51, 60), 99], 50
    )


def test_co_mention_pairs_require_two_shared_articles(spark, dice):
    articles = [set(dice.sample(range(30), dice.randint(1, 4))) for _ in range(40)]
    articles += [set(range(15, 200)), {300, 301}, {300, 301}, {302, 303}]
    mentions = [
        (msg_id, symbol)
        for msg_id, symbols in enumerate(articles)
        for symbol in symbols
    ]
    expected = {
        pair
        for left, right in combinations(articles, 2)
        for pair in combinations(sorted(left & right), 2)
    }
    pairs_df = find_co_mention_pairs(
        create_df_from_columns(spark, mentions, msg_id="bigint", symbol_id="bigint")
    )
    assert sorted(pairs_df.collect()) == sorted(expected)
