"""Check the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from wickwire.catalog import discover_queries


@pytest.fixture
def plan_of(spark, tiny, capsys):
    def explain(name, session=spark):
        discover_queries()[name](session, tiny).explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["indicator_view", "indicator_period_sweep", "band_breakout_outcomes"]
)
def test_indicators_share_one_column_pruned_scan_one_shuffle_and_one_sort(
    plan_of, name
):
    plan = plan_of(name)
    assert (
        plan.count("kline_fact.parquet"),
        _count_operators(plan, "Exchange"),
        _count_operators(plan, "Sort"),
    ) == (1, 1, 1)
    assert "volume" not in plan


def test_interval_filter_is_pushed_down_to_bar_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(interval_id,1\)", plan_of("daily_volatility")
    )


def test_latest_bars_limit_is_applied_before_shuffle(plan_of):
    assert "1000, Partial" in plan_of("latest_bars_per_series")


@pytest.mark.parametrize(
    "name",
    ["price_message_validation", "kline_response_parse", "article_sentiment_context"],
)
def test_json_is_parsed_once_and_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["feed_item_parse", "article_text_extract"])
def test_markup_is_parsed_once_in_arrow_batches(plan_of, name):
    plan = plan_of(name)
    assert (
        _count_operators(plan, "ArrowEvalPython"),
        _count_operators(plan, "BatchEvalPython"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "name",
    [
        "news_view",
        "article_symbol_mentions",
        "price_sentiment_hourly",
        "news_price_impact",
    ],
)
def test_unbounded_dimension_and_time_range_joins_do_not_require_broadcast(
    plan_of, cramped_spark, name
):
    assert not re.search("Broadcast|Cartesian", plan_of(name, cramped_spark))
