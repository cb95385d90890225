"""Compare SQL-expressible queries with DuckDB on typical, long-series and edge-case data, and check empty inputs."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from importlib import import_module

import pytest

from tests.building import at, bars, write_input_tables, link
from tests.comparing import assert_matches_sql
from wickwire.catalog import discover_queries

QUERIES = discover_queries()


def _get_expected_sql(name):
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.expected_sql"), name.upper(), None)


EXPECTED_SQL = {
    name: _get_expected_sql(name) for name in QUERIES if _get_expected_sql(name)
}

FULL_SERIES_QUERIES = [
    "band_breakout_outcomes",
    "bar_gap_report",
    "bar_sanity_audit",
    "ema_macd",
    "hourly_gap_fill",
    "indicator_period_sweep",
    "indicator_view",
    "market_breadth_hourly",
    "range_forecast_model",
    "rsi_extreme_episodes",
    "series_drawdown",
    "sma_crossovers",
    "smoothed_rsi_atr",
]
WAREHOUSE_QUERIES = [
    *FULL_SERIES_QUERIES,
    "bar_resample",
    "bar_return_outliers",
    "chart_downsample",
    "daily_bar_reconciliation",
    "daily_volatility",
    "decayed_sentiment_index",
    "leader_correlation",
    "market_snapshot",
    "news_price_impact",
    "outlet_sentiment_rollup",
    "price_sentiment_hourly",
    "series_coverage",
    "tag_sentiment_trend",
    "warehouse_constraint_audit",
]
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "article_tag_model",
    "bar_return_outliers",
    "co_mention_groups",
    "indicator_restatement",
    "leader_correlation",
    "lexicon_candidates",
    "news_end_to_end_job",
    "news_topic_model",
    "next_bar_direction_model",
    "outlet_sentiment_rollup",
    "price_dump_rebuild",
    "price_end_to_end_job",
    "sentiment_model",
    "stream_price_alerts",
    "symbol_behaviour_clusters",
]


def _make_sql_checker(spark, data_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, EXPECTED_SQL[name]
    )


def _edge_case_bars():
    rng = random.Random(3)
    noisy_bars = bars([100 + rng.randint(-9, 9) for _ in range(260)])
    for bar in noisy_bars:
        bar.update(
            open_price=Decimal(rng.randint(95, 105)),
            high_price=Decimal(rng.randint(110, 120)),
        )
        bar.update(low_price=Decimal(90))
    noisy_bars[20]["close_price"] = Decimal("9999999999.9999999999")
    noisy_bars[40]["close_price"] = Decimal(0)
    noisy_bars[41].update(close_price=Decimal(-3), volume=Decimal(-1))
    noisy_bars[50].update(high_price=Decimal(90), low_price=Decimal(120))
    noisy_bars[60]["close_time"] = noisy_bars[61]["close_time"]
    noisy_bars[70]["close_time"] = at(3)
    noisy_bars[80]["open_time"] += timedelta(microseconds=1)
    noisy_bars[90].update(close_price=Decimal(400), high_price=Decimal(400))
    del noisy_bars[100:130]
    flat_bars = bars([0.1] * 70, symbol_id=2, first_id=1_000)
    high_precision_bars = bars(
        ["8000000000.0000000002", "8000000000.0000000001", "8000000000.0000000004"],
        3,
        first_id=2_000,
    )
    orphan_bars = bars(range(1, 20), symbol_id=99, interval_id=77, first_id=3_000)
    epoch_times = {
        "open_time": datetime(1969, 12, 31),
        "close_time": datetime(1970, 1, 1),
    }
    single_bar_series = [
        bar | epoch_times
        for bar in bars(["0.0000000001"], interval_id=2, first_id=4_000)
    ]
    return (
        noisy_bars
        + flat_bars
        + [bar | {"interval_id": 3} for bar in high_precision_bars]
        + orphan_bars
        + single_bar_series
    )


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    tag_ids = [1, 1, 2, 3, None, 42]
    urls = ["no address", "http://", "HTTPS://Loud.example?x=/", *map(link, range(57))]
    news = [
        (n, "", url, (n % 9 - 4) / 4, at(n // 2 * 5), None, tag_ids[n % 6])
        for n, url in enumerate(urls)
    ]
    keys = [
        (1, 1, 1, 1, at(1)),
        (2, 1, 1, 1, at(1)),
        (3, 1, 1, 9, None),
        (4, 1, 1, 9, None),
        (5, 98, 76, 2, at(0)),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("odd"),
        kline_fact=_edge_case_bars(),
        symbol_dim=[(1, "AAAUSD"), (2, "BBBUSD"), (3, "CCCEUR"), (4, "X" * 21)],
        interval_dim=[(1, "1h"), (2, "1d"), (3, "0m")],
        tag_dim=[(1, "AAA"), (2, "aaa"), (3, None)],
        news_fact=news,
        indicator_keys=keys,
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_typical_data(spark, small, in_parallel, name):
    assert in_parallel(_make_sql_checker(spark, small)) > 0


@pytest.mark.parametrize(
    "name", [*FULL_SERIES_QUERIES, "unfinished_bar_audit", "stream_latest_quotes"]
)
def test_matches_sql_on_segmented_series(cramped_spark, tiny, in_parallel, name):
    assert in_parallel(_make_sql_checker(cramped_spark, tiny)) > 0


@pytest.mark.parametrize("name", WAREHOUSE_QUERIES)
def test_matches_sql_on_edge_cases(spark, odd, in_parallel, name):
    assert in_parallel(_make_sql_checker(spark, odd)) > 0


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_empty_input_returns_no_rows(spark, empty, in_parallel, name):
    assert in_parallel(lambda name: QUERIES[name](spark, empty).collect()) == []
