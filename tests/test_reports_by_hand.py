"""Test reports against hand-computed results on small tables, covering thresholds, ties, gaps and nulls."""

import json
from decimal import Decimal
from math import log, sqrt

import pytest

from tests.building import (
    HOST,
    LEXICON_ROWS,
    at,
    bars,
    element,
    write_input_tables,
    link,
    messages,
    news_payload,
    price_payload,
)
from tests.comparing import assert_same_rows, collect_rows
from wickwire.catalog import discover_queries

DIMENSIONS = {
    "symbol_dim": [(1, "AAAUSD"), (2, "BBBUSD")],
    "interval_dim": [(1, "1h")],
    "tag_dim": [(1, "aaa")],
}
DIMENSIONS_WITH_DAILY_INTERVAL = {"interval_dim": [(1, "1h"), (2, "1d")]}
UNIT_OHLCV = dict.fromkeys(["open", "high", "low", "close", "volume"], "1")


def articles(*hours_and_scores):
    return [
        (n, "", link(n), score, at(hour), None, 1)
        for n, (hour, score) in enumerate(hours_and_scores, 1)
    ]


def with_amounts(bar, **amounts):
    return bar | {name: Decimal(amount) for name, amount in amounts.items()}


def bars_with_closes(closes, symbol_id=1, **bar_kwargs):
    """Build bars with an open of 100, a volume of 1 and the given close prices."""
    return [
        with_amounts(
            bar,
            open_price=100,
            high_price=max(close, 100),
            low_price=min(close, 100),
            volume=1,
        )
        for close, bar in zip(
            closes,
            bars(closes, symbol_id, **{"first_id": 100 * symbol_id, **bar_kwargs}),
        )
    ]


def widening_range_bars(count, symbol_id):
    """Build bars whose high-low range grows by one percentage point per bar."""
    return [
        with_amounts(bar, high_price=100 + index)
        for index, bar in enumerate(bars_with_closes([100] * count, symbol_id))
    ]


def daily(hour, volume=1):
    return with_amounts(
        bars([1], interval_id=2, first_id=1_000 + hour, first_hour=hour)[0],
        volume=volume,
    )


# Query name -> (input tables, columns to compare, expected rows).
CASES = {
    "rsi_extreme_episodes": (
        {
            "kline_fact": bars([10, 7, 14, 13])
            + bars([10, 13, 6], symbol_id=2, first_id=10)
        },
        "symbol_id start_time zone extreme_rsi ongoing",
        [
            (1, at(1), "oversold", 0.0, False),
            (1, at(2), "overbought", 70.0, False),
            (2, at(2), "oversold", 30.0, True),
        ],
    ),
    "sma_crossovers": (
        {"kline_fact": bars([10] * 49 + [11, 9, 9, 12])},
        "kline_id direction fast_sma slow_sma bars_since_cross",
        [(52, "down", 139 / 14, 499 / 50, None), (53, "up", 141 / 14, 501 / 50, 1)],
    ),
    "band_breakout_outcomes": (
        {"kline_fact": bars([10] * 13 + [24, 10])},
        "kline_id side band bars_to_revert return_14",
        [(14, "above", 11 + 2 * sqrt(14), 1, None)],
    ),
    "market_breadth_hourly": (
        {"kline_fact": bars([10, 7, 14])},
        "hour_start advancing declining above_sma overbought oversold advance_decline_line",
        [
            (at(0), 0, 0, 0, 0, 0, 0),
            (at(1), 0, 1, 0, 0, 1, -1),
            (at(2), 1, 0, 1, 1, 0, 0),
        ],
    ),
    "series_drawdown": (
        {"kline_fact": bars([10, 10, 5, 0, 5, 10, 8])},
        "max_drawdown last_drawdown peak_time trough_time recovery_time",
        [(0.5, 0.2, at(0), at(2), at(5))],
    ),
    "bar_gap_report": (
        {"kline_fact": bars([1, 1]) + bars([1], first_id=3, first_hour=1_003)},
        "gap_start gap_end missing_bars requests",
        [(at(2), at(1_003), 1_001, 2)],
    ),
    "hourly_gap_fill": (
        {
            "kline_fact": bars([5])
            + bars([6], first_id=2, first_hour=1.5)
            + bars([7], first_id=3, first_hour=3)
        },
        "open_time close_price volume filled hours_stale",
        [
            (at(0), 5, 5, False, 0),
            (at(1), 5, 0, True, 1),
            (at(2), 5, 0, True, 2),
            (at(3), 7, 7, False, 0),
        ],
    ),
    "series_coverage": (
        {"kline_fact": bars([1]) + bars([1, 1], symbol_id=9, first_id=2)},
        "symbol_name bar_count last_open_time status",
        [("AAAUSD", 1, at(0), "stale"), ("BBBUSD", 0, None, "missing")],
    ),
    "latest_bars_per_series": (
        {"kline_fact": bars([1] * 1_001)},
        "recency open_time",
        [(recency, at(1_001 - recency)) for recency in range(1, 1_001)],
    ),
    "bar_sanity_audit": (
        {"kline_fact": bars([0]) + bars([1], first_id=2, first_hour=0.5)},
        "kline_id rule",
        [(1, "nonpositive_price"), (1, "overlap"), (2, "off_grid")],
    ),
    "ema_macd": (
        {"kline_fact": bars([13, 0, 26])},
        "kline_id ema_12 ema_26 macd macd_signal",
        [(1, 13.0, 13.0, 0.0, 0.0), (3, 15.0, 13 + 26 / 27, 28 / 27, 28 / 135)],
    ),
    "smoothed_rsi_atr": (
        {"kline_fact": bars([10] * 13 + [24, 10, 11])},
        "kline_id rsi atr",
        [(15, 50.0, 2.0), (16, 1_400 / 27, 27 / 14)],
    ),
    "decayed_sentiment_index": (
        {"news_fact": articles((0, 1.0), (24, -1.0), (24, 0.0))},
        "news_id attention mood",
        [(1, 1.0, 1.0), (2, 2.5, -0.2), (3, 2.5, -0.2)],
    ),
    "tag_sentiment_trend": (
        {"news_fact": articles((0, 1.0), (6 * 24, -0.5), (7 * 24, 0.0))},
        "news_date positive_count negative_count count_7d mean_7d",
        [
            (at(0).date(), 1, 0, 1, 1.0),
            (at(6 * 24).date(), 0, 1, 2, 0.25),
            (at(7 * 24).date(), 0, 0, 2, -0.25),
        ],
    ),
    "news_price_impact": (
        {
            "kline_fact": bars([10, 15]),
            "news_fact": articles((0.5, 0.0), (1, 0.0), (8, 0.0)),
        },
        "news_id base_price return_1h return_24h",
        [(1, None, None, None), (2, 10, 0.5, None), (3, 15, None, None)],
    ),
    "price_sentiment_hourly": (
        {"kline_fact": bars([1, 1]), "news_fact": articles((-23, 1.0), (1, 0.5))},
        "open_time article_count mean_score count_24h mean_24h",
        [(at(0), 0, None, 1, 1.0), (at(1), 1, 0.5, 1, 0.5)],
    ),
    "warehouse_constraint_audit": (
        {
            "kline_fact": bars([1]),
            "indicator_keys": [
                (1, 1, 1, 1, None),
                (2, 1, 1, 1, None),
                (3, 1, 1, 5, at(0)),
            ],
        },
        "row_id rule",
        [
            (1, "null_time"),
            (2, "null_time"),
            (2, "repeated_key"),
            (3, "unknown_type"),
            (3, "no_bar"),
        ],
    ),
    "bar_resample": (
        {"kline_fact": bars([5, 9, 2, 4, 7]) + bars([3], first_id=6, first_hour=24)},
        "target bucket_start open_price high_price low_price close_price volume bar_count",
        [
            ("4h", at(0), 5, 9, 2, 4, 20, 4),
            ("4h", at(4), 7, 7, 7, 7, 7, 1),
            ("4h", at(24), 3, 3, 3, 3, 3, 1),
            ("1w", at(-6 * 24), 5, 9, 2, 7, 27, 5),
            ("1w", at(24), 3, 3, 3, 3, 3, 1),
        ],
    ),
    "chart_downsample": (
        {
            "kline_fact": bars([5, 1, 9, 1, 9, 6, 6, 6, 6, 6, 7])
            + bars([4], first_id=20, first_hour=1_000)
        },
        "open_time slot",
        [(at(0), 0), (at(1), 0), (at(2), 0), (at(9), 0), (at(10), 1), (at(1_000), 99)],
    ),
    "daily_bar_reconciliation": (
        {
            **DIMENSIONS_WITH_DAILY_INTERVAL,
            "kline_fact": [
                *bars([1] * 49),
                *bars([1], first_id=50, first_hour=96),
                *(daily(0, volume=24), daily(24), daily(48), daily(72), daily(97)),
            ],
        },
        "hourly_bars hourly_close daily_close status",
        [
            (24, 1, 1, "match"),
            (24, 1, 1, "mismatch"),
            (1, 1, 1, "incomplete"),
            (0, None, 1, "no_hourly"),
            (1, 1, None, "no_daily"),
        ],
    ),
    "daily_volatility": (
        {
            "kline_fact": bars_with_closes([200, 50, 0])
            + bars_with_closes([100, 100], first_id=1, first_hour=7 * 24 - 1)
        },
        "bar_date bar_count volatility turnover vwap volatility_7d",
        [
            (at(0).date(), 2, sqrt(2) * log(2), 700 / 3, 350 / 3, sqrt(2) * log(2)),
            (at(6 * 24).date(), 1, 0.0, 100.0, 100.0, sqrt(2) * log(2) / 2),
            (at(7 * 24).date(), 1, 0.0, 100.0, 100.0, 0.0),
        ],
    ),
    "bar_return_outliers": (
        {
            "kline_fact": bars_with_closes([110, 95, 100, 100] + [99, 101] * 13)
            + bars_with_closes([110, 100, 100] + [99, 101] * 13, 2)
        },
        "kline_id bar_return robust_z",
        [(100, 0.1, 6.745)],
    ),
    "top_movers_daily": (
        {
            **DIMENSIONS_WITH_DAILY_INTERVAL,
            "symbol_dim": [(symbol_id, f"S{symbol_id}") for symbol_id in range(1, 14)],
            "kline_fact": [
                bars_with_closes([close], symbol_id, interval_id=2)[0]
                for symbol_id, close in enumerate([110] * 11 + [100, 90, 200], 1)
            ],
        },
        "side place symbol_name day_return",
        [
            *(("gainer", rank, f"S{rank}", 0.1) for rank in range(1, 11)),
            ("loser", 1, "S13", -0.1),
        ],
    ),
    "leader_correlation": (
        {
            "kline_fact": bars_with_closes([101, 99] * 12)
            + bars_with_closes([98, 102] * 12, 2)
            + bars_with_closes([105] * 24, 3)
            + bars_with_closes([99] * 23, 4)
        },
        "symbol_id leader_id correlation beta",
        [(1, 2, -1.0, -0.5), (2, 1, -1.0, -2.0), (3, 1, None, 0.0), (3, 2, None, 0.0)]
        + [(1, 3, None, None), (2, 3, None, None)],
    ),
    "sentiment_return_lead_lag": (
        {
            "kline_fact": bars_with_closes([101, 99] * 5 + [101], first_hour=1),
            "news_fact": articles(*enumerate([0.5, -0.5] * 5)),
        },
        "lag_hours pair_count correlation",
        [(1, 10, 1.0), (2, 10, -1.0)],
    ),
    "topic_warehouse_reconciliation": (
        {
            "kline_fact": bars([1, 1, 1]),
            "price_messages": messages(
                [price_payload(0, **UNIT_OHLCV), price_payload(1, **UNIT_OHLCV)]
            )
            * 2
            + messages([price_payload(1), price_payload(5), "{"], first_id=3),
        },
        "message_count topic_only warehouse_only agreeing conflicting",
        [(4, 1, 1, 1, 1)],
    ),
    "unfinished_bar_audit": (
        {
            "kline_responses": [
                (
                    1,
                    "AAAUSD",
                    "1h",
                    at(0),
                    200,
                    json.dumps([element(-1), element(0, "10")]),
                ),
                (
                    2,
                    "AAAUSD",
                    "1h",
                    at(1),
                    200,
                    json.dumps([element(0, "11"), element(1, "9")]),
                ),
                (
                    3,
                    "AAAUSD",
                    "1h",
                    at(1.5),
                    200,
                    json.dumps([element(0, "12"), element(1, "10")]),
                ),
            ]
        },
        "open_time published_close final_close",
        [(at(0), 10, 12), (at(1), 9, None)],
    ),
    "outlet_sentiment_rollup": (
        {"news_fact": articles((23, 1.0), (24, 0.0))},
        "outlet week_start article_count tag_count zero_count mean_score score_stddev",
        [
            (outlet, *week)
            for outlet in (HOST, "ALL")
            for week in [
                ("2025-03-03", 1, 1, 0, 1.0, None),
                ("2025-03-10", 1, 1, 1, 0.0, None),
                ("ALL", 2, 1, 1, 0.5, sqrt(0.5)),
            ]
        ],
    ),
    "trending_tags_daily": (
        {
            "news_fact": articles(
                (-169, 0.0), (-168, 0.0), (-1, 0.0), (0, 1.0), (1, 0.5), (23, 0.0)
            )
        },
        "news_date place article_count prior_count lift mean_score",
        [(at(0).date(), 1, 3, 2, 21 / 9, 0.5)],
    ),
    "article_symbol_mentions": (
        {
            "news_messages": messages(
                [
                    news_payload(title="$AAA up", content="aaa BBB, BBB2 (BBB)"),
                    news_payload(),
                ]
            )
        },
        "symbol_id title_mentions content_mentions tagged",
        [(1, 1, 0, True), (2, 0, 2, False)],
    ),
    "lexicon_candidates": (
        {
            "sentiment_lexicon": LEXICON_ROWS,
            "news_messages": messages(
                news_payload(
                    path, content=text, sentiment_score=1 if "moon" in text else -1
                )
                for path, text in enumerate(
                    ["Moon, moon: the good"] * 5 + ["the dip"] * 4 + ["the", ""]
                )
            ),
        },
        "word article_count weight",
        [("moon", 5, 0.2), ("the", 10, 0.0)],
    ),
    "range_forecast_model": (
        {
            "kline_fact": widening_range_bars(44, symbol_id=1)
            + widening_range_bars(43, symbol_id=2)
        },
        "symbol_id example_count slope intercept forecast",
        [(1, 30, 1.0, 0.075, 0.44)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(spark, tmp_path, in_parallel, name):
    def check(name):
        tables, columns, expected_rows = CASES[name]
        actual_df = discover_queries()[name](
            spark, write_input_tables(tmp_path / name, **DIMENSIONS | tables)
        ).select(*columns.split())
        assert_same_rows(
            collect_rows(actual_df),
            [dict(zip(actual_df.columns, row)) for row in expected_rows],
        )

    in_parallel(check)
