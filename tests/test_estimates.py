"""Compare sketch-based estimates with exact counts and ranks."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from tests.building import read_exported_rows
from tests.comparing import collect_rows, run_sql
from wickwire.ingest.expected_sql import VALID_NEWS, VALID_PRICES
from wickwire.reports import estimates
from wickwire.reports.expected_sql import VALID_BARS


def _sorted_groups(data_dir, sql):
    """Run the query and return the last column's sorted values, grouped by all other columns."""
    groups = defaultdict(list)
    for *key, value in (row.values() for row in run_sql(data_dir, sql).to_pylist()):
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def _assert_near_ranks(row, quantiles, values):
    for name, quantile in quantiles.items():
        min_rank = max(math.floor((quantile - 0.002) * len(values)), 1)
        max_rank = min(math.ceil((quantile + 0.002) * len(values)) + 1, len(values))
        assert values[min_rank - 1] - 1e-12 <= row[name] <= values[max_rank - 1] + 1e-12


def test_return_quantiles(spark, medium):
    returns = _sorted_groups(
        medium, f"SELECT symbol_id, interval_id, bar_return FROM ({VALID_BARS})"
    )
    rows = collect_rows(estimates.return_quantiles_approx(spark, medium))
    assert len(rows) == len(returns)
    for row in rows:
        values = returns[row["symbol_id"], row["interval_id"]]
        assert row["bar_count"] == len(values)
        _assert_near_ranks(row, estimates.RETURN_QUANTILES, values)


def test_delay_quantiles(spark, small):
    sql = f"""SELECT 'prices', sent_at::DATE, (epoch_us(sent_at) - epoch_us(close_time)) / 1e6 FROM ({VALID_PRICES})
        UNION ALL
        SELECT 'news', sent_at::DATE, (epoch_us(sent_at) - epoch_us(created_date)) / 1e6 FROM ({VALID_NEWS})"""
    delays = _sorted_groups(small, sql)
    rows = collect_rows(estimates.ingest_delay_quantiles_approx(spark, small))
    assert len(rows) == len(delays)
    for row in rows:
        values = delays[row["topic"], row["sent_date"]]
        assert (row["message_count"], row["max_delay"]) == (len(values), values[-1])
        _assert_near_ranks(row, estimates.DELAY_QUANTILES, values)


def test_distinct_traffic(spark, medium):
    sql = f"SELECT sent_at::DATE, [symbol_name, interval_name, open_time::VARCHAR] FROM ({VALID_PRICES})"
    bars_by_day = _sorted_groups(medium, sql)
    cumulative_bars = set()
    rows = (
        estimates.distinct_traffic_approx(spark, medium).orderBy("sent_date").collect()
    )
    assert len(rows) == len(bars_by_day)
    for day, message_count, *approx_counts in rows:
        bars = set(map(tuple, bars_by_day[day,]))
        cumulative_bars |= bars
        assert message_count == len(bars_by_day[day,])
        assert approx_counts == pytest.approx(
            [len({bar[:2] for bar in bars}), len(bars), len(cumulative_bars)], rel=0.02
        )


def test_frequent_headline_words(spark, medium):
    counts = defaultdict(Counter)
    for article in read_exported_rows(medium, "news_fact"):
        score = article["sentiment_score"]
        tone = (
            "positive" if score >= 0.05 else "negative" if score <= -0.05 else "neutral"
        )
        tokens = (
            "".join(chars)
            for is_letter, chars in groupby(article["title"], str.isalpha)
            if is_letter
        )
        counts[tone].update(token.lower() for token in tokens if len(token) >= 4)

    rows = estimates.headline_words_approx(spark, medium).collect()

    for tone, word, estimate, total in rows:
        assert total == counts[tone].total()
        assert abs(estimate - counts[tone][word]) <= 0.001 * total <= counts[tone][word]
    for tone, word_counts in counts.items():
        min_count = 0.002 * word_counts.total()
        assert {word for word in word_counts if word_counts[word] >= min_count} <= {
            row["word"] for row in rows if row["tone"] == tone
        }
