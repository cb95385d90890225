from fractions import Fraction
from itertools import groupby, pairwise

import pytest

from tests.building import read_exported_rows
from tests.comparing import assert_same_rows, collect_rows
from wickwire.reports.backtest import rsi_strategy_backtest


def series_of(bar):
    return bar["symbol_id"], bar["interval_id"]


def reference_backtest(bars):
    changes = [
        0,
        *(
            Fraction(curr["close_price"] - prev["close_price"])
            for prev, curr in pairwise(bars)
        ),
    ]
    trades, in_position, equity = [], False, 1.0
    for i, next_bar in enumerate(bars[1:]):
        window, price = changes[max(0, i - 13) : i + 1], next_bar["open_price"]
        if min(window) >= 0 or price <= 0:
            continue
        rsi = (
            100 * sum(change for change in window if change > 0) / sum(map(abs, window))
        )
        if not in_position and rsi <= 30:
            series_key = {name: next_bar[name] for name in ("symbol_id", "interval_id")}
            entry = {
                "trade_no": len(trades) + 1,
                "entry_kline_id": next_bar["kline_id"],
                "entry_price": price,
            }
            trades.append(
                series_key
                | entry
                | dict.fromkeys(["exit_kline_id", "exit_price", "growth", "equity"])
            )
            in_position = True
        elif in_position and rsi >= 70:
            growth = float(price / trades[-1]["entry_price"]) * 0.999**2
            in_position, equity = False, equity * growth
            trades[-1].update(
                exit_kline_id=next_bar["kline_id"],
                exit_price=price,
                growth=growth,
                equity=equity,
            )
    return trades


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_trades_match_reference_backtest(request, session, small):
    bars = sorted(
        read_exported_rows(small, "kline_fact"),
        key=lambda b: (series_of(b), b["close_time"], b["open_time"]),
    )
    expected = [
        trade
        for _, series in groupby(bars, series_of)
        for trade in reference_backtest(list(series))
    ]
    assert expected
    assert_same_rows(
        collect_rows(rsi_strategy_backtest(request.getfixturevalue(session), small)),
        expected,
    )
