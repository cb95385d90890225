"""Backtest an RSI trading strategy on each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lead, lit, log, log1p, when

from wickwire.functions.columns import alias_columns
from wickwire.functions.prices import CLOSING_ORDER, SERIES_KEY
from wickwire.operators.frames import PERIOD, rsi_zone, with_exact_sums
from wickwire.operators.segments import segment_series
from wickwire.sources.warehouse import read_table

FEE = 0.001


def simulate_rsi_trades(bars: DataFrame, fee: float = FEE) -> DataFrame:
    """Return one row per trade: buy after an oversold bar, sell after an overbought one, each at the next bar's open.

    Signals without a next bar or a positive price are dropped. `growth` is a trade's growth factor net of entry and
    exit `fee`, and `equity` is its cumulative product per series; both are null for a position that remains open.

    No sequential simulation is needed: a position is open if and only if the last valid signal was a buy, so a signal
    is executed only when it differs from the previous one.
    """
    segments = segment_series(bars, SERIES_KEY, CLOSING_ORDER, before=PERIOD, after=1)
    window = segments.window
    buy_flag = col("buys")
    price = col("price")
    bars_with_signals = with_exact_sums(segments.numbered, window, PERIOD).withColumns(
        {
            "buys": (rsi_zone() == "oversold").cast("long"),
            "bar_id": lead("kline_id").over(window),
            "price": lead("open_price").over(window),
        }
    )
    signal_columns = [
        *segments.partition,
        *CLOSING_ORDER,
        "position",
        "buys",
        "bar_id",
        "price",
    ]
    signals = segments.settle(
        segments.own(bars_with_signals)
        .filter(buy_flag.isNotNull() & (price > 0))
        .select(*signal_columns)
    )
    signals_with_previous = segments.running_max(
        signals, earlier_only=True, previous=col("position") * 2 + buy_flag
    )
    executions = segments.settle(
        signals_with_previous.filter(buy_flag != coalesce(col("previous") % 2, lit(0)))
    )
    log_equity_delta = (1 - 2 * buy_flag) * log(price.cast("double")) + log1p(lit(-fee))
    running_totals = segments.running_sum(
        executions, trade_no=buy_flag, log_equity=log_equity_delta
    )

    entry_price, exit_price = (F.max(when(buy_flag == side, price)) for side in (1, 0))
    return running_totals.groupBy(*SERIES_KEY, "trade_no").agg(
        *alias_columns(
            entry_kline_id=F.max(when(buy_flag == 1, col("bar_id"))),
            entry_price=entry_price,
            exit_kline_id=F.max(when(buy_flag == 0, col("bar_id"))),
            exit_price=exit_price,
            growth=exit_price.cast("double")
            / entry_price.cast("double")
            * (1 - fee) ** 2,
            equity=exp(F.max(when(buy_flag == 0, col("log_equity")))),
        )
    )


def rsi_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-trade returns from buying each series when oversold and selling when overbought."""
    return simulate_rsi_trades(read_table(spark, data_dir, "kline_fact"))
