"""DuckDB SQL reference implementation of the indicators as plain sliding windows, used by the tests."""


def rolling_indicators_sql(
    bars_sql: str, series_keys: str = "symbol_id, interval_id", period: int = 14
) -> str:
    """Build SQL that adds the per-series row number, rolling sums and indicators to the rows of `bars_sql`."""
    return f"""
    SELECT *, sma + 2 * deviation AS bb_up, sma - 2 * deviation AS bb_down,
        CASE WHEN falls > 0 THEN 100 * rises::DOUBLE / (rises + falls)::DOUBLE END AS rsi,
        CASE WHEN falls = 0 THEN NULL WHEN 100 * rises >= 70 * (rises + falls) THEN 'overbought'
            WHEN 100 * rises <= 30 * (rises + falls) THEN 'oversold' END AS rsi_zone,
        sign(close_price::DECIMAL(30,10) * frame_bars::SMALLINT - closes) AS against_mean
    FROM (
        SELECT *, count(*) OVER frame AS frame_bars, sum(close_price) OVER frame AS closes,
            avg(close_price) OVER frame AS sma, stddev_samp(close_price) OVER frame AS deviation,
            sum(greatest(price_change, 0)) OVER frame AS rises, sum(greatest(-price_change, 0)) OVER frame AS falls
        FROM (
            SELECT *, close_price - lag(close_price) OVER series AS price_change, row_number() OVER series AS place,
                lead(close_time) OVER series AS next_close_time
            FROM ({bars_sql}) WINDOW series AS (PARTITION BY {series_keys} ORDER BY close_time, open_time)
        )
        WINDOW frame AS (PARTITION BY {series_keys} ORDER BY place ROWS {period - 1} PRECEDING)
    )"""


def indicator_values_sql(
    bars_sql: str, series_keys: str = "symbol_id, interval_id"
) -> str:
    """Build SQL that returns one row per series, close time and non-null indicator."""
    return f"""
    SELECT * FROM (
        SELECT {series_keys}, unnest([1, 2, 3, 4]) AS type_id, close_time AS bar_time,
            unnest([sma, rsi, bb_up, bb_down]) AS indicator_value
        FROM ({rolling_indicators_sql(bars_sql, series_keys)}) WHERE next_close_time IS DISTINCT FROM close_time
    ) WHERE indicator_value IS NOT NULL"""
