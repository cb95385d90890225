"""Independent DuckDB reference queries that define each job's expected output for the tests."""

from wickwire.ingest.expected_sql import (
    AMOUNT_COLUMNS,
    ARTICLES,
    RESPONSE_BARS,
    ROUNDED_PRICES,
)
from wickwire.operators.expected_sql import rolling_indicators_sql, indicator_values_sql

_NAME_COLUMNS = "symbol_name, interval_name"
_KEY_COLUMNS = "symbol_id, interval_id, type_id, bar_time"
_FITS_DECIMAL = "TRY_CAST(indicator_value AS DECIMAL(18,8)) IS NOT NULL"

NAMED_BARS = "SELECT * FROM kline_fact JOIN symbol_dim USING (symbol_id) JOIN interval_dim USING (interval_id)"

PUBLISHED_BARS = f"""
SELECT * FROM ({RESPONSE_BARS})
QUALIFY coalesce(open_time > max(open_time) OVER (
    PARTITION BY {_NAME_COLUMNS} ORDER BY response_id, element_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
"""

PRICE_PUBLISH_JOB = f"""
SELECT {_NAME_COLUMNS}, epoch_ms(open_time) AS open_ms, epoch_ms(close_time) AS close_ms,
    symbol_name || '-' || interval_name AS msg_key, {AMOUNT_COLUMNS}
FROM ({PUBLISHED_BARS})
"""

_FIRST_VERSIONS = f"""
SELECT {_NAME_COLUMNS}, open_time, close_time, {AMOUNT_COLUMNS} FROM ({ROUNDED_PRICES})
QUALIFY row_number() OVER (PARTITION BY {_NAME_COLUMNS}, open_time ORDER BY msg_id) = 1
"""

PRICE_LOAD_JOB = f"SELECT * FROM ({_FIRST_VERSIONS}) ANTI JOIN ({NAMED_BARS}) USING ({_NAME_COLUMNS}, open_time)"

INDICATOR_LOAD_JOB = f"""
SELECT * FROM ({indicator_values_sql("FROM kline_fact")}) ANTI JOIN indicator_keys USING ({_KEY_COLUMNS}) WHERE {_FITS_DECIMAL}
"""

_COMBINED_BARS = f"""
SELECT * FROM kline_fact LEFT JOIN symbol_dim USING (symbol_id) LEFT JOIN interval_dim USING (interval_id)
UNION ALL BY NAME
SELECT * FROM ({PRICE_LOAD_JOB}) LEFT JOIN symbol_dim USING (symbol_name) LEFT JOIN interval_dim USING (interval_name)
"""
_COMBINED_INDICATORS = indicator_values_sql(
    _COMBINED_BARS, f"symbol_id, interval_id, {_NAME_COLUMNS}"
)


def _missing_indicators_sql(existing_keys_sql: str) -> str:
    return f"""
    SELECT {_NAME_COLUMNS}, ['SMA', 'RSI', 'BB_UP', 'BB_DOWN'][type_id] AS type_name, bar_time, indicator_value
    FROM ({_COMBINED_INDICATORS}) ANTI JOIN ({existing_keys_sql}) USING ({_KEY_COLUMNS})
    WHERE {_FITS_DECIMAL} AND symbol_name IS NOT NULL AND interval_name IS NOT NULL"""


HOURLY_PRICE_REFRESH_JOB = _missing_indicators_sql("FROM indicator_keys")

INDICATOR_CATCH_UP_JOB = _missing_indicators_sql(
    f"FROM indicator_keys UNION ALL BY NAME {INDICATOR_LOAD_JOB}"
)

NEWS_LOAD_JOB = f"""
SELECT url, title, sentiment_score::FLOAT AS sentiment_score, created_date, NULL::INTEGER AS view_number, tag_name
FROM ({ARTICLES}) ANTI JOIN news_fact USING (url)
"""

WAREHOUSE_SETUP_JOB = """
SELECT 'kline_fact' AS table_name, count(*) AS row_count, min(kline_id) AS min_id, max(kline_id) AS max_id,
    min(open_time) AS first_time, max(open_time) AS last_time FROM kline_fact
UNION ALL SELECT 'indicator_fact', count(*), min(indicator_id), max(indicator_id), min(bar_time), max(bar_time)
    FROM indicator_keys
UNION ALL SELECT 'news_fact', count(*), min(news_id), max(news_id), min(created_date), max(created_date) FROM news_fact
UNION ALL SELECT 'symbol_dim', count(*), min(symbol_id), max(symbol_id), NULL, NULL FROM symbol_dim
UNION ALL SELECT 'interval_dim', count(*), min(interval_id), max(interval_id), NULL, NULL FROM interval_dim
UNION ALL SELECT 'tag_dim', count(*), min(tag_id), max(tag_id), NULL, NULL FROM tag_dim
UNION ALL SELECT 'indicator_type_dim', 4, 1, 4, NULL, NULL
"""

_PUBLISHED_AND_LOADED = f"""
SELECT {_NAME_COLUMNS}, date_trunc('second', bar.open_time + INTERVAL 500 MILLISECOND) AS open_time,
    date_trunc('second', arg_min(close_time, bar.open_time) + INTERVAL 500 MILLISECOND) AS close_time,
    arg_min(close_price, bar.open_time) AS close_price
FROM ({PUBLISHED_BARS}) AS bar
WHERE length(symbol_name) BETWEEN 1 AND 20 AND length(interval_name) BETWEEN 1 AND 10
GROUP BY 1, 2, 3
"""

PRICE_END_TO_END_JOB = f"""
SELECT {_NAME_COLUMNS}, open_time, close_time, close_price, sma, rsi, bb_up, bb_down
FROM ({rolling_indicators_sql(_PUBLISHED_AND_LOADED, _NAME_COLUMNS)})
"""

INDICATOR_DATABASE_JOB = f"""
SELECT symbol_id, interval_id, type_id, count(indicator_id) AS stored_rows, count(indicator_value) AS added_rows,
    min(bar_time) FILTER (indicator_id IS NULL) AS first_added,
    max(bar_time) FILTER (indicator_id IS NULL) AS last_added
FROM (FROM indicator_keys UNION ALL BY NAME {INDICATOR_LOAD_JOB}) GROUP BY ALL
"""

KLINE_REVISION_MERGE = f"""
WITH latest AS (
    SELECT * FROM ({ROUNDED_PRICES})
    QUALIFY row_number() OVER (PARTITION BY {_NAME_COLUMNS}, open_time ORDER BY msg_id DESC) = 1
), kept AS (
    SELECT {_NAME_COLUMNS}, open_time, close_price AS old_close_price, (close_time, {AMOUNT_COLUMNS}) AS old_bar
    FROM ({NAMED_BARS})
)
SELECT {_NAME_COLUMNS}, open_time, if(old_close_price IS NULL, 'insert', 'update') AS action, close_time, {AMOUNT_COLUMNS},
    old_close_price
FROM latest LEFT JOIN kept USING ({_NAME_COLUMNS}, open_time)
WHERE old_close_price IS NULL OR old_bar <> (close_time, {AMOUNT_COLUMNS})
"""

INDICATOR_RESTATEMENT = f"""
WITH earlier AS (
    SELECT {_KEY_COLUMNS}, indicator_value AS old_value FROM ({indicator_values_sql("FROM kline_fact")})
), later AS (
    SELECT {_KEY_COLUMNS}, indicator_value AS new_value FROM ({_COMBINED_INDICATORS})
    SEMI JOIN (SELECT *, close_time AS bar_time FROM kline_fact) USING (symbol_id, interval_id, bar_time)
)
SELECT {_KEY_COLUMNS}, CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete' ELSE 'update' END
    AS action, old_value, new_value
FROM earlier FULL JOIN later USING ({_KEY_COLUMNS})
WHERE coalesce(abs(new_value - old_value) > 1e-6 * greatest(abs(new_value), abs(old_value)), true)
"""

PRICE_DUMP_REBUILD = f"""
SELECT interval_name, open_time::DATE AS bar_date, count(*) AS bar_count, count(DISTINCT symbol_name) AS symbol_count,
    min(open_time) AS first_open_time, max(open_time) AS last_open_time, sum(close_price) AS close_total
FROM ({_FIRST_VERSIONS}) GROUP BY ALL
"""
