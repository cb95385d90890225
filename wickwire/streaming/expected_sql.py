"""DuckDB batch queries for the tests, giving the expected live table contents once both topics are consumed."""

from wickwire.ingest.expected_sql import (
    ARTICLES,
    VALIDATED_NEWS,
    VALIDATED_PRICES,
    VALID_NEWS,
    VALID_PRICES,
)
from wickwire.operators.expected_sql import rolling_indicators_sql

_NAMES = "symbol_name, interval_name"

_FIRST_BARS = f"""
SELECT * FROM ({VALID_PRICES}) QUALIFY row_number() OVER (PARTITION BY {_NAMES}, open_time ORDER BY msg_id) = 1
"""

STREAM_INDICATORS = f"""
SELECT {_NAMES}, open_time, close_price, sma, rsi, bb_up, bb_down FROM ({rolling_indicators_sql(_FIRST_BARS, _NAMES)})
"""

STREAM_LATEST_QUOTES = f"""
SELECT {_NAMES}, msg_id, open_time, close_price, volume, count(*) OVER series AS message_count,
    count(*) FILTER (open_time < newest) OVER series AS late_count
FROM (SELECT *, max(open_time) OVER (PARTITION BY {_NAMES} ORDER BY msg_id) AS newest FROM ({VALID_PRICES}))
WINDOW series AS (PARTITION BY {_NAMES})
QUALIFY row_number() OVER (PARTITION BY {_NAMES} ORDER BY open_time DESC, msg_id DESC) = 1
"""

STREAM_BAR_ROLLUP = f"""
SELECT symbol_name, time_bucket(INTERVAL 6 HOUR, open_time) AS bucket_start,
    arg_min(open_price, open_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, open_time) AS close_price, sum(volume) AS volume, count(*) AS bar_count
FROM (
    SELECT * FROM ({VALID_PRICES}) WHERE interval_name = '1h'
    QUALIFY row_number() OVER (PARTITION BY symbol_name, open_time ORDER BY msg_id DESC) = 1
) GROUP BY ALL
"""

STREAM_TAG_SENTIMENT_WINDOWS = f"""
SELECT tag_name, date_trunc('hour', created_date) - to_hours(back) AS window_start, count(*) AS article_count,
    avg(sentiment_score) AS mean_score, min(sentiment_score) AS min_score, max(sentiment_score) AS max_score
FROM (SELECT *, unnest(range(6)) AS back FROM ({ARTICLES})) WHERE tag_name IS NOT NULL GROUP BY ALL
"""

STREAM_PRICE_NEWS_JOIN = f"""
SELECT url, open_time, symbol_name, created_date, sentiment_score, open_price, close_price
FROM ({ARTICLES}) JOIN ({_FIRST_BARS}) ON symbol_name = upper(tag_name) || 'USD'
WHERE interval_name = '1h'
    AND open_time > created_date - INTERVAL 1 HOUR AND open_time <= created_date + INTERVAL 2 HOUR
"""

STREAM_NEWS_BURSTS = f"""
WITH spaced AS (
    SELECT *, created_date - lag(created_date) OVER (PARTITION BY tag_name ORDER BY created_date) AS pause
    FROM ({ARTICLES}) WHERE tag_name IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE) OVER (PARTITION BY tag_name ORDER BY created_date) AS run
    FROM spaced
)
SELECT tag_name, min(created_date) AS burst_start, max(created_date) AS burst_end, count(*) AS article_count,
    avg(sentiment_score) AS mean_score
FROM runs GROUP BY tag_name, run HAVING count(*) >= 3
"""

STREAM_PRICE_ALERTS = f"""
WITH RECURSIVE sharp AS MATERIALIZED (
    SELECT msg_id, {_NAMES}, open_time, close_price / open_price - 1 AS bar_return FROM ({VALID_PRICES})
    WHERE open_price > 0 AND abs(close_price - open_price) * 50 >= open_price
), alerts AS (
    SELECT {_NAMES}, min(msg_id) AS msg_id, arg_min(open_time, msg_id) AS open_time FROM sharp GROUP BY ALL
    UNION ALL
    SELECT {_NAMES}, min(sharp.msg_id), arg_min(sharp.open_time, sharp.msg_id) FROM alerts JOIN sharp USING ({_NAMES})
    WHERE sharp.msg_id > alerts.msg_id AND sharp.open_time >= alerts.open_time + INTERVAL 6 HOUR GROUP BY ALL
)
SELECT * FROM sharp SEMI JOIN alerts USING (msg_id)
"""

STREAM_URL_DEDUP_EXPIRING = f"""
WITH RECURSIVE sent AS MATERIALIZED (
    SELECT msg_id, url, sent_at, title FROM ({VALID_NEWS})
), passed AS (
    SELECT url, min(msg_id) AS msg_id, arg_min(sent_at, msg_id) AS sent_at, 1 AS pass_no FROM sent GROUP BY url
    UNION ALL
    SELECT url, min(sent.msg_id), arg_min(sent.sent_at, sent.msg_id), min(pass_no) + 1 FROM passed JOIN sent USING (url)
    WHERE sent.msg_id > passed.msg_id AND sent.sent_at >= passed.sent_at + INTERVAL 24 HOUR GROUP BY url
)
SELECT sent.*, pass_no FROM sent JOIN passed USING (msg_id)
"""

STREAM_INGEST_MONITOR = f"""
WITH messages AS (
    SELECT 'prices' AS topic, sent_at, verdict, copies,
        row_number() OVER (PARTITION BY verdict, {_NAMES}, open_time ORDER BY msg_id) AS turn
    FROM ({VALIDATED_PRICES}) JOIN (SELECT msg_id, count(*) AS copies FROM price_messages GROUP BY ALL) USING (msg_id)
    UNION ALL
    SELECT 'news', sent_at, verdict, copies, row_number() OVER (PARTITION BY verdict, url ORDER BY msg_id)
    FROM ({VALIDATED_NEWS}) JOIN (SELECT msg_id, count(*) AS copies FROM news_messages GROUP BY ALL) USING (msg_id)
)
SELECT topic, date_trunc('hour', sent_at) AS hour_start, sum(copies)::BIGINT AS deliveries,
    sum(copies - 1)::BIGINT AS redelivered, count(*) FILTER (verdict <> 'ok') AS rejected,
    count(*) FILTER (verdict = 'ok' AND turn > 1) AS repeated, count(*) FILTER (verdict = 'ok' AND turn = 1) AS fresh
FROM messages GROUP BY ALL
"""
