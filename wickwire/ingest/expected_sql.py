"""Independent DuckDB SQL reference queries for testing the decoders. Excludes XML and HTML, which SQL cannot parse."""


def _text_sql(path: str, min_length: int, max_length: int) -> str:
    return f"""CASE WHEN json_type(doc, '{path}') = 'VARCHAR'
        AND length(doc ->> '{path}') BETWEEN {min_length} AND {max_length} THEN doc ->> '{path}' END"""


def _time_sql(path: str) -> str:
    return f"""epoch_ms(CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(doc ->> '{path}' AS BIGINT) BETWEEN 0 AND 253402300799999
        THEN TRY_CAST(doc ->> '{path}' AS BIGINT) END)"""


def _amount_sql(path: str, sql_type: str = "DECIMAL(20,10)") -> str:
    return rf"""CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(doc ->> '{path}', '-?\d+(\.\d+)?') THEN TRY_CAST(doc ->> '{path}' AS {sql_type}) END"""


def _documents_sql(table: str) -> str:
    return f"SELECT DISTINCT msg_id, sent_at, CASE WHEN json_valid(payload) THEN payload END AS doc FROM {table}"


AMOUNT_COLUMNS = "open_price, high_price, low_price, close_price, volume"
_ANY_AMOUNT_NULL = " OR ".join(
    f"{column} IS NULL" for column in AMOUNT_COLUMNS.split(", ")
)

RESPONSE_BARS = f"""
WITH bodies AS (
    SELECT *, json_extract(CASE WHEN json_valid(response_body) THEN response_body END, '$[*]') AS docs
    FROM kline_responses WHERE http_status BETWEEN 200 AND 399
), elements AS (
    SELECT * EXCLUDE (docs, response_body), unnest(docs) AS doc, generate_subscripts(docs, 1) - 1 AS element_no
    FROM bodies
), typed AS (
    SELECT response_id, element_no::INTEGER AS element_no, symbol_name, interval_name,
        {_time_sql("$[0]")} AS open_time, {_time_sql("$[6]")} AS close_time,
        {_amount_sql("$[1]")} AS open_price, {_amount_sql("$[2]")} AS high_price, {_amount_sql("$[3]")} AS low_price,
        {_amount_sql("$[4]")} AS close_price, {_amount_sql("$[5]", "DECIMAL(38,18)")} AS volume, fetched_at
    FROM elements
)
SELECT * FROM typed WHERE NOT (open_time IS NULL OR close_time IS NULL OR {_ANY_AMOUNT_NULL})
"""

KLINE_RESPONSE_PARSE = f"SELECT * EXCLUDE (fetched_at) FROM ({RESPONSE_BARS})"

VALIDATED_PRICES = f"""
WITH typed AS (
    SELECT msg_id, sent_at, doc, {_text_sql("$.symbol", 1, 20)} AS symbol_name,
        CASE WHEN (doc ->> '$.interval') IS NULL THEN '1h' ELSE {_text_sql("$.interval", 1, 10)} END AS interval_name,
        {_time_sql("$.open_time")} AS open_time, {_time_sql("$.close_time")} AS close_time,
        {_amount_sql("$.open")} AS open_price, {_amount_sql("$.high")} AS high_price, {_amount_sql("$.low")} AS low_price,
        {_amount_sql("$.close")} AS close_price, {_amount_sql("$.volume", "DECIMAL(38,18)")} AS volume
    FROM ({_documents_sql("price_messages")})
)
SELECT * EXCLUDE (doc), CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN symbol_name IS NULL THEN 'bad_symbol'
    WHEN interval_name IS NULL THEN 'bad_interval'
    WHEN open_time IS NULL OR close_time IS NULL THEN 'bad_time'
    WHEN {_ANY_AMOUNT_NULL} THEN 'bad_number'
    ELSE 'ok' END AS verdict
FROM typed
"""

VALID_PRICES = (
    f"SELECT * EXCLUDE (verdict) FROM ({VALIDATED_PRICES}) WHERE verdict = 'ok'"
)

ROUNDED_PRICES = f"""
SELECT * REPLACE (
    date_trunc('second', open_time + INTERVAL 500 MILLISECOND) AS open_time,
    date_trunc('second', close_time + INTERVAL 500 MILLISECOND) AS close_time)
FROM ({VALID_PRICES})
"""

PRICE_MESSAGE_VALIDATION = f"""
SELECT * EXCLUDE (sent_at)
FROM (SELECT msg_id, verdict FROM ({VALIDATED_PRICES})) LEFT JOIN ({VALID_PRICES}) USING (msg_id)
"""

VALIDATED_NEWS = rf"""
WITH typed AS (
    SELECT msg_id, sent_at, doc, {_text_sql("$.url", 1, 500)} AS url, {_text_sql("$.title", 0, 500)} AS title,
        CASE WHEN regexp_full_match(doc ->> '$.created_date', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
            THEN make_timestamp(epoch_us(try_strptime(doc ->> '$.created_date', '%Y-%m-%d %H:%M:%S%z')))
            END AS created_date,
        CASE WHEN json_type(doc, '$.sentiment_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.sentiment_score' AS DOUBLE) END AS sentiment_score,
        nullif({_text_sql("$.tag", 0, 255)}, '') AS tag_name,
        CASE WHEN json_type(doc, '$.content') = 'VARCHAR' THEN doc ->> '$.content' END AS content
    FROM ({_documents_sql("news_messages")})
)
SELECT * EXCLUDE (doc), CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN url IS NULL THEN 'bad_url'
    WHEN title IS NULL THEN 'bad_title'
    WHEN created_date IS NULL THEN 'bad_date'
    WHEN sentiment_score IS NULL OR abs(sentiment_score) > 1 THEN 'bad_score'
    WHEN tag_name IS NULL AND (doc ->> '$.tag') <> '' THEN 'bad_tag'
    ELSE 'ok' END AS verdict
FROM typed
"""

VALID_NEWS = f"SELECT * EXCLUDE (verdict) FROM ({VALIDATED_NEWS}) WHERE verdict = 'ok'"

ARTICLES = f"SELECT * FROM ({VALID_NEWS}) QUALIFY row_number() OVER (PARTITION BY url ORDER BY msg_id) = 1"

NEWS_MESSAGE_VALIDATION = f"""
SELECT * EXCLUDE (sent_at, content)
FROM (SELECT msg_id, verdict FROM ({VALIDATED_NEWS})) LEFT JOIN ({VALID_NEWS}) USING (msg_id)
"""
