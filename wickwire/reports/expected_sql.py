"""Independent DuckDB SQL reference queries that define the expected report output for the tests."""

from wickwire.ingest.expected_sql import (
    AMOUNT_COLUMNS,
    ARTICLES,
    VALIDATED_NEWS,
    RESPONSE_BARS,
    ROUNDED_PRICES,
)
from wickwire.operators.expected_sql import rolling_indicators_sql
from wickwire.plans.expected_sql import NAMED_BARS, PUBLISHED_BARS

_SERIES_COLUMNS = "symbol_id, interval_id"
_NAME_COLUMNS = "symbol_name, interval_name"
_WINDOW_BY_OPEN_TIME = f"PARTITION BY {_SERIES_COLUMNS} ORDER BY open_time"
_WINDOW_BY_POSITION = f"PARTITION BY {_SERIES_COLUMNS} ORDER BY place"
_ROLLING_INDICATORS = rolling_indicators_sql("FROM kline_fact")

_BARS = r"""
SELECT *, nullif(TRY_CAST(regexp_extract(interval_name, '^(\d+)[smhd]$', 1) AS BIGINT), 0) * 1000000
    * CASE interval_name[-1] WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END AS bar_micros
FROM kline_fact LEFT JOIN interval_dim USING (interval_id)
"""
_HOURLY_BARS = f"SELECT * FROM ({_BARS}) WHERE interval_name = '1h'"

# Compute returns from integer ticks so that equal ratios produce identical doubles.
VALID_BARS = f"""
SELECT *, ((close_price - open_price) * 10000000000)::HUGEINT / (open_price * 10000000000)::HUGEINT AS bar_return
FROM ({_BARS})
WHERE low_price > 0 AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
"""
VALID_HOURLY_BARS = f"{VALID_BARS} AND interval_name = '1h'"

_SYMBOL_NEWS_SQL = """
SELECT news_id, symbol_id, sentiment_score, created_date
FROM news_fact JOIN tag_dim USING (tag_id) JOIN symbol_dim ON symbol_name = upper(tag_name) || 'USD'
"""

# Bars

LATEST_BARS_PER_SERIES = f"""
SELECT {_SERIES_COLUMNS}, (row_number() OVER ({_WINDOW_BY_OPEN_TIME} DESC))::INTEGER AS recency, open_time, close_time, {AMOUNT_COLUMNS}
FROM kline_fact QUALIFY recency <= 1000
"""

HOURLY_GAP_FILL = f"""
WITH bars AS ({_HOURLY_BARS} AND open_time = date_trunc('hour', open_time)), grid AS (
    SELECT symbol_id, unnest(generate_series(min(open_time), max(open_time), INTERVAL 1 HOUR)) AS slot
    FROM bars GROUP BY symbol_id
)
SELECT grid.symbol_id, slot AS open_time, close_price, if(slot = bars.open_time, volume, 0) AS volume,
    slot > bars.open_time AS filled, date_diff('hour', bars.open_time, slot)::INTEGER AS hours_stale
FROM grid ASOF JOIN bars ON grid.symbol_id = bars.symbol_id AND slot >= bars.open_time
"""

_OHLCV_AGGREGATES = """arg_min(open_price, open_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, open_time) AS close_price, sum(volume) AS volume, count(*) AS bar_count"""

BAR_RESAMPLE = f"""
SELECT symbol_id, target, time_bucket(width, open_time) AS bucket_start, {_OHLCV_AGGREGATES}
FROM ({_BARS})
JOIN (VALUES ('1s', '1m', INTERVAL 1 MINUTE), ('1h', '4h', INTERVAL 4 HOUR), ('1h', '1w', INTERVAL 1 WEEK))
    AS targets(interval_name, target, width) USING (interval_name)
GROUP BY ALL
"""

CHART_DOWNSAMPLE = f"""
WITH slotted AS (
    SELECT {_SERIES_COLUMNS}, open_time, least(99, 100 * (epoch_us(open_time) - epoch_us(min(open_time) OVER series))::HUGEINT
        // greatest(1, epoch_us(max(open_time) OVER series) - epoch_us(min(open_time) OVER series)))::INTEGER AS slot,
        close_price
    FROM kline_fact WINDOW series AS (PARTITION BY {_SERIES_COLUMNS})
)
SELECT * FROM slotted WINDOW part AS (PARTITION BY {_SERIES_COLUMNS}, slot)
QUALIFY 1 IN (
    row_number() OVER (part ORDER BY open_time), row_number() OVER (part ORDER BY open_time DESC),
    row_number() OVER (part ORDER BY close_price, open_time),
    row_number() OVER (part ORDER BY close_price DESC, open_time))
"""

# Audits

_WITH_NEXT_OPEN = f"SELECT *, lead(open_time) OVER ({_WINDOW_BY_OPEN_TIME}) AS next_open FROM ({_BARS})"

BAR_SANITY_AUDIT = f"""
SELECT * FROM (
    SELECT kline_id, unnest([
        CASE WHEN least(open_price, high_price, low_price, close_price) <= 0 THEN 'nonpositive_price' END,
        CASE WHEN least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price
            THEN 'outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN close_time <= open_time THEN 'time_order' END,
        CASE WHEN epoch_us(close_time) - epoch_us(open_time) <> bar_micros THEN 'wrong_length' END,
        CASE WHEN epoch_us(open_time) % bar_micros <> 0 THEN 'off_grid' END,
        CASE WHEN close_time > next_open THEN 'overlap' END]) AS rule, {_SERIES_COLUMNS}, open_time
    FROM ({_WITH_NEXT_OPEN})
) WHERE rule IS NOT NULL
"""

BAR_GAP_REPORT = f"""
SELECT {_SERIES_COLUMNS}, open_time + to_microseconds(bar_micros) AS gap_start, next_open AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // bar_micros AS missing_bars, (missing_bars + 999) // 1000 AS requests
FROM ({_WITH_NEXT_OPEN}) WHERE epoch_us(next_open) - epoch_us(open_time) >= 2 * bar_micros
"""

SERIES_COVERAGE = f"""
WITH expected AS (SELECT *, unnest(['1h', '1d']) AS interval_name, unnest([1, 24]) AS length_hours FROM symbol_dim),
market AS (SELECT interval_id, max(open_time) AS newest FROM kline_fact GROUP BY ALL)
SELECT {_NAME_COLUMNS}, count(open_time) AS bar_count, min(open_time) AS first_open_time, max(open_time) AS last_open_time,
    CASE WHEN bar_count = 0 THEN 'missing' WHEN last_open_time <= max(newest - to_hours(length_hours)) THEN 'stale'
        ELSE 'current' END AS status
FROM expected JOIN interval_dim USING (interval_name) LEFT JOIN market USING (interval_id)
LEFT JOIN kline_fact USING ({_SERIES_COLUMNS})
GROUP BY {_NAME_COLUMNS}
"""

DAILY_BAR_RECONCILIATION = f"""
WITH hourly AS (
    SELECT *, ({AMOUNT_COLUMNS}) AS amounts
    FROM (SELECT symbol_id, open_time::DATE AS bar_date, {_OHLCV_AGGREGATES} FROM ({_HOURLY_BARS}) GROUP BY ALL)
), daily AS (
    SELECT symbol_id, open_time::DATE AS bar_date, close_price, ({AMOUNT_COLUMNS}) AS amounts
    FROM ({_BARS}) WHERE interval_name = '1d' AND open_time = date_trunc('day', open_time)
)
SELECT symbol_id, bar_date, coalesce(bar_count, 0) AS hourly_bars, hourly.close_price AS hourly_close,
    daily.close_price AS daily_close,
    CASE WHEN daily_close IS NULL THEN 'no_daily' WHEN hourly_bars = 0 THEN 'no_hourly'
        WHEN hourly_bars <> 24 THEN 'incomplete' WHEN hourly.amounts = daily.amounts THEN 'match'
        ELSE 'mismatch' END AS status
FROM hourly FULL JOIN daily USING (symbol_id, bar_date)
"""

WAREHOUSE_CONSTRAINT_AUDIT = f"""
SELECT 'kline_fact' AS table_name, kline_id AS row_id, 'unknown_symbol' AS rule
    FROM kline_fact ANTI JOIN symbol_dim USING (symbol_id)
UNION ALL SELECT 'kline_fact', kline_id, 'unknown_interval' FROM kline_fact ANTI JOIN interval_dim USING (interval_id)
UNION ALL SELECT 'indicator_keys', indicator_id, 'unknown_symbol'
    FROM indicator_keys ANTI JOIN symbol_dim USING (symbol_id)
UNION ALL SELECT 'indicator_keys', indicator_id, 'unknown_interval'
    FROM indicator_keys ANTI JOIN interval_dim USING (interval_id)
UNION ALL SELECT 'indicator_keys', indicator_id, 'unknown_type' FROM indicator_keys WHERE type_id NOT BETWEEN 1 AND 4
UNION ALL SELECT 'indicator_keys', indicator_id, 'null_time' FROM indicator_keys WHERE bar_time IS NULL
UNION ALL SELECT 'indicator_keys', indicator_id, 'no_bar'
    FROM indicator_keys ANTI JOIN (SELECT *, close_time AS bar_time FROM kline_fact) USING ({_SERIES_COLUMNS}, bar_time)
    WHERE bar_time IS NOT NULL
UNION ALL SELECT 'indicator_keys', indicator_id, 'repeated_key' FROM indicator_keys
    QUALIFY row_number() OVER (PARTITION BY {_SERIES_COLUMNS}, type_id, bar_time ORDER BY indicator_id) > 1
UNION ALL SELECT 'news_fact', news_id, 'unknown_tag' FROM news_fact ANTI JOIN tag_dim USING (tag_id)
    WHERE tag_id IS NOT NULL
UNION ALL SELECT 'news_fact', news_id, 'too_long' FROM news_fact WHERE length(title) > 500 OR length(url) > 500
UNION ALL SELECT 'symbol_dim', symbol_id, 'too_long' FROM symbol_dim WHERE length(symbol_name) > 20
UNION ALL SELECT 'interval_dim', interval_id, 'too_long' FROM interval_dim WHERE length(interval_name) > 10
UNION ALL SELECT 'tag_dim', tag_id, 'too_long' FROM tag_dim WHERE length(tag_name) > 255
"""

TOPIC_WAREHOUSE_RECONCILIATION = f"""
WITH bars AS (
    SELECT {_NAME_COLUMNS}, open_time, count(msg_id) AS messages, count(kline_id) > 0 AS is_stored,
        bool_and(sent.bar = kept.bar) AS agrees
    FROM (SELECT *, (close_time, {AMOUNT_COLUMNS}) AS bar FROM ({ROUNDED_PRICES})) AS sent
    FULL JOIN (SELECT *, (close_time, {AMOUNT_COLUMNS}) AS bar FROM ({NAMED_BARS})) AS kept USING ({_NAME_COLUMNS}, open_time)
    GROUP BY ALL
)
SELECT {_NAME_COLUMNS}, sum(messages)::BIGINT AS message_count, count(*) FILTER (NOT is_stored) AS topic_only,
    count(*) FILTER (messages = 0) AS warehouse_only,
    count(*) FILTER (is_stored AND messages > 0 AND agrees) AS agreeing,
    count(*) FILTER (is_stored AND messages > 0 AND NOT agrees) AS conflicting
FROM bars GROUP BY ALL
"""

UNFINISHED_BAR_AUDIT = f"""
WITH finished AS (
    SELECT {_NAME_COLUMNS}, open_time, close_price AS final_close, volume AS final_volume
    FROM ({RESPONSE_BARS}) WHERE fetched_at > close_time
    QUALIFY row_number() OVER (PARTITION BY {_NAME_COLUMNS}, open_time ORDER BY response_id DESC, element_no DESC) = 1
)
SELECT {_NAME_COLUMNS}, open_time, fetched_at, close_price AS published_close, volume AS published_volume, final_close,
    final_volume
FROM ({PUBLISHED_BARS}) LEFT JOIN finished USING ({_NAME_COLUMNS}, open_time) WHERE fetched_at <= close_time
"""

# Indicators and signals

INDICATOR_VIEW = f"""
SELECT kline_id, {_NAME_COLUMNS}, close_time, close_price, price_change, sma, rsi, bb_up, bb_down
FROM ({_ROLLING_INDICATORS}) LEFT JOIN symbol_dim USING (symbol_id) LEFT JOIN interval_dim USING (interval_id)
"""

INDICATOR_PERIOD_SWEEP = " UNION ALL ".join(
    f"""SELECT kline_id, {period} AS period, sma, rsi, bb_up, bb_down
    FROM ({rolling_indicators_sql("FROM kline_fact", period=period)}) WHERE place > {period}"""
    for period in (7, 20, 50, 200)
)

MARKET_SNAPSHOT = f"""
SELECT {_NAME_COLUMNS}, close_time, close_price, sma, rsi, bb_up, bb_down, (
    SELECT CASE WHEN past.close_price > 0 THEN latest.close_price / past.close_price - 1 END FROM kline_fact AS past
    WHERE past.symbol_id = latest.symbol_id AND past.interval_id = latest.interval_id
        AND past.close_time <= latest.close_time - INTERVAL 24 HOUR
    ORDER BY past.close_time DESC, past.open_time DESC LIMIT 1) AS change_24h
FROM (FROM ({_ROLLING_INDICATORS}) WHERE next_close_time IS NULL) AS latest
JOIN symbol_dim USING (symbol_id) JOIN interval_dim USING (interval_id)
"""

MARKET_BREADTH_HOURLY = f"""
SELECT *, (sum(advancing - declining) OVER (ORDER BY hour_start))::BIGINT AS advance_decline_line FROM (
    SELECT date_trunc('hour', open_time) AS hour_start, count(*) AS bar_count,
        count(*) FILTER (price_change > 0) AS advancing, count(*) FILTER (price_change < 0) AS declining,
        count(*) FILTER (against_mean > 0) AS above_sma,
        count(*) FILTER (rsi_zone = 'overbought') AS overbought, count(*) FILTER (rsi_zone = 'oversold') AS oversold
    FROM ({rolling_indicators_sql(_HOURLY_BARS)}) GROUP BY ALL
)
"""

RSI_EXTREME_EPISODES = f"""
SELECT {_SERIES_COLUMNS}, arg_min(open_time, place) AS start_time, arg_max(open_time, place) AS end_time, rsi_zone AS "zone",
    count(*) AS bar_count, if(rsi_zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi,
    bool_or(next_close_time IS NULL) AS ongoing
FROM (SELECT *, place - row_number() OVER (PARTITION BY {_SERIES_COLUMNS}, rsi_zone ORDER BY place) AS run FROM ({_ROLLING_INDICATORS}))
WHERE rsi_zone IS NOT NULL GROUP BY {_SERIES_COLUMNS}, rsi_zone, run
"""

BAND_BREAKOUT_OUTCOMES = f"""
WITH sided AS (
    SELECT *, CASE WHEN close_price - bb_up > abs(close_price) * 1e-9 THEN 'above'
        WHEN bb_down - close_price > abs(close_price) * 1e-9 THEN 'below' END AS side
    FROM ({_ROLLING_INDICATORS})
)
SELECT kline_id, {_SERIES_COLUMNS}, side, if(side = 'above', bb_up, bb_down) AS band,
    (if(side = 'above', min(place) FILTER (against_mean <= 0) OVER ahead,
        min(place) FILTER (against_mean >= 0) OVER ahead) - place)::INTEGER AS bars_to_revert,
    CASE WHEN close_price > 0 THEN lead(close_price, 14) OVER ({_WINDOW_BY_POSITION}) / close_price - 1 END AS return_14
FROM sided WINDOW ahead AS ({_WINDOW_BY_POSITION} ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING)
QUALIFY side IS NOT NULL AND side IS DISTINCT FROM lag(side) OVER ({_WINDOW_BY_POSITION})
"""

SMA_CROSSOVERS = f"""
WITH directed AS (
    SELECT kline_id, fast.symbol_id, fast.interval_id, fast.close_time, fast.place, fast.sma AS fast_sma,
        slow.sma AS slow_sma, if(fast.closes * 50 > slow.closes * 14, 'up', 'down') AS direction
    FROM ({_ROLLING_INDICATORS}) AS fast JOIN ({rolling_indicators_sql("FROM kline_fact", period=50)}) AS slow USING (kline_id)
    WHERE fast.place >= 50 AND fast.closes * 50 <> slow.closes * 14
)
SELECT kline_id, {_SERIES_COLUMNS}, close_time, direction, fast_sma, slow_sma,
    place - lag(place) OVER ({_WINDOW_BY_POSITION}) AS bars_since_cross
FROM (FROM directed QUALIFY direction <> lag(direction) OVER ({_WINDOW_BY_POSITION}))
"""

EMA_MACD = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT kline_id, {_SERIES_COLUMNS}, close_price::DOUBLE AS price,
        row_number() OVER (PARTITION BY {_SERIES_COLUMNS} ORDER BY close_time, open_time) AS place
    FROM kline_fact WHERE close_price > 0
), averages AS (
    SELECT kline_id, {_SERIES_COLUMNS}, place + 1 AS place, price AS ema_12, price AS ema_26, 0::DOUBLE AS macd_signal
    FROM closes WHERE closes.place = 1
    UNION ALL
    SELECT closes.kline_id, {_SERIES_COLUMNS}, place + 1, ema_12 + (price - ema_12) * 2 / 13 AS fast,
        ema_26 + (price - ema_26) * 2 / 27 AS slow, macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM closes JOIN averages USING ({_SERIES_COLUMNS}, place)
)
SELECT kline_id, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM averages
"""

SMOOTHED_RSI_ATR = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT kline_id, {_SERIES_COLUMNS}, row_number() OVER series AS place, lag(close_price) OVER series AS previous,
        greatest(close_price - previous, 0)::DOUBLE AS rise, greatest(previous - close_price, 0)::DOUBLE AS fall,
        (greatest(high_price, previous) - least(low_price, previous))::DOUBLE AS true_range
    FROM ({VALID_BARS}) WINDOW series AS (PARTITION BY {_SERIES_COLUMNS} ORDER BY close_time, open_time)
), smoothed AS (
    SELECT arg_max(kline_id, moves.place) AS kline_id, {_SERIES_COLUMNS}, 16::BIGINT AS place, avg(rise) AS up,
        avg(fall) AS down, avg(true_range) AS atr
    FROM moves WHERE moves.place BETWEEN 2 AND 15 GROUP BY {_SERIES_COLUMNS} HAVING count(*) = 14
    UNION ALL
    SELECT moves.kline_id, {_SERIES_COLUMNS}, place + 1, (13 * up + rise) / 14, (13 * down + fall) / 14,
        (13 * atr + true_range) / 14
    FROM moves JOIN smoothed USING ({_SERIES_COLUMNS}, place)
)
SELECT kline_id, CASE WHEN down > 0 THEN 100 * up / (up + down) END AS rsi, atr FROM smoothed
"""

# Risk

DAILY_VOLATILITY = f"""
SELECT *, avg(volatility) OVER (PARTITION BY symbol_id ORDER BY bar_date RANGE INTERVAL 6 DAY PRECEDING)
    AS volatility_7d
FROM (
    SELECT symbol_id, open_time::DATE AS bar_date, count(*) AS bar_count,
        sqrt(sum(ln(close_price / open_price) ** 2)) AS volatility,
        sum(volume::DOUBLE * (high_price + low_price + close_price) / 3) AS turnover,
        turnover / nullif(sum(volume), 0) AS vwap
    FROM ({VALID_HOURLY_BARS}) GROUP BY symbol_id, bar_date
)
"""

SERIES_DRAWDOWN = f"""
WITH peaked AS (
    SELECT *, max(close_price) OVER ({_WINDOW_BY_OPEN_TIME}) AS peak, (peak - close_price) / peak AS drawdown FROM ({VALID_BARS})
), troughs AS (
    SELECT {_SERIES_COLUMNS}, open_time AS trough, peak AS lost_peak FROM peaked WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY {_SERIES_COLUMNS} ORDER BY close_price / peak, open_time) = 1
)
SELECT {_SERIES_COLUMNS}, max(drawdown) AS max_drawdown, arg_max(drawdown, open_time) AS last_drawdown,
    min(open_time) FILTER (close_price = lost_peak) AS peak_time, min(trough) AS trough_time,
    min(open_time) FILTER (open_time > trough AND close_price >= lost_peak) AS recovery_time
FROM peaked LEFT JOIN troughs USING ({_SERIES_COLUMNS}) GROUP BY ALL
"""

BAR_RETURN_OUTLIERS = f"""
SELECT kline_id, {_SERIES_COLUMNS}, open_time, bar_return,
    0.6745 * distance / nullif(median(abs(distance)) OVER series, 0) AS robust_z
FROM (SELECT *, bar_return - median(bar_return) OVER (PARTITION BY {_SERIES_COLUMNS}) AS distance FROM ({VALID_BARS}))
WINDOW series AS (PARTITION BY {_SERIES_COLUMNS})
QUALIFY count(*) OVER series >= 30 AND abs(robust_z) > 3.5
"""

TOP_MOVERS_DAILY = f"""
SELECT open_time::DATE AS bar_date, if(bar_return > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY bar_date, side ORDER BY abs(bar_return) DESC, symbol_id))::INTEGER AS place,
    symbol_name, close_price, bar_return AS day_return
FROM ({VALID_BARS}) JOIN symbol_dim USING (symbol_id)
WHERE interval_name = '1d' AND open_time = date_trunc('day', open_time) AND bar_return <> 0
QUALIFY place <= 10
"""

LEADER_CORRELATION = f"""
WITH bars AS ({VALID_HOURLY_BARS}), leaders AS (
    SELECT symbol_id FROM bars GROUP BY symbol_id
    ORDER BY sum(close_price::DOUBLE * volume::DOUBLE ORDER BY open_time) DESC, symbol_id LIMIT 20
)
SELECT own.symbol_id, led.symbol_id AS leader_id, count(*) AS shared_bars,
    CASE WHEN count(DISTINCT own.bar_return) > 1 AND count(DISTINCT led.bar_return) > 1
        THEN corr(own.bar_return, led.bar_return) END AS correlation,
    CASE WHEN count(DISTINCT led.bar_return) > 1 THEN regr_slope(own.bar_return, led.bar_return) END AS beta
FROM bars AS own JOIN (FROM bars SEMI JOIN leaders USING (symbol_id)) AS led USING (open_time)
WHERE own.symbol_id <> led.symbol_id GROUP BY 1, 2 HAVING count(*) >= 24
"""

# News

NEWS_VIEW = """
SELECT news_id, title, sentiment_score, tag_name, created_date FROM news_fact LEFT JOIN tag_dim USING (tag_id)
"""

_TAG_DAYS = """
SELECT tag_id, created_date::DATE AS news_date, tag_name, count(*) AS article_count,
    count(*) FILTER (sentiment_score >= 0.05) AS positive_count,
    count(*) FILTER (sentiment_score <= -0.05) AS negative_count, avg(sentiment_score) AS mean_score
FROM news_fact LEFT JOIN tag_dim USING (tag_id) WHERE tag_id IS NOT NULL GROUP BY ALL
"""

TAG_SENTIMENT_TREND = f"""
SELECT *, (sum(article_count) OVER recent)::BIGINT AS count_7d,
    sum(article_count * mean_score) OVER recent / count_7d AS mean_7d
FROM ({_TAG_DAYS}) WINDOW recent AS (PARTITION BY tag_id ORDER BY news_date RANGE INTERVAL 6 DAY PRECEDING)
"""

TRENDING_TAGS_DAILY = f"""
WITH lifted AS (
    SELECT *, (sum(article_count) OVER (PARTITION BY tag_id ORDER BY news_date RANGE INTERVAL 7 DAY PRECEDING)
        - article_count)::BIGINT AS prior_count, 7 * article_count / (prior_count + 7) AS lift
    FROM ({_TAG_DAYS})
)
SELECT news_date,
    (row_number() OVER (PARTITION BY news_date ORDER BY lift DESC, article_count DESC, tag_id))::INTEGER AS place,
    tag_id, tag_name, article_count, prior_count, lift, mean_score
FROM lifted WHERE article_count >= 3 QUALIFY place <= 10
"""

OUTLET_SENTIMENT_ROLLUP = """
SELECT coalesce(host, 'ALL') AS outlet, coalesce(monday, 'ALL') AS week_start, count(*) AS article_count,
    count(DISTINCT tag_id) AS tag_count, count(*) FILTER (sentiment_score = 0) AS zero_count,
    avg(sentiment_score) AS mean_score, stddev_samp(sentiment_score) AS score_stddev
FROM (
    SELECT *, coalesce(nullif(lower(regexp_extract(url, '://([^/?#]*)', 1)), ''), 'unknown') AS host,
        strftime(date_trunc('week', created_date), '%Y-%m-%d') AS monday
    FROM news_fact
) GROUP BY CUBE (host, monday) HAVING count(*) > 0
"""

DECAYED_SENTIMENT_INDEX = """
SELECT news_id, tag_id, created_date, sum(weight) AS attention, sum(weight * score) / sum(weight) AS mood
FROM (
    SELECT own.news_id, tag_id, own.created_date, past.sentiment_score::DOUBLE AS score,
        0.5 ** ((epoch_us(own.created_date) - epoch_us(past.created_date)) / 86400e6) AS weight
    FROM news_fact AS own JOIN news_fact AS past USING (tag_id) WHERE past.created_date <= own.created_date
) GROUP BY ALL
"""

_MESSAGE_WORDS = rf"""
texts AS (
    SELECT msg_id, regexp_extract_all(content, '\pL+') AS runs FROM ({VALIDATED_NEWS}) WHERE verdict <> 'bad_json'
), words AS (
    SELECT *, CASE WHEN word_kind = 'term' THEN valence END AS hit
    FROM (SELECT msg_id, lower(unnest(runs)) AS word, generate_subscripts(runs, 1) AS place FROM texts)
    LEFT JOIN sentiment_lexicon USING (word)
)"""

ARTICLE_SENTIMENT = f"""
WITH {_MESSAGE_WORDS}
SELECT msg_id, count(word)::INTEGER AS word_count, (count(*) FILTER (hit > 0))::INTEGER AS positive_hits,
    (count(*) FILTER (hit < 0))::INTEGER AS negative_hits,
    coalesce(round(sum(hit) / sqrt(sum(hit) ** 2 + 15), 4), 0) AS score
FROM texts LEFT JOIN words USING (msg_id) GROUP BY msg_id
"""


def _apply_modifier_sql(valence: str, distance: int, weight: float) -> str:
    return f"""CASE kinds[{distance}] WHEN 'booster' THEN {valence} + 0.293 * sign({valence}) * {weight}
        WHEN 'damper' THEN {valence} - 0.293 * sign({valence}) * {weight} WHEN 'negator' THEN {valence} * -0.74
        ELSE {valence} END"""


ARTICLE_SENTIMENT_CONTEXT = f"""
WITH {_MESSAGE_WORDS}, hits AS (
    SELECT msg_id, place, hit::DOUBLE AS v0,
        [lag(word_kind, 1) OVER run, lag(word_kind, 2) OVER run, lag(word_kind, 3) OVER run] AS kinds,
        min(place) FILTER (word = 'but') OVER (PARTITION BY msg_id) AS contrast
    FROM words WINDOW run AS (PARTITION BY msg_id ORDER BY place) QUALIFY hit IS NOT NULL
), valued AS (
    SELECT *, {_apply_modifier_sql("v0", 1, 1)} AS v1, {_apply_modifier_sql("v1", 2, 0.95)} AS v2, {_apply_modifier_sql("v2", 3, 0.9)} AS v3,
        v3 * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS v
    FROM hits
)
SELECT msg_id, count(v)::INTEGER AS hits, (count(*) FILTER (list_contains(kinds, 'negator')))::INTEGER AS negated_hits,
    coalesce(round(sum(v) / sqrt(sum(v) ** 2 + 15), 4), 0) AS score
FROM texts LEFT JOIN valued USING (msg_id) GROUP BY msg_id
"""

LEXICON_CANDIDATES = rf"""
WITH used AS (FROM ({ARTICLES}) WHERE content <> ''), words AS (
    SELECT DISTINCT url, sentiment_score, lower(unnest(regexp_extract_all(content, '\pL+'))) AS word FROM used
)
SELECT word, count(*) AS article_count,
    count(*) / (count(*) + 20) * (avg(sentiment_score) - (SELECT avg(sentiment_score) FROM used)) AS weight
FROM words ANTI JOIN sentiment_lexicon USING (word) GROUP BY word HAVING count(*) >= 5
"""

ARTICLE_SYMBOL_MENTIONS = rf"""
WITH articles AS ({ARTICLES}), tokens AS (
    SELECT url, tag_name, true AS in_title, unnest(regexp_extract_all(title, '[\pL\p{{Nd}}]+')) AS token FROM articles
    UNION ALL SELECT url, tag_name, false, unnest(regexp_extract_all(content, '[\pL\p{{Nd}}]+')) FROM articles
)
SELECT url, symbol_id, (count(*) FILTER (in_title))::INTEGER AS title_mentions,
    (count(*) FILTER (NOT in_title))::INTEGER AS content_mentions,
    coalesce(upper(tag_name) || 'USD' = symbol_name, false) AS tagged
FROM tokens JOIN symbol_dim ON symbol_name = token || 'USD' GROUP BY ALL
"""

CO_MENTION_GROUPS = f"""
WITH RECURSIVE mentions AS MATERIALIZED ({ARTICLE_SYMBOL_MENTIONS}), links AS MATERIALIZED (
    SELECT a.symbol_id, b.symbol_id AS other FROM mentions AS a JOIN mentions AS b USING (url)
    WHERE a.symbol_id <> b.symbol_id GROUP BY ALL HAVING count(*) >= 2
), reached AS (
    SELECT symbol_id AS origin, symbol_id FROM symbol_dim
    UNION SELECT origin, other FROM reached JOIN links USING (symbol_id)
)
SELECT origin AS symbol_id, min(reached.symbol_id) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol_id = origin) AS link_count
FROM reached GROUP BY origin
"""

# News and prices

PRICE_SENTIMENT_HOURLY = f"""
SELECT symbol_name, open_time, close_price, count(news_id) FILTER (created_date >= open_time) AS article_count,
    avg(sentiment_score) FILTER (created_date >= open_time) AS mean_score,
    count(news_id) AS count_24h, avg(sentiment_score) AS mean_24h
FROM ({_HOURLY_BARS}) AS bars JOIN symbol_dim USING (symbol_id)
LEFT JOIN ({_SYMBOL_NEWS_SQL}) AS news ON news.symbol_id = bars.symbol_id
    AND created_date >= open_time - INTERVAL 23 HOUR AND created_date < open_time + INTERVAL 1 HOUR
GROUP BY ALL
"""


def _price_after_sql(hours: int) -> str:
    return f"""(
        SELECT close_price FROM ({_HOURLY_BARS}) AS bars WHERE bars.symbol_id = news.symbol_id AND close_price > 0
            AND close_time BETWEEN created_date + to_hours({hours - 6}) AND created_date + to_hours({hours})
        ORDER BY close_time DESC, open_time DESC LIMIT 1)"""


NEWS_PRICE_IMPACT = f"""
SELECT news_id, symbol_id, sentiment_score, base_price, hour_later / base_price - 1 AS return_1h,
    day_later / base_price - 1 AS return_24h
FROM (
    SELECT *, {_price_after_sql(0)} AS base_price, {_price_after_sql(1)} AS hour_later, {_price_after_sql(24)} AS day_later
    FROM ({_SYMBOL_NEWS_SQL}) AS news
)
"""

SENTIMENT_RETURN_LEAD_LAG = f"""
WITH moods AS (
    SELECT symbol_id, date_trunc('hour', created_date) AS hour_start, avg(sentiment_score) AS mood
    FROM ({_SYMBOL_NEWS_SQL}) GROUP BY ALL
)
SELECT symbol_id, lag_hours, count(*) AS pair_count,
    CASE WHEN count(DISTINCT mood) > 1 AND count(DISTINCT bar_return) > 1 THEN corr(mood, bar_return) END AS correlation
FROM (SELECT *, unnest(range(-6, 7))::INTEGER AS lag_hours FROM moods) JOIN ({VALID_HOURLY_BARS}) USING (symbol_id)
WHERE open_time = hour_start + to_hours(lag_hours) GROUP BY symbol_id, lag_hours HAVING count(*) >= 10
"""
