"""Independent DuckDB SQL reference implementation of the only closed-form model, used by the tests."""

from wickwire.reports.expected_sql import VALID_HOURLY_BARS

RANGE_FORECAST_MODEL = f"""
WITH examples AS (
    SELECT symbol_id, open_time, avg(bar_range) OVER (series ROWS 13 PRECEDING) AS x, lead(bar_range) OVER series AS y
    FROM (SELECT *, (high_price - low_price) / close_price AS bar_range FROM ({VALID_HOURLY_BARS}))
    WINDOW series AS (PARTITION BY symbol_id ORDER BY open_time) QUALIFY row_number() OVER series >= 14
), fitted AS (
    SELECT symbol_id, count(*) AS example_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM examples WHERE y IS NOT NULL GROUP BY symbol_id HAVING count(*) >= 30 AND max(x) - min(x) > 1e-9
)
SELECT symbol_id, example_count, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
    arg_max(intercept + slope * x, open_time) AS forecast
FROM examples JOIN fitted USING (symbol_id) GROUP BY ALL
"""
