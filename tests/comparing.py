"""Helpers for comparing Spark results with DuckDB and plain Python reference results."""

import math
from pathlib import Path

import duckdb

# Differences and means of signed values can cancel to near zero, so they also need an absolute tolerance.
CANCELLATION_PRONE_COLUMNS = (
    "score",
    "mean_",
    "mood",
    "weight",
    "return",
    "change_24h",
    "correlation",
    "beta",
    "intercept",
)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def collect_rows(df):
    return df.toArrow().to_pylist()


def _sort_key(row, exact_columns):
    return [(row[column] is None, row[column]) for column in exact_columns]


def _abs_tolerance(column, row):
    if column.startswith("macd"):
        # MACD is the difference of two EMAs, so its rounding error scales with them, not with its own magnitude.
        return 1e-12 * row["ema_26"]
    return (
        1e-12
        if any(substring in column for substring in CANCELLATION_PRONE_COLUMNS)
        else 0.0
    )


def _values_match(column, actual, expected):
    if isinstance(actual[column], float) and expected[column] is not None:
        return math.isclose(
            actual[column],
            expected[column],
            rel_tol=1e-9,
            abs_tol=_abs_tolerance(column, expected),
        )
    return actual[column] == expected[column]


def assert_same_rows(actual, expected):
    """Assert that two lists of row dicts match in any order, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_columns = {
        column
        for row in actual + expected
        for column, value in row.items()
        if isinstance(value, float)
    }
    exact_columns = [column for column in expected[0] if column not in float_columns]
    pairs = zip(
        *(
            sorted(rows, key=lambda row: _sort_key(row, exact_columns))
            for rows in (actual, expected)
        )
    )
    mismatches = [
        (a, b) for a, b in pairs if not all(_values_match(column, a, b) for column in b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n{mismatches[0][0]}\n{mismatches[0][1]}"


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows
