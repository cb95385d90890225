import duckdb
import pytest

from wickwire.llm import expected_sql, queries


@pytest.mark.parametrize("name", ["near_duplicates", "decontamination"])
def test_query_matches_reference_sql(spark, small, name):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.execute(f"create view {table} as from '{small}/{table}.parquet'")
    expected = conn.sql(getattr(expected_sql, name.upper()))
    actual_df = getattr(queries, name)(spark, small).select(*expected.columns)
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())
