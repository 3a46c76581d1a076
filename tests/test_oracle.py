"""Each query with a reference SQL file equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.rows import diff, duck_rows, spark_rows
from tidemark.plans import queries
from tidemark.plans.sql import reference_sql

JSON_COLUMNS = {"event_key", "event_payload", "before", "after"}

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(name, spark, duck, sf_dir):
    sql = reference_sql()[name]
    cols, expected = duck_rows(duck, sql, JSON_COLUMNS)
    df = getattr(queries, name)(spark, sf_dir)
    assert df.columns == cols
    got = spark_rows(df, JSON_COLUMNS)
    only_spark, only_sql = diff(got, expected)
    assert not only_spark and not only_sql, (
        f"{name}: {len(got)} vs {len(expected)} rows\nonly spark: {only_spark}\nonly sql: {only_sql}")


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_rows(name, spark, odd_dir):
    """The same comparison on the small tables with NULLs, repeated rows and keys."""
    from tests.conftest import duck_for
    con = duck_for(odd_dir)
    try:
        cols, expected = duck_rows(con, reference_sql()[name], JSON_COLUMNS)
    finally:
        con.close()
    got = spark_rows(getattr(queries, name)(spark, odd_dir), JSON_COLUMNS)
    only_spark, only_sql = diff(got, expected)
    assert not only_spark and not only_sql, (
        f"{name}: {len(got)} vs {len(expected)} rows\nonly spark: {only_spark}\nonly sql: {only_sql}")
