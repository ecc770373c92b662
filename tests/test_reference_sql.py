"""Every query with reference SQL returns exactly what the SQL returns, on
the small copy of the tables with odd rows and on the smallest scale."""

import pytest
from compare import diff, duckdb_connection, spark_rows, sql_rows

from tickerpulse.jobs import erasure, feed, ingest, reference_sql, reports, rollup, scoring, symbols

JOBS = {}
for module in (erasure, feed, ingest, reports, rollup, scoring, symbols):
    for name in reference_sql.names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_has_a_job():
    assert set(JOBS) == set(reference_sql.names())


@pytest.mark.parametrize("name", reference_sql.names())
def test_odd_tables(spark, odd_dir, name):
    con = duckdb_connection(odd_dir)
    expected = sql_rows(con, reference_sql.reference_sql(name))
    actual = spark_rows(JOBS[name](spark, odd_dir))
    assert diff(actual, expected) is None


@pytest.mark.parametrize("name", ["daily_sentiment", "aggregate_daily", "ticker_daily_mentions", "build_symbol_universe"])
def test_small_scale(spark, small_dir, name):
    con = duckdb_connection(small_dir)
    expected = sql_rows(con, reference_sql.reference_sql(name))
    actual = spark_rows(JOBS[name](spark, small_dir))
    assert diff(actual, expected) is None
