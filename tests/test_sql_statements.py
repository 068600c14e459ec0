"""Each catalog query against its DuckDB statement."""

import os

import pytest

import sqlcheck
from roadmart.plans import catalog, sql_statements

IN_CATALOG = sorted(n for n in sql_statements.BY_QUERY if hasattr(catalog, n))
# Queries over the loader's or the models' inputs only, cheap enough to run
# on the odd tables (nulls, repeated rows, repeated keys) as well.
PURE = [n for n in IN_CATALOG if not n.startswith(("ingest_", "stream_", "daily_", "upsert_",
                                                    "model_", "dashboard_", "quarantine_",
                                                    "advance_"))]


def _check(spark, tables_dir, name):
    df = getattr(catalog, name)(spark, tables_dir)
    cols, expected = sqlcheck.duckdb_rows(tables_dir, sql_statements.BY_QUERY[name])
    assert df.columns == cols
    only_spark, only_sql = sqlcheck.diff(sqlcheck.spark_rows(df), expected)
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("name", IN_CATALOG)
def test_matches_sql_statements(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", PURE)
def test_matches_sql_statements_on_odd_tables(spark, data_root, name):
    _check(spark, os.path.join(data_root, "odd"), name)
