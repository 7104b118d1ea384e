"""Every job with a reference SQL statement returns the same rows and columns as DuckDB
running that statement over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_views, rows_of_duckdb, rows_of_spark
from shoplens.plans.catalog import JOBS
from shoplens.plans.oracle import REFERENCE_SQL


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_views(sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(name, spark, sf001, duck):
    result = JOBS[name](spark, sf001)
    names, expected = rows_of_duckdb(duck, REFERENCE_SQL[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in names]
    assert_same_rows(rows_of_spark(result), expected)
