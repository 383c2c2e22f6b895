"""Test that every job with a reference SQL query matches the DuckDB result."""

import pytest

from tests.comparing import (
    NO_BROADCASTS,
    assert_tables_equal,
    configured,
    run_duckdb_query,
    get_reference_sql,
)
from wayfolk.jobs import JOBS

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    expected = run_duckdb_query(sample_dir, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_tables_equal(JOBS[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcasts(spark, awkward_dir, name):
    with configured(spark, NO_BROADCASTS):
        assert_tables_equal(
            JOBS[name](spark, awkward_dir),
            run_duckdb_query(awkward_dir, get_reference_sql(name)),
        )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_tables_equal(
        JOBS[name](spark, empty_dir),
        run_duckdb_query(empty_dir, get_reference_sql(name)),
    )
