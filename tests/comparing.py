"""Helpers for comparing job results with each other and with DuckDB reference results."""

import importlib
import math
from contextlib import contextmanager
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from wayfolk.jobs import JOBS
from wayfolk.sources.schemas import TABLE_SCHEMAS

# Disable automatic broadcasts so that joins are planned as they would be for large tables.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_reference_sql(job_name):
    """Return a job's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the warehouse tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def read_report(output_dir, name):
    """Read a report's CSV files with pandas, as an external consumer would. Assumes it was written only once."""
    part_files = sorted((Path(output_dir) / "reports" / name).glob("*/*.csv"))
    return pd.concat(
        [table for table in map(pd.read_csv, part_files) if len(table)],
        ignore_index=True,
    )


def snapshot_mtimes(folder):
    """Map every file under ``folder`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted in an engine-independent order."""
    table = _to_arrow(result)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        tuples, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def index_by_key(result, key):
    """Return rows as dictionaries, indexed by a unique key column."""
    records = _to_arrow(result).to_pylist()
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def assert_tables_equal(actual, expected, tolerance=1e-7):
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.schema.names, actual_row, expected_row)
            if not _is_close(*pair, tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 4))
    return (2, value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected
