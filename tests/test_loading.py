"""Tests for session feed ingestion, upserts, archiving and schema validation."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import FEED_FIELDS
from tests.comparing import assert_tables_equal, run_duckdb_query, rows, snapshot_mtimes
from tests.failures import InjectedFailure, crash_at_write
from tests.warehouses import make_arrow_table, session, write_warehouse
from wayfolk.operators import feed
from wayfolk.plans import loading, source_checks
from wayfolk.plans.loading_sql import SESSION_FEED_REJECTS, SESSION_UPSERT
from wayfolk.sources import Outputs
from wayfolk.sources.schemas import SESSION_FIELDS
from wayfolk.sources.warehouse import SchemaMismatchError


def parse_lines(spark, lines):
    records = [
        {"line_id": line_id, "file_name": "f", "raw_line": raw_line}
        for line_id, raw_line in enumerate(lines)
    ]
    return feed.parse_feed(
        spark.createDataFrame(make_arrow_table("session_feed", records))
    )


def test_valid_line_is_cast_to_sessions_schema(spark):
    line = '"7",NaN, t 1,2023-03-12 02:30:00.5,"",TRUE,false,0.1,,"tRuE",False,-3,false'
    valid_df = feed.select_valid_rows(
        parse_lines(spark, ["session_id,user_id", '"session_id"', line])
    )
    assert valid_df.dtypes[1:] == list(SESSION_FIELDS.items())
    start = datetime(2023, 3, 12, 2, 30, 0, 500000)
    expected = (
        2,
        7,
        None,
        " t 1",
        start,
        None,
        True,
        False,
        Decimal("0.10"),
        None,
        True,
        False,
        -3,
        False,
    )
    assert rows(valid_df) == [expected]


def test_rejected_rows_report_reason_and_invalid_column(spark):
    # These lines are corrupted on purpose.
    valid_fields = [values[0] for values, _ in FEED_FIELDS]
    invalid_cases = [
        (index, text)
        for index, (_, invalid_values) in enumerate(FEED_FIELDS)
        for text in invalid_values
    ]
    lines = [
        ",".join([*valid_fields[:index], text, *valid_fields[index + 1 :]])
        for index, text in invalid_cases
    ]
    expected = [
        (
            ("missing_id", None)
            if text in feed.NULL_VALUES
            else ("bad_value", list(SESSION_FIELDS)[index])
        )
        for index, text in invalid_cases
    ]
    rejects = rows(
        feed.select_rejected_rows(
            parse_lines(spark, [*lines, "", "x," * 13, ",x" + "," * 11])
        )
    )
    assert [row[3:] for row in rejects] == [
        *expected,
        *[("field_count", None)] * 2,
        ("bad_value", "user_id"),
    ]


def test_feed_load_quarantines_rejected_rows(spark, awkward_dir, tmp_path):
    loading.session_feed_load(spark, awkward_dir, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    assert_tables_equal(
        outputs.table("feed_quarantine").read(),
        run_duckdb_query(awkward_dir, SESSION_FEED_REJECTS),
    )
    assert outputs.table("feed_sessions").read().dtypes[1:] == list(
        SESSION_FIELDS.items()
    )


def test_upsert_recovers_from_failure_and_is_idempotent(spark, small_dir, tmp_path):
    sessions_table = Outputs(spark, str(tmp_path)).keyed(
        "stored_sessions", "session_id"
    )
    with crash_at_write(2), pytest.raises(InjectedFailure):
        loading.session_upsert(spark, small_dir, str(tmp_path))
    assert_tables_equal(
        sessions_table.read(),
        run_duckdb_query(
            small_dir, "SELECT DISTINCT * EXCLUDE (load_date) FROM sessions"
        ),
    )

    assert_tables_equal(
        loading.session_upsert(spark, small_dir, str(tmp_path)),
        run_duckdb_query(small_dir, SESSION_UPSERT),
    )
    merged_rows = rows(sessions_table.read())
    rerun_df = loading.session_upsert(spark, small_dir, str(tmp_path))
    assert_tables_equal(
        rerun_df,
        run_duckdb_query(
            small_dir,
            f"SELECT * REPLACE ('unchanged' AS merge_action) FROM ({SESSION_UPSERT})",
        ),
    )
    assert rows(sessions_table.read()) == merged_rows


def test_reloading_a_month_preserves_other_partitions(spark, tmp_path):
    january_session = session(1, session_start=datetime(2023, 1, 31))
    undated_session = session(1, session_start=None)
    late_session = session(2, load_date=date(2023, 2, 3))
    output_dir = str(tmp_path / "out")
    loading.session_archive_load(
        spark,
        write_warehouse(
            tmp_path / "a", sessions=[january_session, undated_session, session(1)]
        ),
        output_dir,
    )
    mtimes_before = snapshot_mtimes(output_dir)

    corrected_dir = write_warehouse(
        tmp_path / "b",
        sessions=[late_session, late_session, session(3, session_start=None)],
    )
    assert rows(
        loading.session_archive_load(
            spark, corrected_dir, output_dir, months=["2023-02"]
        )
    ) == [("2023-02", 2, 1, 1, 1)]
    archive_df = (
        Outputs(spark, output_dir)
        .partitioned("session_archive", "session_month")
        .read()
    )
    assert rows(archive_df.select("session_id", "session_month")) == [
        (january_session["session_id"], "2023-01"),
        (undated_session["session_id"], "unknown"),
        (late_session["session_id"], "2023-02"),
    ]
    assert snapshot_mtimes(output_dir).items() > mtimes_before.items()


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_warehouse(tmp_path)
    users = make_arrow_table("users", [{"user_id": 1}]).drop_columns("gender")
    pq.write_table(
        users.set_column(0, "user_id", users["user_id"].cast("string")),
        tmp_path / "users.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="users.user_id is string, not bigint; users.gender is missing",
    ):
        source_checks.source_column_summary(spark, data_dir)
