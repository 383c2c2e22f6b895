"""Test export file layout and resuming after a failed run."""

import csv
import shutil
from datetime import date

import pytest

from tests.comparing import (
    assert_tables_equal,
    configured,
    run_duckdb_query,
    rows,
    snapshot_mtimes,
)
from tests.failures import InjectedFailure, crash_at_write
from tests.warehouses import make_active_user_sessions, write_warehouse
from wayfolk import Settings
from wayfolk.operators.extract import EXTRACT_SCHEMA
from wayfolk.operators.profiles import PROFILE_SCHEMA
from wayfolk.operators.quality import DuplicateKeyError
from wayfolk.plans import exports, features, segments
from wayfolk.plans.exports_sql import STAGED_RUN
from wayfolk.plans.segments_sql import TRIBE_SILHOUETTE
from wayfolk.plans.stages import StagedPipeline

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_csv_records(folder, expected_header):
    """Read records from a directory's CSV part files in filename order, checking each header."""
    records = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file)
        assert header == list(expected_header)
        records += part_records
    return records


@pytest.mark.parametrize(
    ("job", "output", "header"),
    [
        (exports.user_profile_export, "user_profile", PROFILE_SCHEMA),
        (exports.session_extract_export, "session_extract", EXTRACT_SCHEMA),
    ],
)
def test_files_have_headers_and_are_ordered_by_user(
    spark, awkward_dir, tmp_path, job, output, header
):
    with configured(spark, NO_COALESCE):
        result = job(spark, awkward_dir, str(tmp_path))
    (export_dir,) = (tmp_path / output).iterdir()
    assert len(list(export_dir.glob("*.csv"))) > 1
    assert [
        (int(record[0]),) for record in read_csv_records(export_dir, header)
    ] == rows(result.select("user_id"))


def test_paginated_export_fills_pages_and_matches_full_extract(
    spark, awkward_dir, tmp_path
):
    with configured(spark, NO_COALESCE):
        exports.session_extract_export(spark, awkward_dir, str(tmp_path))
        index = rows(
            exports.session_extract_pages(
                spark, awkward_dir, str(tmp_path), page_size=500
            )
        )
    (extract_dir,), (pages_dir,) = (tmp_path / "session_extract").iterdir(), (
        tmp_path / "session_extract_pages"
    ).iterdir()
    pages = [
        read_csv_records(pages_dir / f"page_no={page}", EXTRACT_SCHEMA)
        for page in range(1, index[-1][1] + 1)
    ]
    assert len(pages) > 2 and {len(page) for page in pages[:-1]} == {500}
    assert [record for page in pages for record in page] == read_csv_records(
        extract_dir, EXTRACT_SCHEMA
    )
    assert [
        (page_no, int(record[0]))
        for page_no, page in enumerate(pages, 1)
        for record in page
    ] == [(page_no, user_id) for _, page_no, user_id, *_ in index]


@pytest.mark.parametrize(
    "job", [exports.user_profile_export, exports.raw_logs_to_perks]
)
def test_profile_fails_on_duplicate_trip_id_in_hotels(spark, tmp_path, job):
    input_dir = write_warehouse(
        tmp_path / "in", flights=[{"trip_id": "t1"}], hotels=[{"trip_id": "t1"}] * 2
    )
    with pytest.raises(DuplicateKeyError, match=r"'t1' \(2 times in hotels\)"):
        job(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "stop_in", ["user_profile", "session_extract", "enriched_profile", "z_scores"]
)
def test_failed_run_resumes_without_recomputing_completed_stages(
    spark, small_dir, tmp_path, stop_in
):
    with crash_at_write(1, stop_in), pytest.raises(InjectedFailure):
        exports.staged_run(spark, small_dir, str(tmp_path))
    assert list(tmp_path.glob(f"{stop_in}/*/*.csv")) and not list(
        tmp_path.glob(f"{stop_in}/*/_SUCCESS")
    )
    mtimes_after_failure = snapshot_mtimes(tmp_path)

    assert StagedPipeline(spark, small_dir, str(tmp_path)).z_scores.count() > 0
    mtimes_after_resume = snapshot_mtimes(tmp_path)
    assert mtimes_after_resume.items() > mtimes_after_failure.items()
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 4

    assert_tables_equal(
        exports.staged_run(spark, small_dir, str(tmp_path)),
        run_duckdb_query(small_dir, STAGED_RUN),
    )
    assert snapshot_mtimes(tmp_path) == mtimes_after_resume


def test_jobs_sharing_output_dir_reuse_feature_table_until_as_of_changes(
    spark, small_dir, tmp_path
):
    ages = rows(
        features.feature_table(spark, small_dir, str(tmp_path)).select("user_id", "age")
    )
    initial_mtimes = snapshot_mtimes(tmp_path)
    assert_tables_equal(
        segments.tribe_silhouette(spark, small_dir, str(tmp_path)),
        run_duckdb_query(small_dir, TRIBE_SILHOUETTE),
    )
    assert snapshot_mtimes(tmp_path) == initial_mtimes

    rebuilt = features.feature_table(
        spark, small_dir, str(tmp_path), Settings(as_of=date(2027, 9, 1))
    )
    assert all(str(tmp_path) in path for path in rebuilt.inputFiles())
    assert rows(rebuilt.selectExpr("user_id", "age - 4")) == ages


def test_stage_is_rebuilt_when_its_inputs_or_settings_change(spark, tmp_path):
    users = [{"user_id": 1}, {"user_id": 2}]
    output_dir = str(tmp_path / "out")
    input_dir = write_warehouse(
        tmp_path / "in",
        users=users,
        sessions=make_active_user_sessions(1) + make_active_user_sessions(2, 3),
    )
    assert exports.user_profile_export(spark, input_dir, output_dir).count() == 1

    initial_mtimes = snapshot_mtimes(output_dir)
    exports.user_profile_export(
        spark, input_dir, output_dir, Settings(as_of=date(2024, 1, 1), seed=3)
    )
    assert snapshot_mtimes(output_dir) == initial_mtimes

    assert (
        exports.user_profile_export(
            spark, input_dir, output_dir, Settings(session_threshold=2)
        ).count()
        == 2
    )
    updated_dir = write_warehouse(
        tmp_path / "newer", sessions=make_active_user_sessions(2, 3)
    )
    shutil.copyfile(f"{updated_dir}/sessions.parquet", f"{input_dir}/sessions.parquet")
    rebuilt = exports.user_profile_export(
        spark, input_dir, output_dir, Settings(session_threshold=2)
    )
    assert rows(rebuilt.select("user_id")) == [(2,)]
