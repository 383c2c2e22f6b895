"""Tests that incremental runs in the same output folder process all new data and match a full recompute."""

import shutil
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_tables_equal,
    run_duckdb_query,
    rows,
    get_reference_sql,
)
from tests.failures import InjectedFailure, crash_at_write
from tests.warehouses import (
    IncrementalWarehouse,
    make_active_user_sessions,
    write_warehouse,
)
from wayfolk.plans import exports, loading, perks, scoring
from wayfolk.plans.refresh import user_profile_refresh
from wayfolk.plans.user_metrics_sql import ACTIVE_USERS, USER_PROFILE_SQL
from wayfolk.sources import Outputs
from wayfolk.streaming.users import stream_segment_updates


def run_in_two_increments(spark, job, warehouse, first_batch_filter):
    in_first_batch = pc.coalesce(first_batch_filter, False)
    for batch_filter in (in_first_batch, ~in_first_batch):
        warehouse.deliver(warehouse.rows.filter(batch_filter))
        result = job(spark, warehouse.data, warehouse.output)
    return result


def test_refresh_handles_partial_months_partial_days_and_late_data(
    spark, small_dir, tmp_path
):
    warehouse = IncrementalWarehouse(small_dir, tmp_path, "sessions")
    first_batch_filter = (pc.field("load_date") < date(2023, 7, 16)) & (
        pc.field("page_clicks") > 5
    )
    result = run_in_two_increments(
        spark, user_profile_refresh, warehouse, first_batch_filter
    )
    assert_tables_equal(
        result, run_duckdb_query(small_dir, get_reference_sql("user_profile_refresh"))
    )
    assert_tables_equal(
        Outputs(spark, warehouse.output).keyed("stored_profile", "user_id").read(),
        run_duckdb_query(small_dir, USER_PROFILE_SQL),
    )


def test_refresh_rebuilds_when_a_processed_file_is_rewritten(spark, tmp_path):
    users = [{"user_id": 1}, {"user_id": 2}]
    cancellation = {"trip_id": "t", "cancellation": True}
    for sessions in (
        make_active_user_sessions(1) + make_active_user_sessions(2, **cancellation),
        make_active_user_sessions(2, 9, **cancellation),
    ):
        data_dir = write_warehouse(tmp_path / "in", users=users, sessions=sessions)
        result = user_profile_refresh(spark, data_dir, str(tmp_path / "out"))
    assert rows(result["user_id", "total_sessions", "total_cancellations"]) == [
        (2, 9, 1)
    ]


def test_segment_stream_processes_late_arriving_sessions(spark, small_dir, tmp_path):
    warehouse = IncrementalWarehouse(small_dir, tmp_path, "sessions")
    result = run_in_two_increments(
        spark,
        stream_segment_updates,
        warehouse,
        pc.field("load_date") < date(2023, 5, 1),
    )
    assert_tables_equal(
        result.select("user_id"),
        run_duckdb_query(small_dir, f"SELECT user_id FROM ({ACTIVE_USERS})"),
    )
    totals_df = (
        Outputs(spark, warehouse.output)
        .within("segment_updates")
        .keyed("user_totals", "user_id")
        .read()
    )
    session_counts_sql = "SELECT user_id, count(*) AS total_sessions FROM sessions WHERE user_id IS NOT NULL GROUP BY ALL"
    assert_tables_equal(
        totals_df["user_id", "total_sessions"],
        run_duckdb_query(small_dir, session_counts_sql),
    )


def test_upsert_adds_new_sessions_and_preserves_corrections(spark, small_dir, tmp_path):
    warehouse = IncrementalWarehouse(small_dir, tmp_path, "sessions")
    expected = run_duckdb_query(small_dir, get_reference_sql("session_upsert"))
    result = run_in_two_increments(
        spark,
        loading.session_upsert,
        warehouse,
        pc.field("load_date") < date(2023, 5, 1),
    )
    assert_tables_equal(
        result.drop("merge_action"), expected.drop_columns("merge_action")
    )

    feed_path = f"{warehouse.data}/session_feed.parquet"
    pq.write_table(pq.read_table(feed_path)[:0], feed_path)
    empty_feed_result = loading.session_upsert(spark, warehouse.data, warehouse.output)
    assert_tables_equal(
        empty_feed_result.drop("merge_action"), expected.drop_columns("merge_action")
    )


def test_perk_merge_includes_grants_added_between_runs(spark, small_dir, tmp_path):
    warehouse = IncrementalWarehouse(small_dir, tmp_path, "perk_grants")
    run_in_two_increments(
        spark,
        perks.user_perks_merge,
        warehouse,
        pc.field("granted_at") > datetime(2023, 5, 1),
    )
    user_perks_table = (
        Outputs(spark, warehouse.output)
        .within("held_perks")
        .keyed("user_perks", "user_id", "perk_id")
    )
    assert_tables_equal(
        user_perks_table.read(),
        run_duckdb_query(small_dir, get_reference_sql("user_perks_merge")).drop_columns(
            "merge_action"
        ),
    )


def test_recurring_update_processes_new_sessions_and_failed_rerun_preserves_outputs(
    spark, small_dir, tmp_path
):
    warehouse = IncrementalWarehouse(small_dir, tmp_path, "sessions")
    result = run_in_two_increments(
        spark,
        scoring.feed_to_perks,
        warehouse,
        pc.field("load_date") < date(2023, 6, 1),
    )
    assert_tables_equal(
        result, run_duckdb_query(small_dir, get_reference_sql("feed_to_perks"))
    )

    outputs = Outputs(spark, warehouse.output).within("recurring_update")
    tables = (
        outputs.keyed("grants", "user_id", "perk_id"),
        outputs.table("profiles"),
        outputs.table("quarantine"),
    )
    grants, profiles, _ = rows_before_rerun = [rows(table.read()) for table in tables]
    grant_keys = [grant[:2] for grant in grants]
    assert len(set(grant_keys)) == len(grant_keys)
    assert set(grant_keys) >= set(
        rows(result.selectExpr("user_id", "explode(new_perk_ids)"))
    )
    assert len(profiles) == result.count()
    with crash_at_write(1, "profiles"), pytest.raises(InjectedFailure):
        scoring.feed_to_perks(spark, warehouse.data, warehouse.output)
    assert [rows(table.read()) for table in tables] == rows_before_rerun


def test_a_part_file_rewritten_at_the_same_size_rebuilds_the_stage(spark, tmp_path):
    static_dir = write_warehouse(
        tmp_path / "static",
        users=[{"user_id": 1}],
        sessions=make_active_user_sessions(1, trip_id="t"),
    )
    warehouse = IncrementalWarehouse(static_dir, tmp_path, "hotels")
    spend_totals = []
    file_sizes = set()
    for price in ("10.00", "30.00"):
        updated_dir = write_warehouse(
            tmp_path / price,
            hotels=[{"trip_id": "t", "hotel_per_room_usd": price, "rooms": 1}],
        )
        part_file = shutil.copyfile(
            f"{updated_dir}/hotels.parquet",
            tmp_path / "inbox" / "hotels.parquet" / "0.parquet",
        )
        file_sizes.add(part_file.stat().st_size)
        spend_totals += rows(
            exports.user_profile_export(spark, warehouse.data, warehouse.output).select(
                "total_usd_spent"
            )
        )
    assert len(file_sizes) == 1 and spend_totals == [(80,), (240,)]


def test_user_perks_tables_do_not_collide_in_a_shared_output_folder(
    spark, small_dir, tmp_path
):
    by_segment = rows(exports.raw_logs_to_perks(spark, small_dir, str(tmp_path)))
    by_label = rows(perks.user_perk_assignment(spark, small_dir, str(tmp_path)))
    outputs = Outputs(spark, str(tmp_path))
    assert rows(outputs.table("segment_perks/user_perks").read()) == by_segment
    assert rows(outputs.table("perk_assignment/user_perks").read()) == by_label


def test_failed_perk_load_preserves_referential_integrity(spark, tmp_path):
    def load(perk_id):
        tables = {
            "perks": [{"id": perk_id, "name": "Perk"}],
            "perk_grants": [{"user_id": 1, "perk_id": perk_id}],
        }
        data_dir = write_warehouse(
            tmp_path / str(perk_id), users=[{"user_id": 1}], **tables
        )
        perks.perk_database_load(spark, data_dir, str(tmp_path / "out"))

    load(1)
    with crash_at_write(1, "user_perks"), pytest.raises(InjectedFailure):
        load(2)
    database = Outputs(spark, str(tmp_path / "out")).released("perk_database")
    assert (
        database.table("perks").read().first().id
        == database.table("user_perks").read().first().perk_id
        == 1
    )
