"""Tests that the incrementally refreshed profile table matches a full recompute."""

import shutil
from datetime import date

import pytest

from tests.comparing import assert_tables_equal, run_duckdb_query, rows, snapshot_mtimes
from tests.failures import InjectedFailure, crash_at_write
from tests.warehouses import make_active_user_sessions, session, write_warehouse
from wayfolk.plans.refresh import user_profile_refresh
from wayfolk.plans.user_metrics_sql import USER_PROFILE_SQL
from wayfolk.sources import Outputs
from wayfolk.sources.tables import KeyedTable

JULY, AUGUST = date(2023, 7, 31), date(2023, 8, 1)


@pytest.fixture
def data(tmp_path):
    """Write a warehouse with incremental batches in July and August.

    July sets a new maximum saving and makes user 3 active. August only repeats user 1's cancellation.
    """
    offer = {
        "hotel_discount": True,
        "flight_discount": False,
        "hotel_discount_amount": "0.10",
    }
    sessions = [
        *make_active_user_sessions(1, trip_id="cheap", cancellation=True, **offer),
        *make_active_user_sessions(2, trip_id="middling", **offer),
        *make_active_user_sessions(3, 7),
        session(3, trip_id="dear", load_date=JULY, **offer),
        session(1, trip_id="cheap", cancellation=True, load_date=AUGUST),
    ]
    prices = {"cheap": "100.00", "middling": "200.00", "dear": "500.00"}
    return write_warehouse(
        tmp_path / "in",
        users=[
            {"user_id": user_id, "birthdate": date(1, 1, 1)} for user_id in (1, 2, 3)
        ],
        sessions=sessions,
        hotels=[
            {"trip_id": trip_id, "hotel_per_room_usd": price, "rooms": 1}
            for trip_id, price in prices.items()
        ],
    )


def test_refresh_recovers_from_failure_at_each_batch_write(spark, data, tmp_path):
    output_dir = str(tmp_path / "out")
    for failing_write in (4, 2, 2):
        with crash_at_write(failing_write), pytest.raises(InjectedFailure):
            user_profile_refresh(spark, data, output_dir)
    result = user_profile_refresh(spark, data, output_dir)

    actual_df = result.selectExpr(
        "user_id",
        "total_cancellations",
        "round(hotel_hunter_index, 9)",
        "refresh_action",
    )
    assert rows(actual_df) == [
        (1, 1, 0.0, "updated"),
        (2, 0, 0.025, "kept"),
        (3, 0, 0.0125, "inserted"),
    ]
    profile_table = Outputs(spark, output_dir).keyed("stored_profile", "user_id")
    assert_tables_equal(profile_table.read(), run_duckdb_query(data, USER_PROFILE_SQL))
    assert [
        spark.read.parquet(version.path).count() for version in profile_table.versions()
    ] == [2, 3, 1]

    mtimes_before = snapshot_mtimes(output_dir)
    assert_tables_equal(user_profile_refresh(spark, data, output_dir), result)
    assert snapshot_mtimes(output_dir) == mtimes_before


def test_rerun_requires_only_live_versions(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "BATCHES_PER_COMPACTION", 2)
    first_run_df = user_profile_refresh(spark, data, str(tmp_path / "out"))
    state_tables = [
        f"stored_profile_state/{name}"
        for name in ("user_totals", "cancelled_trips", "deliveries")
    ]
    for table in ("stored_profile", *state_tables):
        (live_version,) = (
            Outputs(spark, str(tmp_path / "out")).table(table).live_versions()
        )
        version_path = f"{table}/{live_version.path.rsplit('/', 1)[1]}"
        shutil.copytree(
            tmp_path / "out" / version_path, tmp_path / "expired" / version_path
        )
    shutil.copytree(
        *(
            tmp_path / folder / "stored_profile_state/_settings"
            for folder in ("out", "expired")
        )
    )
    mtimes_before = snapshot_mtimes(tmp_path / "expired")

    assert_tables_equal(
        user_profile_refresh(spark, data, str(tmp_path / "expired")), first_run_df
    )
    assert snapshot_mtimes(tmp_path / "expired") == mtimes_before
