"""Test that streams reach the same final state regardless of arrival order, batch boundaries and restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import best_inertia
from tests.comparing import (
    assert_tables_equal,
    index_by_key,
    configured,
    run_duckdb_query,
    rows,
    get_reference_sql,
)
from tests.failures import crash_at_write
from tests.warehouses import (
    IncrementalWarehouse,
    make_arrow_table,
    make_active_user_sessions,
    session,
    write_warehouse,
)
from wayfolk import Settings
from wayfolk.jobs import JOBS
from wayfolk.operators.live_segments import IncrementalSegments
from wayfolk.plans.loading_sql import SESSION_FEED_REJECTS
from wayfolk.plans.user_metrics_sql import ACTIVE_USERS
from wayfolk.sources import Outputs
from wayfolk.sources.outputs import SettingsMismatchError
from wayfolk.sources.tables import SnapshotTable
from wayfolk.streaming import Pace
from wayfolk.streaming.sessions import stream_session_ingest, stream_trip_cancellations
from wayfolk.streaming.users import stream_perk_awards, stream_segment_updates

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if name.startswith("stream_") and get_reference_sql(name)],
)
def test_stream_matches_reference_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, name
):
    warehouse = IncrementalWarehouse(
        awkward_dir,
        tmp_path,
        "session_feed" if name == "stream_feed_upsert" else "sessions",
    )
    first_batch, *remaining_batches = warehouse.shuffled_parts(3)
    warehouse.deliver(first_batch)
    JOBS[name](spark, warehouse.data, warehouse.output, pace=ONE_FILE_PER_BATCH)

    for batch in [*remaining_batches, []]:
        warehouse.deliver(batch)
    with crash_at_write(2), pytest.raises(StreamingQueryException, match="Crashed"):
        JOBS[name](spark, warehouse.data, warehouse.output, pace=ONE_FILE_PER_BATCH)

    assert_tables_equal(
        JOBS[name](spark, warehouse.data, warehouse.output, pace=ONE_FILE_PER_BATCH),
        run_duckdb_query(awkward_dir, get_reference_sql(name)),
    )
    if name == "stream_feed_upsert":
        quarantine = (
            Outputs(spark, warehouse.output).within("feed_upsert").log("quarantine")
        )
        assert_tables_equal(
            quarantine.read(), run_duckdb_query(awkward_dir, SESSION_FEED_REJECTS)
        )


@pytest.mark.parametrize(
    "name", ["stream_user_totals", "stream_perk_awards", "stream_session_ingest"]
)
def test_small_batch_joins_stored_tables_above_broadcast_threshold(
    spark, sample_dir, tmp_path, name
):
    warehouse = IncrementalWarehouse(sample_dir, tmp_path, "sessions")
    small_batch, *initial_batches = warehouse.shuffled_parts(400)
    warehouse.deliver(pa.concat_tables(initial_batches))
    JOBS[name](spark, warehouse.data, warehouse.output)

    warehouse.deliver(small_batch)
    batch_bytes = (
        (Path(warehouse.data) / "sessions.parquet" / "1.parquet").stat().st_size
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": str(batch_bytes)}):
        assert_tables_equal(
            JOBS[name](spark, warehouse.data, warehouse.output),
            run_duckdb_query(sample_dir, get_reference_sql(name)),
        )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_handles_empty_source_then_processes_new_rows(
    spark, small_dir, tmp_path, name
):
    warehouse = IncrementalWarehouse(
        small_dir,
        tmp_path,
        "session_feed" if name == "stream_feed_upsert" else "sessions",
    )
    empty_result = JOBS[name](spark, warehouse.data, warehouse.output).toArrow()
    warehouse.deliver(warehouse.rows)
    result = JOBS[name](spark, warehouse.data, warehouse.output).toArrow()
    assert_tables_equal(empty_result, result[:0])
    assert (
        result.num_rows
        == run_duckdb_query(small_dir, get_reference_sql(name) or ACTIVE_USERS).num_rows
    )


def test_ingest_supports_sessions_partitioned_by_load_date(spark, empty_dir, tmp_path):
    warehouse = IncrementalWarehouse(empty_dir, tmp_path, "sessions")
    first = session(1, load_date=date(2023, 2, 1))
    second = session(1, load_date=date(2023, 2, 2))
    for batch in ([first, first], [first, second]):
        pq.write_to_dataset(
            make_arrow_table("sessions", batch),
            f"{warehouse.data}/sessions.parquet",
            ["load_date"],
        )
        stored = stream_session_ingest(spark, warehouse.data, warehouse.output)
    expected = [(row["session_id"], row["load_date"]) for row in (first, second)]
    assert rows(stored.select("session_id", "load_date")) == expected


def test_resume_rejects_changed_activity_settings(spark, empty_dir, tmp_path):
    stream_perk_awards(spark, empty_dir, str(tmp_path))
    assert (
        stream_perk_awards(spark, empty_dir, str(tmp_path), Settings(seed=9)).count()
        == 0
    )
    with pytest.raises(
        SettingsMismatchError, match="session_threshold=7, not .*session_threshold=3"
    ):
        stream_perk_awards(
            spark, empty_dir, str(tmp_path), Settings(session_threshold=3)
        )


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sessions.parquet"):
        stream_perk_awards(spark, str(tmp_path))


def test_perks_are_awarded_in_the_batch_that_activates_the_user(spark, tmp_path):
    static_dir = write_warehouse(
        tmp_path / "static",
        users=[{"user_id": 1}],
        tribe_labels=[{"user_id": 1, "cluster": 2}],
        perks=[
            {"id": 10, "cluster": 2},
            {"id": 11, "cluster": 2},
            {"id": 12, "cluster": 3},
        ],
        perk_grants=[{"user_id": 1, "perk_id": 11}],
    )
    warehouse = IncrementalWarehouse(static_dir, tmp_path, "sessions")
    awards = []
    for session_count in (7, 1, 5):
        warehouse.deliver(make_active_user_sessions(1, session_count))
        awards.append(rows(stream_perk_awards(spark, warehouse.data, warehouse.output)))
    assert awards == [[], [(1, 10, 2)], [(1, 10, 2)]]


def test_cancellation_joins_late_arriving_booking_within_thirty_days(
    spark, empty_dir, tmp_path
):
    booked_at = datetime(2023, 3, 1, 12)
    microsecond = timedelta(microseconds=1)
    join_window = timedelta(days=30)
    warehouse = IncrementalWarehouse(empty_dir, tmp_path, "sessions")
    offsets = [
        -microsecond,
        timedelta(0),
        1_999_999 * microsecond,
        join_window,
        join_window + microsecond,
    ]
    warehouse.deliver(
        [
            session(2, trip_id="t", cancellation=True, session_start=booked_at + offset)
            for offset in offsets
        ]
    )
    assert (
        stream_trip_cancellations(spark, warehouse.data, warehouse.output).count() == 0
    )

    warehouse.deliver([session(None, trip_id="t", session_start=booked_at)] * 2)
    matched_df = stream_trip_cancellations(spark, warehouse.data, warehouse.output)
    assert rows(matched_df.select("user_id", "seconds_to_cancel")) == [
        (None, 0),
        (None, 1),
        (None, 30 * 86400),
    ]


def test_user_segment_is_reassigned_when_behaviour_changes(spark, tmp_path):
    static_dir = write_warehouse(
        tmp_path / "static", users=[{"user_id": user_id} for user_id in range(8)]
    )
    hotel = {"trip_id": "stay", "hotel_booked": True, "flight_booked": False}
    flight = {"trip_id": "hop", "hotel_booked": False, "flight_booked": True}
    warehouse = IncrementalWarehouse(static_dir, tmp_path, "sessions")
    settings = Settings(clusters=2)
    load_date = date(2023, 7, 2)

    warehouse.deliver(
        [
            row
            for user_id in range(6)
            for row in make_active_user_sessions(
                user_id, **(hotel if user_id < 3 else flight)
            )
        ]
    )
    before = index_by_key(
        stream_segment_updates(spark, warehouse.data, warehouse.output, settings),
        "user_id",
    )
    hotel_cluster = before[0]["cluster"]
    flight_cluster = before[5]["cluster"]
    assert [before[user_id]["cluster"] for user_id in range(6)] == [
        hotel_cluster
    ] * 3 + [flight_cluster] * 3

    warehouse.deliver(
        make_active_user_sessions(0, 40, load_date=load_date, **flight)
        + make_active_user_sessions(7, load_date=load_date, **hotel)
    )
    after = index_by_key(
        stream_segment_updates(spark, warehouse.data, warehouse.output, settings),
        "user_id",
    )
    assert (after[0]["first_cluster"], after[0]["cluster"], after[7]["cluster"]) == (
        hotel_cluster,
        flight_cluster,
        hotel_cluster,
    )
    assert (
        after[5]["last_batch"] == 0
        and after[5]["squared_distance"] > before[5]["squared_distance"]
    )


def test_incremental_centroids_equal_cluster_means_and_approximate_full_refit(
    spark, sample_dir, tmp_path
):
    warehouse = IncrementalWarehouse(sample_dir, tmp_path, "sessions")
    periods = np.searchsorted(
        np.array(["2023-06-30", "2023-07-15"], "datetime64"),
        warehouse.rows["load_date"].to_numpy(),
    )
    for period in range(3):
        warehouse.deliver(warehouse.rows.filter(periods == period))
    with crash_at_write(13), pytest.raises(StreamingQueryException, match="Crashed"):
        stream_segment_updates(
            spark, warehouse.data, warehouse.output, pace=ONE_FILE_PER_BATCH
        )
    result = stream_segment_updates(
        spark, warehouse.data, warehouse.output, pace=ONE_FILE_PER_BATCH
    )
    assert_tables_equal(
        result.select("user_id"),
        run_duckdb_query(sample_dir, f"SELECT user_id FROM ({ACTIVE_USERS})"),
    )

    state = IncrementalSegments(
        Outputs(spark, warehouse.output).within("segment_updates"), Settings()
    )
    assignments = state.placements.read().toArrow().to_pandas()
    points = assignments.filter(like="_axis")
    centroids = [centroid for _, centroid in sorted(state.centres().items())]
    np.testing.assert_allclose(
        centroids, points.groupby(assignments.cluster).mean(), atol=1e-9
    )
    assert sum(row.squared_distance for row in result.collect()) <= 1.1 * best_inertia(
        points.to_numpy(), 5
    )
    assert len(list(Path(warehouse.output).glob("segment_updates/scaling/*"))) == 1
