"""Tests for scoring with stored models, label publishing, snapshot backfills and external CSV input."""

import csv
from datetime import date

import numpy as np
import pytest

from tests.brute_force import squared_distances
from tests.comparing import assert_tables_equal, run_duckdb_query, rows, snapshot_mtimes
from tests.failures import InjectedFailure, crash_at_write
from tests.warehouses import make_active_user_sessions, write_warehouse
from wayfolk import Settings, cli
from wayfolk.operators.features import FEATURES
from wayfolk.operators.profiles import PROFILE_SCHEMA
from wayfolk.operators.segments import InvalidModelError
from wayfolk.plans import labels, scoring
from wayfolk.plans.brought_files import segment_files
from wayfolk.plans.features_sql import FEATURE_TABLE
from wayfolk.sources import Outputs, Warehouse
from wayfolk.sources.schemas import DESTINATION_COORD_COLUMNS, HOME_COORD_COLUMNS
from wayfolk.sources.tables import MissingOutputError
from wayfolk.sources.warehouse import SchemaMismatchError


def index_by_user(table):
    return table.to_pandas().set_index("user_id").sort_index()


def write_csv(path, columns, records, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def test_scoring_uses_scaler_and_centres_from_training_data(spark, sample_dir):
    scored = index_by_user(scoring.stored_model_scoring(spark, sample_dir).toArrow())
    training_sql = f"WITH sessions AS (FROM main.sessions WHERE load_date < '2023-07-01') FROM ({FEATURE_TABLE})"
    training = index_by_user(run_duckdb_query(sample_dir, training_sql))
    current = index_by_user(run_duckdb_query(sample_dir, FEATURE_TABLE))
    training_points, points = (
        ((features - training.mean()) / training.std(ddof=0)).fillna(0)
        for features in (training, current)
    )
    distances = squared_distances(
        points.to_numpy(), training_points.groupby(scored.fitted_cluster).mean()
    )

    assert list(scored.index) == list(current.index) and list(
        scored.index[~scored.is_new]
    ) == list(training.index)
    assert list(scored.cluster) == list(distances.argmin(axis=1))
    np.testing.assert_allclose(scored.squared_distance, distances.min(axis=1))
    np.testing.assert_allclose(scored.squared_norm, np.square(points).sum(axis=1))


def test_scoring_new_data_preserves_model_and_rejects_invalid_models(
    spark, small_dir, sample_dir, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(MissingOutputError):
        scoring.segment_scoring(spark, sample_dir, outputs.path("fitted_model"))
    scoring.segment_model_fit(spark, small_dir, outputs.folder)
    mtimes_before = snapshot_mtimes(tmp_path)
    scored_df = scoring.segment_scoring(spark, sample_dir, outputs.path("fitted_model"))
    assert_tables_equal(
        scored_df.select("user_id"),
        run_duckdb_query(sample_dir, f"SELECT user_id FROM ({FEATURE_TABLE})"),
    )
    assert snapshot_mtimes(tmp_path) == mtimes_before

    model_df = outputs.table("fitted_model").read()
    for invalid_model_df in (
        model_df.where("feature != 'age'"),
        model_df.replace("age", "height"),
    ):
        outputs.table("damaged").publish(invalid_model_df)
        with pytest.raises(InvalidModelError, match="age"):
            scoring.segment_scoring(spark, sample_dir, outputs.path("damaged"))


def test_empty_training_set_produces_no_scores(spark, small_dir):
    assert (
        scoring.stored_model_scoring(
            spark, small_dir, history_end=date(2000, 1, 1)
        ).count()
        == 0
    )


def test_published_labels_feed_downstream_jobs_and_survive_a_failed_run(
    spark, small_dir, tmp_path, monkeypatch
):
    outputs = Outputs(spark, str(tmp_path / "out"))
    result = labels.tribe_labels_publish(spark, small_dir, outputs.folder)
    active_df = result.where("is_active")
    inactive_df = result.where("NOT is_active")
    assert_tables_equal(
        active_df.select("user_id"),
        run_duckdb_query(small_dir, f"SELECT user_id FROM ({FEATURE_TABLE})"),
    )
    assert rows(result["user_id", "previous_cluster"].dropna()) == rows(
        run_duckdb_query(small_dir, "FROM tribe_labels")
    )
    assert rows(
        inactive_df.selectExpr("cluster = previous_cluster", "arm").distinct()
    ) == [(True, None)]
    arm_counts = (
        active_df.toArrow()
        .to_pandas()
        .groupby(["cluster", "arm"])
        .size()
        .unstack(fill_value=0)
    )
    assert (
        list(arm_counts.index) == list(range(5))
        and (arm_counts.control - arm_counts.treatment).abs().max() <= 1
    )

    with crash_at_write(1, "tribe_labels"), pytest.raises(InjectedFailure):
        labels.tribe_labels_publish(
            spark, small_dir, outputs.folder, Settings(clusters=2)
        )
    warehouse = Warehouse(spark, labels.with_published_labels(outputs, small_dir))
    warehouse.check_schemas("tribe_labels")
    assert_tables_equal(warehouse.tribe_labels, result["user_id", "cluster"])

    monkeypatch.setattr(cli, "build_session", lambda master, config: spark)
    path_args = [
        "--input",
        small_dir,
        "--labels-from",
        outputs.folder,
        "--output",
        outputs.folder,
    ]
    cli.main(["trial_arm_assignment", *path_args])
    assert_tables_equal(
        outputs.table("trial_arms").read(), active_df["user_id", "cluster", "arm"]
    )


def test_backfill_overwrites_only_requested_snapshots_even_when_empty(spark, tmp_path):
    march, april, may = (date(2023, month, 1) for month in (3, 4, 5))
    output_dir = str(tmp_path / "out")
    users = [{"user_id": 1}]

    def backfill(cluster, load_date, snapshot_dates):
        tables = {
            "sessions": make_active_user_sessions(1, load_date=load_date),
            "tribe_labels": [{"user_id": 1, "cluster": cluster}],
        }
        data_dir = write_warehouse(tmp_path / str(cluster), users=users, **tables)
        return rows(
            scoring.tribe_history_backfill(
                spark, data_dir, output_dir, snapshot_dates=snapshot_dates
            )
        )

    assert backfill(0, date(2023, 2, 28), [march, april, may]) == [
        (1, march, None, 0, 0)
    ]
    assert backfill(3, march, [march, april]) == [
        (1, april, may, 3, 0),
        (1, may, None, 0, 0),
    ]
    snapshots_df = (
        Outputs(spark, output_dir)
        .partitioned("tribe_history/snapshots", "snapshot_date")
        .read()
    )
    assert set(snapshots_df.columns) > {*FEATURES, "cluster"}


def test_external_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    city = ' Zürich, "old"\\\ntown '
    discount_metrics = {
        "flight_discount_proportion": 0.5,
        "average_flight_discount": 0.2,
    }
    users = [
        {"user_id": 1, "home_city": city, "married": "t", "total_clicks": "NaN"},
        {"user_id": 2, "prefers_both": "NaN"},
    ]
    profile_path = write_csv(
        tmp_path / "profile.csv",
        list(PROFILE_SCHEMA)[::-1],
        [user | discount_metrics for user in users],
    )

    def make_trip(user_id, discount):
        route = dict(
            zip((*HOME_COORD_COLUMNS, *DESTINATION_COORD_COLUMNS), (0, 0, 0, 9))
        )
        return {
            "user_id": user_id,
            "fd_amount": discount,
            "base_fare_usd": 100,
            "f_timespent": "3 days",
            **route,
        }

    columns = list(make_trip(0, 0))
    extract_dir = tmp_path / "extract"
    write_csv(extract_dir / "a.csv", columns, [make_trip(1, 0.2), {"user_id": 8}])
    write_csv(
        extract_dir / "b.csv",
        columns[::-1],
        [make_trip(1, "NaN"), make_trip(9, 0.4), make_trip("", 0.9)],
        line_end="\r\n",
    )
    segmented_df = segment_files(
        spark, profile_path, str(extract_dir), str(tmp_path / "out")
    )
    actual_df = segmented_df.selectExpr(
        "user_id",
        "home_city",
        "married",
        "prefers_both",
        "round(flight_hunter_index, 9)",
    )
    assert rows(actual_df) == [(1, city, True, None, 0.025), (2, None, None, None, 0)]

    enriched_dir = (
        Outputs(spark, str(tmp_path / "out"))
        .table("brought_files/enriched_profile")
        .newest_folder()
    )
    assert_tables_equal(segment_files(spark, enriched_dir), segmented_df)
    write_csv(extract_dir / "c.csv", columns[1:], [])
    with pytest.raises(SchemaMismatchError, match="c.csv lacks user_id"):
        segment_files(spark, profile_path, str(extract_dir))
