"""Tests that physical query plans scale to large tables."""

import re

import pytest

from tests.comparing import NO_BROADCASTS, assert_tables_equal, configured
from wayfolk.jobs import JOBS
from wayfolk.operators import activity, metrics
from wayfolk.operators.features import FEATURE_METRICS
from wayfolk.plans import geography, loading, user_metrics
from wayfolk.settings import DEFAULT_SETTINGS
from wayfolk.sources import Warehouse


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def tables(spark, sample_dir):
    return Warehouse(spark, sample_dir)


def test_eligibility_pushes_down_its_cutoff_and_reads_two_columns(
    spark, sample_dir, plan
):
    plan_text = plan(user_metrics.eligible_users(spark, sample_dir))
    assert "GreaterThanOrEqual(session_start,2023-01-04T00:00)" in plan_text
    assert "ReadSchema: struct<user_id:bigint,session_start:timestamp_ntz>" in plan_text


def test_profile_metrics_share_one_sessions_scan(tables, plan):
    plan_text = plan(
        metrics.compute_user_metrics(tables, metrics.PROFILE_METRICS, DEFAULT_SETTINGS)
    )
    assert plan_text.count("sessions.parquet") == 1
    assert (
        "partial_count" in plan_text
        and "Expand" not in plan_text
        and "hotel_name" not in plan_text
    )


def test_feature_metrics_avoid_python_udfs_broadcasts_and_single_partitions(
    spark, tables, plan
):
    with configured(spark, NO_BROADCASTS):
        plan_text = plan(
            metrics.compute_user_metrics(tables, FEATURE_METRICS, DEFAULT_SETTINGS)
        )
    assert not re.search(
        "Python|Broadcast|Cartesian|SinglePartition|SortAggregate", plan_text
    )
    assert plan_text.count("sessions.parquet") == 2


def test_distance_filter_does_not_recompute_geodesic(spark, sample_dir, plan):
    routes_df = geography.route_distances(spark, sample_dir)
    assert (
        plan(routes_df.where("distance_km > 0")).count("ACOS")
        == plan(routes_df).count("ACOS")
        == 3
    )


def test_eligibility_applies_window_group_limit_before_shuffle(tables, plan):
    plan_text = plan(
        activity.compute_eligibility_progress(tables.sessions, DEFAULT_SETTINGS)
    )
    assert re.search(r"row_number\(\), 8, Partial", plan_text)


def test_eligibility_is_unchanged_above_window_group_limit_threshold(spark, tables):
    expected = activity.compute_eligibility_progress(
        tables.sessions, DEFAULT_SETTINGS
    ).toArrow()
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "3"}):
        assert_tables_equal(
            activity.compute_eligibility_progress(
                tables.sessions.repartition(5), DEFAULT_SETTINGS
            ),
            expected,
        )


@pytest.mark.parametrize(
    "name",
    [
        "feature_table",
        "wide_sessions",
        "session_extract_export",
        "geofenced_offers",
        "raw_logs_to_perks",
        "trial_effects",
        "perk_stock_allocation",
    ],
)
def test_sessions_are_scanned_at_most_three_times_including_probes(
    spark, tables, monkeypatch, name
):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Warehouse.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    session_count = tables.sessions.count()
    sessions_df = tables.sessions.mapInArrow(count_rows, tables.sessions.schema)
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda self, table: (
            sessions_df if table == "sessions" else original_read(self, table)
        ),
    )
    with configured(spark, NO_BROADCASTS):
        JOBS[name](spark, tables.folder).write.format("noop").mode("append").save()
    assert session_count <= rows_read.value <= 3 * session_count


def test_reloading_a_month_pushes_down_date_filters(spark, sample_dir, plan):
    plan_text = plan(
        loading.session_archive_load(spark, sample_dir, months=["2022-12"])
    )
    assert (
        "GreaterThanOrEqual(session_start,2022-12-01T00:00), LessThan(session_start,2023-01-01T00:00)"
        in plan_text
    )
