"""Tests that results are unaffected by executor loss or by row order in retried tasks."""

import pytest

from tests.comparing import (
    NO_BROADCASTS,
    assert_tables_equal,
    configured,
    run_duckdb_query,
    rows,
    get_reference_sql,
)
from tests.failures import simulate_executor_loss
from wayfolk.jobs import JOBS
from wayfolk.operators.features import feature_table
from wayfolk.operators.kmeans import PointSet
from wayfolk.plans import segments
from wayfolk.settings import DEFAULT_SETTINGS
from wayfolk.sources import Warehouse


@pytest.mark.parametrize(
    "name",
    [
        "features_zscore",
        "session_extract_pages",
        "perk_stock_allocation",
        "wide_sessions",
    ],
)
def test_result_is_readable_after_losing_all_executors(spark, awkward_dir, name):
    with configured(spark, NO_BROADCASTS):
        result = JOBS[name](spark, awkward_dir)
        result.toArrow()
        simulate_executor_loss(spark)
        assert_tables_equal(
            result, run_duckdb_query(awkward_dir, get_reference_sql(name))
        )


def test_kmeans_fit_tolerates_executor_loss_before_every_pass(
    spark, awkward_dir, monkeypatch
):
    expected = segments.kmeans_warm_start(spark, awkward_dir).toArrow()
    original_tally = PointSet.tally

    def tally_after_executor_loss(point_set, centre_sets):
        simulate_executor_loss(spark)
        return original_tally(point_set, centre_sets)

    monkeypatch.setattr(PointSet, "tally", tally_after_executor_loss)
    assert_tables_equal(segments.kmeans_warm_start(spark, awkward_dir), expected)


def test_features_are_identical_regardless_of_session_order(spark, sample_dir):
    tables = Warehouse(spark, sample_dir)
    shuffled_tables = tables.replacing(sessions=tables.sessions.repartition(7))
    assert rows(feature_table(shuffled_tables, DEFAULT_SETTINGS)) == rows(
        feature_table(tables, DEFAULT_SETTINGS)
    )
