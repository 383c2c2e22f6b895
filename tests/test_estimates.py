"""Test that approximate aggregates match exact results within their error bounds."""

import pytest

from tests.comparing import index_by_key, run_duckdb_query, rows
from wayfolk.operators import sketches
from wayfolk.operators.features import FEATURES
from wayfolk.plans import estimates
from wayfolk.plans.features_sql import FEATURE_TABLE
from wayfolk.sources import Outputs

EXACT_COUNTS = "count(*) AS session_rows, count(DISTINCT user_id) AS visitors, count(DISTINCT trip_id) AS trips"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_estimates(estimated, exact):
    assert estimated.keys() == exact.keys()
    for period, counts in exact.items():
        assert estimated[period]["session_rows"] == counts["session_rows"]
        for metric in ("visitors", "trips"):
            assert estimated[period][metric] == pytest.approx(
                counts[metric], rel=0.03, abs=2
            )


def test_stored_monthly_sketches_can_be_merged(spark, data, tmp_path):
    exact_sql = f"""
        SELECT ifnull(month, 'all') AS period, {EXACT_COUNTS}
        FROM (SELECT *, strftime(session_start, '%Y-%m') AS month FROM sessions WHERE session_start IS NOT NULL)
        GROUP BY ROLLUP (month)
    """
    estimated = estimates.approx_monthly_visitors(spark, data, str(tmp_path))
    assert_estimates(
        index_by_key(estimated, "period"),
        index_by_key(run_duckdb_query(data, exact_sql), "period"),
    )

    monthly_sketches = (
        Outputs(spark, str(tmp_path))
        .table("monthly_summaries")
        .read()
        .where("period LIKE '2022%'")
    )
    merged = sketches.estimate_distinct_counts(
        sketches.merge_monthly_summaries(monthly_sketches, "2022")
    )
    exact_sql = f"SELECT '2022' AS period, {EXACT_COUNTS} FROM sessions WHERE year(session_start) = 2022"
    assert_estimates(
        index_by_key(merged, "period"),
        index_by_key(run_duckdb_query(data, exact_sql), "period"),
    )


def test_estimates_are_independent_of_row_order_and_duplicates(spark):
    def estimate_counts(sessions):
        monthly_sketches = sketches.monthly_summaries(sessions)
        summaries = monthly_sketches.unionByName(
            sketches.merge_monthly_summaries(monthly_sketches, "all")
        )
        return rows(sketches.estimate_distinct_counts(summaries).drop("session_rows"))

    start_expr = "make_timestamp_ntz(2023, if(id < 9000, 1, 2 + id % 6), 1, 0, 0, 0) AS session_start"
    sessions = spark.range(12_000, numPartitions=1).selectExpr(
        "id AS user_id", "string(id) AS trip_id", start_expr
    )
    assert estimate_counts(sessions.union(sessions).repartition(13)) == estimate_counts(
        sessions
    )


def test_quantiles_are_observed_values_within_rank_error(spark, data):
    features = run_duckdb_query(data, FEATURE_TABLE).to_pandas()
    quantiles = rows(estimates.approx_feature_quantiles(spark, data))
    assert len(quantiles) == 5 * len(FEATURES)
    for feature, percent, quantile in quantiles:
        diffs = features[feature].dropna() - quantile
        tolerance = 1e-9 * max(abs(quantile), 1e-3)
        assert diffs.abs().min() <= tolerance
        assert (diffs < -tolerance).mean() <= (percent + 0.5) / 100
        assert (diffs <= tolerance).mean() >= (percent - 0.5) / 100


def test_heavy_user_counts_are_exact_for_small_input(spark, data):
    exact_sql = """
        SELECT user_id, count(*) AS session_rows, sum(session_rows) OVER ()::BIGINT AS total_rows
        FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 1000 * session_rows >= total_rows
    """
    assert rows(estimates.approx_heavy_users(spark, data)) == rows(
        run_duckdb_query(data, exact_sql)
    )


def test_finds_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows = 400_000
    user_id_expr = "CASE WHEN id % 1000 = 1 THEN -1 WHEN id % 2500 = 2 THEN -2 WHEN id % 4 = 0 THEN -3 ELSE id END AS user_id"
    heavy_users = index_by_key(
        sketches.find_heavy_users(
            spark.range(total_rows, numPartitions=70).selectExpr(user_id_expr), 0.001
        ),
        "user_id",
    )
    assert {
        user_id: row["session_rows"] for user_id, row in heavy_users.items()
    } == pytest.approx(
        {-1: total_rows / 1000, -3: total_rows / 4}, abs=0.0003 * total_rows
    )
    assert heavy_users[-1]["total_rows"] == total_rows
