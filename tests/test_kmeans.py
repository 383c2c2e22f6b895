"""Tests for distributed k-means on datasets with known clusters."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tests.brute_force import run_lloyd_kmeans, squared_distances
from wayfolk.operators import kmeans
from wayfolk.operators.kmeans import PointSet, select_best_result
from wayfolk.operators.points import (
    with_distance_to_assigned_centre,
    with_nearest_cluster,
)

AXES = ["x", "y", "z"]


def make_points_df(spark, points, partitions=4):
    columns = {
        "user_id": np.arange(len(points)),
        **dict(zip(AXES, np.asarray(points, dtype=float).T)),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def fit_best_model(spark, points, k, partitions=4, starts=5):
    with PointSet(make_points_df(spark, points, partitions), AXES) as point_set:
        return select_best_result(point_set.fit([k], starts, seed=0)[k])


def test_recovers_blobs_and_outlier_when_input_exceeds_coreset_size(spark):
    rng = np.random.default_rng(0)
    sizes = [60_000, 16_000, 1_200, 1]
    centres = [[0, 0, 0], [30, 0, 0], [0, 30, 0], [0, 0, 900]]
    points = np.concatenate(
        [rng.normal(centre, 1, (size, 3)) for size, centre in zip(sizes, centres)]
    )
    result = fit_best_model(spark, points, 4)
    assert sorted(result.members, reverse=True) == sizes
    assert result.inertia == pytest.approx(
        squared_distances(points, result.centres).min(axis=1).sum()
    )


def test_inertia_is_comparable_to_mllib_on_unclustered_data(spark):
    points = np.random.default_rng(1).exponential(1, (36_000, 3))
    vectors_df = VectorAssembler(inputCols=AXES, outputCol="features").transform(
        make_points_df(spark, points)
    )
    mllib_inertia = KMeans(k=6, seed=0, maxIter=60).fit(vectors_df).summary.trainingCost
    assert fit_best_model(spark, points, 6).inertia <= 1.01 * mllib_inertia


def test_partitioning_does_not_change_the_result(spark, monkeypatch):
    points = np.random.default_rng(2).normal(0, 1, (6_000, 3))
    single_partition_fit = fit_best_model(spark, points, 4, partitions=1, starts=2)
    monkeypatch.setattr(kmeans, "MOST_TALLIES_COLLECTED", 2)
    multi_partition_fit = fit_best_model(spark, points, 4, partitions=7, starts=2)
    np.testing.assert_allclose(
        multi_partition_fit.centres, single_partition_fit.centres
    )
    assert list(multi_partition_fit.members) == list(single_partition_fit.members)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_at_most_k_distinct_points_each_form_a_cluster(spark, distinct):
    result = fit_best_model(
        spark, np.tile(np.random.default_rng(3).normal(0, 1, (distinct, 3)), (7, 1)), 5
    )
    assert list(result.members) == [7] * distinct
    assert result.inertia == 0


def test_point_missing_from_coreset_gets_its_own_cluster(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "CORESET_POINTS", 40)
    result = fit_best_model(
        spark, [[-1, 0, 0]] * 3000 + [[1, 0, 0]] * 3000 + [[0.01, 0, 0]], 3, starts=1
    )
    assert sorted(result.members) == [1, 3000, 3000]


def test_empty_input_returns_no_model(spark):
    assert fit_best_model(spark, np.zeros((0, 3)), 5) is None


def test_refit_matches_lloyds_algorithm(spark):
    points = np.random.default_rng(4).normal(0, 1, (400, 3))
    initial_centres = np.array([[0.1, 0, 0], [0.1, 0, 0], [0, 0.1, 0], [50, 50, 50]])
    labels, centres = run_lloyd_kmeans(points, initial_centres)
    with PointSet(make_points_df(spark, points), AXES) as point_set:
        result = point_set.refit(initial_centres)
    np.testing.assert_allclose(result.means, centres)
    assert list(result.members) == list(np.bincount(labels, minlength=4))


@pytest.mark.parametrize("count", [2, 300])
def test_assigns_nearest_cluster_with_few_or_many_centres(spark, count):
    points, centres = np.split(
        np.random.default_rng(5).normal(0, 1, (200 + count, 3)), [200]
    )
    assigned_df = with_nearest_cluster(
        make_points_df(spark, points), AXES, dict(enumerate(centres))
    )
    shifted_df = with_distance_to_assigned_centre(
        assigned_df, AXES, dict(enumerate(centres + 1))
    )
    nearest = squared_distances(points, centres).argmin(axis=1)
    for result, targets in ((assigned_df, centres), (shifted_df, centres + 1)):
        actual = result.toArrow().sort_by("user_id")
        assert actual["cluster"].to_pylist() == list(nearest)
        np.testing.assert_allclose(
            actual["squared_distance"], np.square(points - targets[nearest]).sum(axis=1)
        )


def test_ties_are_broken_by_lowest_cluster_id(spark):
    centres = {7: [1, 0, 0], -2: [-1, 0, 0], 3: [0, 5, 0]}
    assignments = (
        with_nearest_cluster(
            make_points_df(spark, [[0, 0, 0], [0, 4, 0]]), AXES, centres
        )
        .orderBy("user_id")
        .collect()
    )
    assert [(row.cluster, row.squared_distance) for row in assignments] == [
        (-2, 1.0),
        (3, 1.0),
    ]
