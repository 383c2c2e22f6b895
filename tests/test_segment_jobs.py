"""Test that fitted segmentations satisfy k-means invariants and match the quality of a reference fit."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tests.brute_force import best_inertia, run_lloyd_kmeans, squared_distances
from tests.comparing import (
    NO_BROADCASTS,
    assert_tables_equal,
    index_by_key,
    configured,
    run_duckdb_query,
    read_report,
    rows,
    snapshot_mtimes,
    get_reference_sql,
)
from tests.warehouses import make_active_user_sessions, write_warehouse
from wayfolk import Settings
from wayfolk.jobs import JOBS
from wayfolk.operators.features import FEATURES
from wayfolk.operators.segments import SegmentModel
from wayfolk.operators.tribe_reports import REPORTS
from wayfolk.operators.tribes import TRIBES
from wayfolk.plans import exports, segments, tribes
from wayfolk.plans.features_sql import FEATURE_PRUNING, FEATURES_ZSCORE
from wayfolk.plans.segments_sql import NEAREST_TRIBE_SCORING
from wayfolk.plans.stages import SEGMENTED_SCHEMA
from wayfolk.plans.user_metrics_sql import ACTIVE_MEAN_AGE_SQL, USER_AGE_RECENCY_SQL
from wayfolk.sources import Outputs


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def points(data):
    z_scores = (
        run_duckdb_query(data, FEATURES_ZSCORE)
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    return z_scores.fillna(0).set_axis(FEATURES, axis="columns")


@pytest.fixture(scope="module")
def labels(data, points):
    stored_labels = (
        run_duckdb_query(data, "FROM tribe_labels")
        .to_pandas()
        .set_index("user_id")
        .cluster
    )
    return stored_labels[stored_labels.index.isin(points.index)].sort_index()


def index_by_user(df):
    return df.toArrow().to_pandas().set_index("user_id").sort_index()


def assert_valid_clustering(assignment, points, clusters=5):
    assert list(assignment.index) == list(points.index)
    assert set(assignment.cluster) == set(range(clusters))
    sq_distances = squared_distances(
        points.to_numpy(), points.groupby(assignment.cluster).mean()
    )
    np.testing.assert_allclose(
        assignment.squared_distance,
        sq_distances[range(len(points)), assignment.cluster],
        atol=1e-6,
    )
    assert (sq_distances.argmin(axis=1) == assignment.cluster).mean() >= 0.99
    assert assignment.squared_distance.sum() <= 1.05 * best_inertia(
        points.to_numpy(), clusters
    )


def test_segmentation_export(spark, data, points, tmp_path):
    result = index_by_user(exports.user_segmentation_export(spark, data, str(tmp_path)))
    assert_valid_clustering(result, points)
    recency = (
        run_duckdb_query(data, USER_AGE_RECENCY_SQL)
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    assert result[["age", "days_since_last_session"]].equals(
        recency[["age", "days_since_last_session"]]
    )

    stored = index_by_user(
        Outputs(spark, str(tmp_path)).csv("segmented_users", SEGMENTED_SCHEMA).read()
    )
    np.testing.assert_allclose(
        stored[[f"{name}_zscaled" for name in FEATURES]].fillna(0), points, atol=1e-6
    )
    assert (
        stored[[f"scaled_{name}" for name in FEATURES]]
        .agg(["min", "max"])
        .isin([0, 1])
        .all(axis=None)
    )
    assert read_report(tmp_path, "mean_age").mean_age[0] == pytest.approx(
        rows(run_duckdb_query(data, ACTIVE_MEAN_AGE_SQL))[0][2]
    )
    assert len(read_report(tmp_path, "cluster_means")) == 5 * len(FEATURES)

    custom_settings = Settings(clusters=3, starts=12, seed=5)
    assert_valid_clustering(
        index_by_user(
            exports.user_segmentation_export(
                spark, data, str(tmp_path), custom_settings
            )
        ),
        points,
        clusters=3,
    )


def test_raw_logs_to_perks(spark, data, sample_dir, points, labels, tmp_path):
    with configured(spark, {} if data == sample_dir else NO_BROADCASTS):
        result = exports.raw_logs_to_perks(spark, data, str(tmp_path))
    stored = index_by_user(
        Outputs(spark, str(tmp_path)).csv("segmented_users", SEGMENTED_SCHEMA).read()
    )
    assert_valid_clustering(stored, points)

    segment_to_tribe = (
        read_report(tmp_path, "segment_tribes").set_index("segment").cluster.to_dict()
    )
    overlap = Counter(zip(stored.cluster[labels.index], labels))
    assert sorted(segment_to_tribe.values()) == list(range(5))
    assert sum(overlap[pair] for pair in segment_to_tribe.items()) == max(
        sum(overlap[pair] for pair in enumerate(permutation))
        for permutation in permutations(range(5))
    )

    perks = rows(run_duckdb_query(data, "SELECT id, cluster, name FROM perks"))
    assert rows(result) == [
        (user_id, perk_id, segment, cluster, name)
        for user_id, segment in stored.cluster.items()
        for perk_id, cluster, name in perks
        if cluster == segment_to_tribe[segment]
    ]
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names > {
        "user_profile",
        "session_extract",
        "enriched_profile",
        "segmented_users",
        "segment_perks",
    }

    mtimes_before = snapshot_mtimes(tmp_path)
    for name in (
        "user_profile_export",
        "session_extract_export",
        "flight_hunter_export",
    ):
        assert_tables_equal(
            JOBS[name](spark, data, str(tmp_path)),
            run_duckdb_query(data, get_reference_sql(name)),
        )
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_elbow_inertia_at_five_clusters_matches_best_restart(
    spark, sample_dir, tmp_path
):
    inertia_by_k = dict(rows(segments.elbow_table(spark, sample_dir, str(tmp_path))))
    best_restart = (
        segments.kmeans_restarts(spark, sample_dir, str(tmp_path))
        .where("is_best")
        .first()
    )
    assert inertia_by_k[5] == pytest.approx(best_restart.inertia)


def test_label_based_jobs_support_many_clusters(spark, tmp_path):
    """Each cluster contains two users with a spend amount unique to that cluster."""
    user_ids = range(2200)
    job_args = (str(tmp_path / "out"), Settings(session_threshold=0))
    data = write_warehouse(
        tmp_path / "in",
        users=[{"user_id": user_id} for user_id in user_ids],
        sessions=[
            row
            for user_id in user_ids
            for row in make_active_user_sessions(user_id, 1, trip_id=str(user_id))
        ],
        flights=[
            {"trip_id": str(user_id), "base_fare_usd": user_id // 2}
            for user_id in user_ids
        ],
        tribe_labels=[
            {"user_id": user_id, "cluster": user_id // 2} for user_id in user_ids
        ],
    )
    expected_labels = [(user_id, user_id // 2) for user_id in user_ids]
    assert (
        rows(segments.kmeans_warm_start(spark, data, *job_args)["user_id", "cluster"])
        == expected_labels
    )
    assert (
        rows(
            segments.nearest_tribe_scoring(spark, data, *job_args)[
                "user_id", "nearest_cluster"
            ]
        )
        == expected_labels
    )
    assert rows(segments.tribe_migration(spark, data, *job_args)) == [
        (n, n, 2, 1) for n in range(1100)
    ]
    assert (
        segments.tribe_silhouette(spark, data, *job_args)
        .where("mean_silhouette > 0.99")
        .count()
        == 1100
    )
    assert segments.tribe_classifier(spark, data, *job_args).dropna().count() == 2200


def test_segment_reports_match_stored_segments(spark, awkward_dir, tmp_path):
    summary = (
        tribes.segment_report_pack(spark, awkward_dir, str(tmp_path))
        .toArrow()
        .sort_by("cluster")
        .to_pandas()
    )
    users_by_cluster = index_by_user(
        Outputs(spark, str(tmp_path)).csv("segmented_users", SEGMENTED_SCHEMA).read()
    ).groupby("cluster")
    assert sorted(summary.tribe) == sorted(tribe.name for tribe in TRIBES.values())
    assert summary.cluster_label.str.startswith("Cluster Type:").all()
    for name, columns in REPORTS.items():
        report = read_report(tmp_path / "segment_reports", name)
        np.testing.assert_allclose(report[list(columns)], summary[list(columns)])
    for column in summary.filter(regex="^(sum|mean)_"):
        statistic, metric = column.split("_", 1)
        np.testing.assert_allclose(
            summary[column], users_by_cluster[metric].agg(statistic)
        )

    heat_map = read_report(tmp_path / "segment_reports", "heat_map").set_index(
        "feature"
    )
    loyalists = users_by_cluster.get_group(
        summary.set_index("tribe").cluster["Hotel Loyalists"]
    )
    np.testing.assert_allclose(
        heat_map.hotel_loyalists, loyalists[heat_map.index].mean(), atol=1e-9
    )


def test_segmentation_without_redundant_features(spark, data, points):
    selected_features = [
        name
        for name, row in index_by_key(
            run_duckdb_query(data, FEATURE_PRUNING), "feature"
        ).items()
        if row["kept"]
    ]
    result = index_by_user(segments.kmeans_pruned_features(spark, data))
    assert set(result.features_used) == {len(selected_features)}
    assert_valid_clustering(result, points[selected_features])


def test_elbow_table(spark, data, points):
    inertia_by_k = dict(rows(segments.elbow_table(spark, data)))
    assert list(inertia_by_k) == list(range(1, 15))
    assert inertia_by_k[1] == pytest.approx(np.square(points.to_numpy()).sum())
    for k in range(2, 15):
        assert 0 < inertia_by_k[k] <= 1.05 * best_inertia(points.to_numpy(), k)


def test_kmeans_reports_all_restarts_and_saves_best_model(
    spark, data, points, tmp_path
):
    restarts = (
        segments.kmeans_restarts(spark, data, str(tmp_path)).toArrow().to_pandas()
    )
    assert sorted(set(restarts.start_no)) == list(range(1, 11))
    for _, restart in restarts.sort_values("cluster").groupby("start_no"):
        centroids = np.stack(restart.centre)
        sq_distances = squared_distances(points.to_numpy(), centroids)
        assignments = sq_distances.argmin(axis=1)
        assert list(restart.members) == list(np.bincount(assignments))
        np.testing.assert_allclose(
            restart.within_ss,
            np.bincount(assignments, sq_distances.min(axis=1)),
            rtol=1e-6,
            atol=1e-6,
        )
        np.testing.assert_allclose(restart.inertia, restart.within_ss.sum())
        assert (
            np.linalg.norm(points.groupby(assignments).mean() - centroids, axis=1).max()
            <= 0.011
        )

    best_restart = restarts[restarts.is_best]
    assert (
        best_restart.start_no.nunique() == 1
        and best_restart.inertia.max() == restarts.inertia.min()
    )
    model = SegmentModel.from_frame(
        Outputs(spark, str(tmp_path)).table("segment_model").read()
    )
    assert model.scaler.features == list(FEATURES)
    assert model.centres == {
        cluster: list(centroid)
        for cluster, centroid in zip(best_restart.cluster, best_restart.centre)
    }


def test_elbow_detects_true_cluster_count(spark, tmp_path):
    booking_flags = [(False, True), (True, False), (True, True)]
    booking_types = [
        {"trip_id": "trip", "flight_booked": flight, "hotel_booked": hotel}
        for flight, hotel in booking_flags
    ]
    data = write_warehouse(
        tmp_path,
        users=[{"user_id": user_id} for user_id in range(12)],
        sessions=[
            row
            for user_id in range(12)
            for row in make_active_user_sessions(user_id, **booking_types[user_id % 3])
        ],
    )
    scores = rows(segments.segment_count_scores(spark, data, most_clusters=5))
    assert scores[:3] == [
        (1, 0, None, 1, False),
        pytest.approx((2, 0.5, 10, 1 / 3, False)),
        pytest.approx((3, 1, None, 1 / 3, True)),
    ]


def test_stability_uses_best_jaccard_similarity_per_restart(spark, data, points):
    restarts = (
        segments.kmeans_restarts(spark, data).toArrow().sort_by("cluster").to_pandas()
    )
    memberships = {}
    for (start_no, is_best), restart in restarts.groupby(["start_no", "is_best"]):
        assignments = squared_distances(
            points.to_numpy(), np.stack(restart.centre)
        ).argmin(axis=1)
        memberships["best" if is_best else start_no] = [
            set(np.flatnonzero(assignments == n)) for n in restart.cluster
        ]

    expected = []
    for segment in memberships.pop("best"):
        scores = [
            max(len(segment & other) / len(segment | other) for other in restart)
            for restart in memberships.values()
        ]
        expected.append(
            (
                len(segment),
                np.mean(scores),
                min(scores),
                np.mean(np.array(scores) >= 0.75),
            )
        )
    np.testing.assert_allclose(
        rows(segments.segment_stability(spark, data).drop("segment")), sorted(expected)
    )


def test_warm_start_and_migration_match_lloyds_algorithm(spark, data, points, labels):
    initial_centroids = points.groupby(labels).mean()
    assignments, centroids = run_lloyd_kmeans(
        points.to_numpy(), initial_centroids.to_numpy()
    )
    result = index_by_user(segments.kmeans_warm_start(spark, data))
    assert list(result.cluster) == list(initial_centroids.index[assignments])
    np.testing.assert_allclose(
        result.squared_distance,
        np.square(points - centroids[assignments]).sum(axis=1),
        atol=1e-6,
    )

    transitions = Counter(zip(labels, result.cluster[labels.index]))
    cluster_sizes = Counter(labels)
    expected = [
        (before, after, count, count / cluster_sizes[before])
        for (before, after), count in sorted(transitions.items())
    ]
    assert rows(segments.tribe_migration(spark, data)) == expected


def test_classifier_holdout_split_and_accuracy_against_nearest_centroid(
    spark, sample_dir, tmp_path
):
    result = index_by_user(segments.tribe_classifier(spark, sample_dir, str(tmp_path)))
    baseline = (
        run_duckdb_query(sample_dir, NEAREST_TRIBE_SCORING)
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    assert result.known_cluster.equals(baseline.known_cluster)
    assert ((result.data_split == "unlabelled") == result.known_cluster.isna()).all()
    assert result.predicted_cluster.isin(range(5)).all()

    holdout = result[result.data_split == "test"]
    accuracy = (holdout.predicted_cluster == holdout.known_cluster).mean()
    assert len(holdout) / result.known_cluster.count() == pytest.approx(0.2, abs=0.005)
    assert (
        accuracy
        >= (baseline.nearest_cluster[holdout.index] == holdout.known_cluster).mean()
        - 0.05
    )
    report = read_report(tmp_path, "tribe_classifier_accuracy").set_index("data_split")
    assert report.accuracy["test"] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("clusters", "predicted"), [([], {None}), ([9], {9}), ([-4, 9] * 5, {-4, 9})]
)
def test_classifier_predicts_only_training_labels(spark, tmp_path, clusters, predicted):
    data = write_warehouse(
        tmp_path,
        users=[{"user_id": user_id} for user_id in range(12)],
        sessions=[
            row
            for user_id in range(12)
            for row in make_active_user_sessions(
                user_id, trip_id="trip" if user_id % 2 else None
            )
        ],
        tribe_labels=[
            {"user_id": user_id, "cluster": cluster}
            for user_id, cluster in enumerate(clusters)
        ],
    )
    result = segments.tribe_classifier(spark, data).collect()
    assert len(result) == 12
    assert {row.predicted_cluster for row in result} == predicted


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if not get_reference_sql(name) and name != "segment_scoring"
    ],
)
def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "elbow_table": 14,
        "approx_feature_quantiles": 85,
        "approx_monthly_visitors": 1,
    }
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
