"""Test tribe naming, labelling and reporting."""

import random
from itertools import permutations

import numpy as np
import pytest

from tests.comparing import index_by_key, run_duckdb_query, read_report, rows
from tests.warehouses import make_arrow_table
from wayfolk.operators.features import FEATURES
from wayfolk.operators.kmeans import Clustering
from wayfolk.operators.segment_naming import name_segments
from wayfolk.operators.tribe_reports import REPORTS
from wayfolk.operators.tribes import (
    TRIBES,
    LabelRule,
    Tribe,
    generate_cluster_labels,
    solve_assignment,
    match_by_profile,
)
from wayfolk.plans import segments, tribes
from wayfolk.plans.tribes_sql import TRIBE_FEATURE_MEANS


@pytest.mark.parametrize(
    ("segment_count", "tribe_count"), [(5, 5), (3, 5), (7, 4), (0, 5)]
)
def test_solve_assignment_finds_optimal_matching(segment_count, tribe_count):
    rng = random.Random(0)
    match_count = min(segment_count, tribe_count)
    scores = {
        (segment, tribe): rng.randint(-9, 9)
        for segment in range(segment_count)
        for tribe in range(tribe_count)
    }
    assignment = solve_assignment(range(segment_count), range(tribe_count), scores)
    assert len(set(assignment.values())) == len(assignment) == match_count
    assert sum(map(scores.get, assignment.items())) == max(
        sum(map(scores.get, zip(segment_ids, tribe_ids)))
        for segment_ids in permutations(range(segment_count), match_count)
        for tribe_ids in permutations(range(tribe_count), match_count)
    )


def test_labels_include_rules_whose_threshold_is_strictly_exceeded(spark):
    metrics = spark.sql(
        "VALUES (1, 0, 5), (2, 5, 5), (3, 10, 5), (4, 20, 5) AS measured(user_id, visits, flat)"
    )
    labels = spark.sql("VALUES (1, 0), (2, 1), (3, 2) AS labels(user_id, cluster)")
    rules = [
        LabelRule("Regular's", "visits", 0.25, "mean_a"),
        LabelRule("Flat", "flat", 0, "mean_b"),
        LabelRule("Seen", "visits", 0, "mean_c"),
    ]
    assert rows(
        generate_cluster_labels(metrics, labels, rules).select(
            "cluster", "cluster_label"
        )
    ) == [
        (0, "Cluster Type:"),
        (1, "Cluster Type: Seen"),
        (2, "Cluster Type: Regular's, Seen"),
    ]


def test_cluster_to_tribe_mapping_is_configurable(spark, small_dir):
    assignments = tribes.tribe_assignment(
        spark, small_dir, tribes={3: Tribe("Nomads", "A Map")}
    )
    assert rows(assignments.where("tribe IS NOT NULL").drop("user_id").distinct()) == [
        (3, "Nomads", "A Map")
    ]


def test_each_report_is_written_in_cluster_order(spark, awkward_dir, tmp_path):
    summary = (
        tribes.tribe_report_pack(spark, awkward_dir, str(tmp_path))
        .toArrow()
        .sort_by("cluster")
        .to_pandas()
    )
    assert len(REPORTS) == 6
    for name, columns in REPORTS.items():
        report = read_report(tmp_path, name)
        assert list(report.columns) == ["cluster", "tribe", *columns]
        np.testing.assert_allclose(
            report.drop(columns="tribe"), summary[["cluster", *columns]]
        )


def test_profile_matching_recovers_stored_tribe_labels(sample_dir):
    means = (
        run_duckdb_query(sample_dir, TRIBE_FEATURE_MEANS)
        .to_pandas()
        .pivot(index="cluster", columns="feature")
        .mean_zscore
    )
    centroids = {10 + cluster: list(centroid) for cluster, centroid in means.iterrows()}
    assert match_by_profile(centroids, list(means.columns)) == {
        10 + cluster: cluster for cluster in TRIBES
    }


def test_name_segments_assigns_tribe_and_perk_by_profile(spark):
    centroids = np.zeros((2, len(FEATURES)))
    centroids[0, FEATURES.index("total_cancellation_rate")] = 2
    centroids[1, FEATURES.index("prefers_hotels")] = 1.5
    perks = [
        {"id": 1, "cluster": 3, "name": "Lounge", "flights": True},
        {"id": 2, "cluster": 3, "name": "Money back", "category": "Refund"},
        {"id": 3, "cluster": 3, "name": "Money back too", "category": "Refund"},
        {"id": 4, "cluster": 0, "name": "Suite", "hotels": True},
    ]
    clustering = Clustering(centroids, np.array([10, 20]), np.zeros(2), centroids)
    named_segments = index_by_key(
        name_segments(
            clustering,
            FEATURES,
            spark.createDataFrame(make_arrow_table("perks", perks)),
        ),
        "segment",
    )
    assert [
        (row["tribe"], row["main_perk"], row["perk_id"])
        for row in named_segments.values()
    ] == [
        ("Jet-Set & Indecisive", "No Cancellation Fees", 2),
        ("Hotel Loyalists", "Free Hotel Meal", None),
    ]
    assert named_segments[1]["traits"].startswith("high prefers_hotels")


def test_fitted_segments_get_distinct_tribes_and_active_perks(spark, sample_dir):
    matches = segments.segment_perk_matching(spark, sample_dir).collect()
    perks = index_by_key(run_duckdb_query(sample_dir, "FROM perks"), "id")
    assert sorted(row.cluster for row in matches) == sorted(TRIBES)
    for row in matches:
        assert (perks[row.perk_id]["cluster"], perks[row.perk_id]["status"]) == (
            row.cluster,
            "Active",
        )
