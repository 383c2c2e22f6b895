"""Jobs that fit, evaluate and apply segmentations. Feature vectors are z-scores, with nulls imputed as 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayfolk.operators import (
    classifier,
    perk_offers,
    points,
    segment_checks,
    segment_naming,
    segments,
)
from wayfolk.operators.correlation import Correlations
from wayfolk.operators.features import BEHAVIOUR_FEATURES, FEATURES
from wayfolk.operators.kmeans import select_best_result
from wayfolk.operators.segments import SegmentModel
from wayfolk.plans.stages import StagedPipeline
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Warehouse


def elbow_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    most_clusters: int = 14,
) -> DataFrame:
    """Compute k-means inertia for k from 1 to ``most_clusters``, to help choose the number of segments."""
    users, scaler = StagedPipeline(
        spark, data_dir, output_dir, settings
    ).features_and_scaler
    return segment_checks.build_elbow_curve(
        spark, segment_checks.fit_best_per_k(users, scaler, settings, most_clusters)
    )


def segment_count_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    most_clusters: int = 14,
) -> DataFrame:
    """Score each cluster count and flag the elbow, so that k can be chosen without inspecting a plot."""
    users, scaler = StagedPipeline(
        spark, data_dir, output_dir, settings
    ).features_and_scaler
    return segment_checks.score_cluster_counts(
        spark, segment_checks.fit_best_per_k(users, scaler, settings, most_clusters)
    )


def kmeans_restarts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the centroids and inertia of each k-means restart, and save the best one as a model."""
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    users, scaler = pipeline.features_and_scaler
    results = segments.fit_restarts(users, scaler, settings)
    pipeline.outputs.table("segment_model").replace(
        SegmentModel.of(scaler, select_best_result(results)).to_frame(spark)
    )
    return segment_checks.summarise_restarts(spark, results)


def segment_stability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure the stability of segment membership across restarts, to detect artefacts of initialisation."""
    users, scaler = StagedPipeline(
        spark, data_dir, output_dir, settings
    ).features_and_scaler
    return segment_checks.compute_stability(users, scaler, settings)


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit the segments starting from the existing tribes' centroids, so that cluster IDs stay consistent."""
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    users, scaler = pipeline.features_and_scaler
    refitted = segments.fit_warm_start(users, scaler, pipeline.tables.tribe_labels)
    return refitted.select("user_id", "cluster", "squared_distance")


def tribe_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count user transitions between tribes when the segments are refitted on current behaviour."""
    refitted = kmeans_warm_start(spark, data_dir, output_dir, settings)
    return segments.compute_migration(Warehouse(spark, data_dir).tribe_labels, refitted)


def kmeans_pruned_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Segment users after dropping redundant correlated features, to avoid double-counting a behaviour."""
    users, scaler = StagedPipeline(
        spark, data_dir, output_dir, settings
    ).features_and_scaler
    redundant_features = Correlations.fit(users, BEHAVIOUR_FEATURES).redundant()
    selected_features = [
        feature for feature in FEATURES if feature not in redundant_features
    ]
    segmented = segments.segment(users, scaler.only(selected_features), settings)
    return segmented.select(
        "user_id",
        lit(len(selected_features)).alias("features_used"),
        "cluster",
        "squared_distance",
    )


def nearest_tribe_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the existing tribes' centroids as a model, reload it and assign each active user to the nearest tribe."""
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    tables = pipeline.tables
    users, scaler = pipeline.features_and_scaler
    model_table = pipeline.outputs.table("tribe_model")
    model_table.replace(
        SegmentModel.from_labels(users, scaler, tables.tribe_labels).to_frame(spark)
    )
    assignments = SegmentModel.from_frame(model_table.read()).place(
        users, "nearest_cluster"
    )
    return assignments.join(tables.tribe_labels, "user_id", "left").selectExpr(
        "user_id", "cluster AS known_cluster", "nearest_cluster", "squared_distance"
    )


def tribe_silhouette(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each existing tribe's mean silhouette score, from -1 (poorly separated) to 1 (well separated)."""
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    users, scaler = pipeline.features_and_scaler
    members = points.with_coordinates(users, scaler).join(
        pipeline.tables.tribe_labels, "user_id"
    )
    return points.compute_silhouette_scores(members, points.coordinate_columns(scaler))


def tribe_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a classifier on the existing tribe labels, predict each active user's tribe and report the accuracy."""
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    users, scaler = pipeline.features_and_scaler
    predictions = classifier.classify(
        users, scaler, pipeline.tables.tribe_labels, settings.seed
    )
    pipeline.outputs.report(
        "tribe_classifier_accuracy", classifier.accuracy(predictions)
    )
    return predictions


def segment_perk_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit new segments, then derive each one's name and perk from its feature profile, without using labels.

    ``main_perk`` is the tribe's standard perk, and ``perk_id`` is the best match among the tribe's valid,
    currently available perks.
    """
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    users, scaler = pipeline.features_and_scaler
    perks = perk_offers.filter_available_perks(pipeline.tables.perks, settings.as_of)
    return segment_naming.name_segments(
        select_best_result(segments.fit_restarts(users, scaler, settings)),
        FEATURES,
        perks,
    )
