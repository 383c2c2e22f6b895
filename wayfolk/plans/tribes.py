"""Tribe reporting jobs. A stored tribe's members are the active users assigned to it in ``tribe_labels``."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayfolk.concurrency import run_concurrently
from wayfolk.operators import activity, features, metrics, profiles, tribe_reports
from wayfolk.operators.features import FEATURES, feature_table
from wayfolk.operators.points import coordinate_columns, cluster_means, with_coordinates
from wayfolk.operators.scaling import Scaler
from wayfolk.operators.tribes import (
    LABEL_RULES,
    TRIBES,
    LabelRule,
    Tribe,
    generate_cluster_labels,
    match_by_profile,
    compute_perk_affinities,
    with_tribe,
)
from wayfolk.plans.stages import StagedPipeline
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs, Warehouse
from wayfolk.sources.scratch import checkpoint

MEMBER_SCHEMA = profiles.PROFILE_SCHEMA | {"age": "int", "cluster": "int"}
SEGMENT_MEMBER_COLUMNS = (
    *profiles.ENRICHED_SCHEMA,
    "age",
    "days_since_last_session",
    "cluster",
)


def tribe_assignment(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    tribes: Mapping[int, Tribe] = TRIBES,
) -> DataFrame:
    """Return each active user's tribe name and main perk, or nulls if they have no tribe."""
    tables = Warehouse(spark, data_dir)
    active_df = activity.active_users(tables.users, tables.sessions, settings)
    labelled_df = with_tribe(
        active_df.join(tables.tribe_labels, "user_id", "left"), tribes
    )
    return labelled_df.select("user_id", "cluster", "tribe", "main_perk")


def tribe_report_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tribes: Mapping[int, Tribe] = TRIBES,
) -> DataFrame:
    """Export member profiles to CSV, write the six tribe reports from the export, and return their metrics.

    The reports cover preferences, behaviour, spending, discounts, size and age, and engagement.
    """
    tables = Warehouse(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    profile_df = profiles.user_profile(tables, settings)
    members = features.with_age(profile_df, settings).join(
        tables.tribe_labels, "user_id"
    )
    exported_df = outputs.csv("tribe_members", MEMBER_SCHEMA).replace(members)
    return _write_reports(exported_df, tribes, outputs)


def segment_report_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tribes: Mapping[int, Tribe] = TRIBES,
    rules: Sequence[LabelRule] = LABEL_RULES,
) -> DataFrame:
    """Write the six reports and the heatmap for newly fitted segments, without requiring stored labels.

    Reads the output of ``user_segmentation_export``, building it if missing from ``output_dir``. Each
    segment is named after its matching tribe. Returns all report metrics with each segment's generated label.
    """
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    members = checkpoint(pipeline.segmented_users.select(*SEGMENT_MEMBER_COLUMNS))
    scaler = Scaler.fit(members, FEATURES)
    centroids = cluster_means(
        with_coordinates(members, scaler), coordinate_columns(scaler)
    )
    segment_tribes = {
        segment: tribes[cluster]
        for segment, cluster in match_by_profile(centroids, FEATURES, tribes).items()
    }

    outputs = pipeline.outputs.within("segment_reports")
    metrics_df, _ = run_concurrently(
        spark,
        lambda: _write_reports(members, segment_tribes, outputs),
        lambda: outputs.report(
            "heat_map", tribe_reports.build_heatmap(members, scaler, segment_tribes)
        ),
    )
    return metrics_df.join(
        generate_cluster_labels(members, None, rules).select(
            "cluster", "cluster_label"
        ),
        "cluster",
    )


def user_perk_affinity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tribes: Mapping[int, Tribe] = TRIBES,
) -> DataFrame:
    """Rank the five main perks for each active user by their own behaviour, regardless of tribe."""
    features_df, scaler = StagedPipeline(
        spark, data_dir, output_dir, settings
    ).features_and_scaler
    return compute_perk_affinities(features_df, scaler, tribes)


def tribe_feature_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the mean z-score of each feature per tribe."""
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    features_df, scaler = pipeline.features_and_scaler
    return tribe_reports.compute_feature_means(
        features_df.join(pipeline.tables.tribe_labels, "user_id"), scaler
    )


def tribe_heatmap_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tribes: Mapping[int, Tribe] = TRIBES,
) -> DataFrame:
    """Pivot mean z-scores into a heatmap table with one row per feature and one column per named tribe."""
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    features_df, scaler = pipeline.features_and_scaler
    return tribe_reports.build_heatmap(
        features_df.join(pipeline.tables.tribe_labels, "user_id"), scaler, tribes
    )


def tribe_auto_labels(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[LabelRule] = LABEL_RULES,
) -> DataFrame:
    """Label each tribe by applying configurable threshold rules to its members' mean scaled metrics."""
    tables = Warehouse(spark, data_dir)
    metrics_df = metrics.compute_user_metrics(tables, metrics.PROFILE_METRICS, settings)
    rule_metrics_df = features.with_age_and_recency(metrics_df, settings).select(
        "user_id", *{rule.metric: None for rule in rules}
    )
    return generate_cluster_labels(
        checkpoint(rule_metrics_df), tables.tribe_labels, rules
    )


def tribe_extra_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-tribe luggage, bargain hunting, recency and activity metrics not covered by the six reports."""
    tables = Warehouse(spark, data_dir)
    extra_columns = [
        metric for metric in tribe_reports.EXTRA_METRICS if metric not in FEATURES
    ]
    return tribe_reports.compute_extra_metrics(
        feature_table(tables, settings, *extra_columns).join(
            tables.tribe_labels, "user_id"
        )
    )


def tribe_demographics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break each tribe down by gender, marital status, parental status and home country."""
    tables = Warehouse(spark, data_dir)
    active_df = activity.active_users(tables.users, tables.sessions, settings)
    return tribe_reports.compute_demographics(
        active_df.join(tables.tribe_labels, "user_id")
    )


def _write_reports(
    members: DataFrame, tribes: Mapping[int, Tribe], outputs: Outputs
) -> DataFrame:
    metrics_df = checkpoint(
        tribe_reports.compute_report_metrics(members, tribes).orderBy("cluster")
    )
    write_tasks = (
        partial(outputs.report, name, metrics_df.select("cluster", "tribe", *columns))
        for name, columns in tribe_reports.REPORTS.items()
    )
    run_concurrently(outputs.spark, *write_tasks)
    return metrics_df
