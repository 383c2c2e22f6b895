"""Jobs that assign users to clusters using a model fitted on a different set of sessions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from wayfolk.functions.dates import day, midnight_literal
from wayfolk.operators import (
    features,
    feed,
    incremental,
    metrics,
    perk_offers,
    points,
    profiles,
    segments,
    snapshots,
)
from wayfolk.operators.features import FEATURE_METRICS, FEATURES
from wayfolk.operators.kmeans import select_best_result
from wayfolk.operators.scaling import Scaler
from wayfolk.operators.segments import SegmentModel
from wayfolk.plans.refresh import HISTORY_END
from wayfolk.plans.stages import StagedPipeline
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs, Warehouse
from wayfolk.sources.schemas import SESSION_FIELDS
from wayfolk.sources.scratch import materialize
from wayfolk.sources.tables import SnapshotTable

SNAPSHOT_DATES = tuple(date(2023, month, 1) for month in range(2, 10))


def segment_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    loaded_before: date = date.max,
) -> DataFrame:
    """Fit a segment model and save its scaler and centroids to ``<output_dir>/fitted_model``.

    Uses only sessions loaded before ``loaded_before``. Returns the cluster of each user in the training set.
    """
    tables = Warehouse(spark, data_dir)
    training_tables = tables.replacing(
        sessions=tables.sessions.where(f"load_date < {day(loaded_before)}")
    )
    users = features.feature_table(training_tables, settings)
    scaler = Scaler.fit(users, FEATURES)
    best_result = select_best_result(segments.fit_restarts(users, scaler, settings))
    model = SegmentModel(
        scaler, dict(enumerate(best_result.means.tolist())) if best_result else {}
    )
    Outputs(spark, output_dir).table("fitted_model").publish(model.to_frame(spark))
    return segments.assign(users, scaler, best_result).select(
        "user_id", "cluster", "squared_distance"
    )


def segment_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every active user with the model saved in ``model_dir``, without refitting.

    Fails if the model is missing, incomplete or fitted on different features. ``squared_norm`` is a user's squared
    distance from the training mean; an increase across runs indicates data drift and a stale model.
    """
    model = SegmentModel.from_frame(SnapshotTable(spark, model_dir).read())
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    squared_norm_expr = points.squared_distance(
        points.coordinate_columns(model.scaler), [0.0] * len(FEATURES)
    )
    assignments = model.place(pipeline.features)
    scored = assignments.selectExpr(
        "user_id", "cluster", "squared_distance", f"{squared_norm_expr} AS squared_norm"
    )
    return pipeline.outputs.table("scored_users").replace(scored)


def stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Measure model drift by fitting on sessions loaded before ``history_end`` and scoring the current users.

    Returns each user's current cluster and their cluster at training time, which is null for new users.
    """
    outputs = Outputs(spark, output_dir).within("model_ageing")
    fitted = segment_model_fit(spark, data_dir, outputs.folder, settings, history_end)
    scored = segment_scoring(
        spark, data_dir, outputs.path("fitted_model"), outputs.folder, settings
    )
    return scored.join(
        fitted.selectExpr("user_id", "cluster AS fitted_cluster"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "fitted_cluster IS NULL AS is_new",
        "fitted_cluster",
        "cluster",
        "squared_distance",
        "squared_norm",
    )


def tribe_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    snapshot_dates: Sequence[date] = SNAPSHOT_DATES,
) -> DataFrame:
    """Backfill the history of each user's nearest tribe from point-in-time features for the given dates.

    All snapshots are scored against the current centroids, so a tribe change reflects the user rather than the model.
    Each snapshot overwrites only its own date partition; the history is rebuilt from all stored snapshots.
    """
    if not snapshot_dates:
        raise ValueError("Name at least one snapshot date")
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    model = _build_tribe_model(pipeline)
    outputs = pipeline.outputs.within("tribe_history")
    assignments = model.place(
        snapshots.build_point_in_time_features(
            pipeline.tables, snapshot_dates, settings
        )
    )
    snapshots_table = outputs.partitioned("snapshots", "snapshot_date")
    snapshots_table.replace_partitions(
        assignments.drop(*points.coordinate_columns(model.scaler)), also=snapshot_dates
    )
    return outputs.table("history").replace(
        snapshots.tribe_history(snapshots_table.read())
    )


def feed_to_perks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the recurring update: merge the session exports, update the profiles and grant new perks.

    Unlabelled users are assigned to the nearest tribe. A perk is granted if the user is eligible and has no existing
    grant for it. Writes the quarantine, sessions, profiles and grants tables under ``recurring_update``.
    Each run picks up the data delivered since the previous run, and reruns are idempotent.
    """
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    tables = pipeline.tables
    outputs = pipeline.outputs.within("recurring_update")
    grant_keys = ["user_id", "perk_id"]
    merged_tables = tables.replacing(sessions=_merge_feed(tables, outputs))
    enriched = profiles.enriched_profile(
        metrics.compute_user_metrics(merged_tables, FEATURE_METRICS, settings)
    )
    assignments = _with_tribe(
        features.with_age(enriched, settings),
        _build_tribe_model(pipeline),
        tables.tribe_labels,
    )
    members = outputs.table("profiles").replace(
        assignments.select(*profiles.PROFILE_SCHEMA, "is_labelled", "cluster")
    )

    eligibility = perk_offers.evaluate_eligibility(
        members, tables.perks, settings.as_of
    )
    new_grants = eligibility.where("verdict = 'eligible'").join(
        tables.perk_grants.select(grant_keys).distinct(), grant_keys, "left_anti"
    )
    new_grants = materialize(
        new_grants.selectExpr(
            *grant_keys, f"{midnight_literal(settings.as_of)} AS granted_at"
        )
    )
    incremental.insert_missing(outputs.keyed("grants", *grant_keys), new_grants)

    perks_by_user = new_grants.groupBy("user_id").agg(
        expr("sort_array(collect_list(perk_id)) AS perk_ids")
    )
    output_columns = (
        "user_id",
        "total_sessions",
        "total_clicks",
        "latest_session",
        "total_usd_spent",
        "is_labelled",
        "cluster",
    )
    new_perk_ids_expr = (
        "CAST(coalesce(perk_ids, array()) AS array<bigint>) AS new_perk_ids"
    )
    return members.join(perks_by_user, "user_id", "left").selectExpr(
        *output_columns, new_perk_ids_expr
    )


def _build_tribe_model(pipeline: StagedPipeline) -> SegmentModel:
    return SegmentModel.from_labels(
        *pipeline.features_and_scaler, pipeline.tables.tribe_labels
    )


def _merge_feed(tables: Warehouse, outputs: Outputs) -> DataFrame:
    parsed_feed = materialize(feed.parse_feed(tables.session_feed))
    sessions_table = outputs.keyed("sessions", "session_id")
    outputs.table("quarantine").publish(feed.select_rejected_rows(parsed_feed))
    incremental.insert_missing(sessions_table, tables.sessions.select(*SESSION_FIELDS))
    incremental.merge(
        sessions_table, feed.get_latest_sessions(parsed_feed).drop("line_id")
    )
    return sessions_table.read()


def _with_tribe(users: DataFrame, model: SegmentModel, labels: DataFrame) -> DataFrame:
    """Add ``cluster`` from the existing label, falling back to the nearest centroid, or null if there is none."""
    assignments = (
        model.place(users, "nearest")
        if model.centres
        else users.selectExpr("*", "int(NULL) AS nearest")
    )
    tribe_columns = {
        "is_labelled": col("cluster").isNotNull(),
        "cluster": coalesce("cluster", "nearest"),
    }
    return assignments.join(labels, "user_id", "left").withColumns(tribe_columns)
