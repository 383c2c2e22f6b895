"""Streaming jobs that maintain per-user state. Input rows are not deduplicated.

Each micro-batch looks up users, trips, labels and perks in the warehouse as of processing time.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfolk.functions.dates import day
from wayfolk.functions.formulas import with_formulas
from wayfolk.operators import activity, metrics, perk_offers
from wayfolk.operators.incremental import RunningTotals, upsert_aggregates
from wayfolk.operators.joins import narrowed
from wayfolk.operators.live_segments import IncrementalSegments
from wayfolk.plans.refresh import HISTORY_END
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs, Warehouse
from wayfolk.sources.scratch import materialize
from wayfolk.streaming.runner import CATCH_UP, Pace, run_stream


def stream_eligible_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain a table of users above the recent session threshold, with the time each became eligible.

    A late-arriving session can move that time earlier, so each user's earliest session starts are kept in state.
    """
    outputs = (
        Outputs(spark, output_dir)
        .within("eligible_users")
        .pinned_to(**settings.activity)
    )
    progress_table = outputs.keyed("progress", "user_id")
    eligible_table = outputs.keyed("users", "user_id")
    min_sessions = settings.session_threshold + 1
    merge_rules = {
        "earliest_starts": f"slice(sort_array(concat(coalesce({{stored}}, array()), {{new}})), 1, {min_sessions})"
    }

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        updated_df = upsert_aggregates(
            progress_table,
            activity.compute_eligibility_progress(batch_df, settings),
            batch_number,
            merge_rules,
        )
        eligible_df = updated_df.where(activity.is_eligible(settings))
        eligible_since_expr = (
            f"element_at(earliest_starts, {min_sessions}) AS eligible_since"
        )
        eligible_table.upsert(
            eligible_df.selectExpr("user_id", "recent_sessions", eligible_since_expr),
            batch_number,
        )

    stream_df = Warehouse(spark, data_dir).stream("sessions", pace.files_per_batch)
    recent_df = activity.filter_recent_sessions(stream_df, settings).select(
        "user_id", "session_start"
    )
    return run_stream(recent_df, write_batch, eligible_table, outputs, pace)


def stream_user_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain every user's running session, trip, cancellation, click and spending totals."""
    outputs = Outputs(spark, output_dir).within("running_totals")
    metric_set = (
        metrics.VOLUME_METRICS
        | metrics.CANCELLATION_METRICS
        | metrics.SPENDING_METRICS
        | metrics.RECENCY_METRICS
    )
    totals = RunningTotals(outputs, metric_set, DEFAULT_SETTINGS)

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        totals.add(
            Warehouse(spark, data_dir).replacing(sessions=batch_df), batch_number
        )

    stream_df = Warehouse(spark, data_dir).stream("sessions", pace.files_per_batch)
    totals_df = run_stream(stream_df, write_batch, totals.table, outputs, pace)
    return with_formulas(totals_df, metric_set.derived).select(
        "user_id",
        "total_sessions",
        "total_trips",
        "total_cancellations",
        "total_clicks",
        "total_flight_usd_spent",
        "total_hotel_usd_spent",
        "latest_session",
    )


def stream_perk_awards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Award users their tribe's perks in the batch where they become active, excluding perks already granted."""
    outputs = (
        Outputs(spark, output_dir).within("perk_awards").pinned_to(**settings.activity)
    )
    key_columns = ["user_id", "perk_id"]
    sink = outputs.keyed("awards", *key_columns)

    def write_batch(eligible_df: DataFrame, batch_number: int) -> None:
        # Spark commits aggregation state only if the batch is fully consumed, even when it was already written.
        eligible_df = materialize(eligible_df)
        warehouse = Warehouse(spark, data_dir)
        filter_to_eligible = partial(narrowed, batch=eligible_df, keys=["user_id"])
        active_df = eligible_df.join(
            filter_to_eligible(warehouse.users.select("user_id")),
            "user_id",
            "left_semi",
        )
        if sink.exists(before=batch_number):
            active_df = active_df.join(
                sink.rows_for(eligible_df, before=batch_number, by=["user_id"]),
                "user_id",
                "left_anti",
            )
        offers_df = perk_offers.join_tribe_perks(
            active_df.join(warehouse.tribe_labels, "user_id"), warehouse.perks
        )
        granted_df = filter_to_eligible(
            warehouse.perk_grants.select(key_columns)
        ).distinct()
        sink.upsert(
            offers_df.join(granted_df, key_columns, "left_anti").select(
                *key_columns, "cluster"
            ),
            batch_number,
        )

    stream_df = Warehouse(spark, data_dir).stream("sessions", pace.files_per_batch)
    return run_stream(
        activity.eligible_users(stream_df, settings), write_batch, sink, outputs, pace
    )


def stream_segment_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: Pace = CATCH_UP,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Fit segments on sessions loaded before ``history_end``, then update them incrementally with later sessions.

    The initial fit uses only the history in the first batch; history arriving later is applied as an update.
    Returns each active user's current cluster, initial cluster, squared distance to the current centroid,
    and the last batch that assigned them a cluster (0 for the initial fit).
    """
    pinned_params = {
        "history_end": history_end,
        "clusters": settings.clusters,
        **settings.activity,
    }
    outputs = (
        Outputs(spark, output_dir).within("segment_updates").pinned_to(**pinned_params)
    )
    segments = IncrementalSegments(outputs, settings)

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        warehouse = Warehouse(spark, data_dir)
        is_history = f"load_date < {day(history_end)}"
        if batch_number <= 1:
            segments.add(
                warehouse.replacing(sessions=batch_df.where(is_history)), batch_number
            )
            batch_df = batch_df.where(f"NOT {is_history}")
        if batch_number >= 1:
            segments.add(warehouse.replacing(sessions=batch_df), batch_number + 1)

    stream_df = Warehouse(spark, data_dir).stream("sessions", pace.files_per_batch)
    run_stream(stream_df, write_batch, segments.placements, outputs, pace)
    return segments.current().withColumn("last_batch", col("last_batch") - 1)
