"""Streaming jobs for session ingestion and session metrics. Input rows are deduplicated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayfolk.concurrency import run_concurrently
from wayfolk.functions.dates import day, expand_date_range
from wayfolk.functions.formulas import cast_decimals_to_double
from wayfolk.operators import engagement, feed, trips
from wayfolk.operators.incremental import (
    upsert_aggregates,
    admit_new_sessions,
    get_date_range,
)
from wayfolk.operators.trips import IS_BOOKING, IS_CANCELLING
from wayfolk.sources import Outputs, Warehouse
from wayfolk.sources.schemas import SESSION_FIELDS
from wayfolk.sources.scratch import materialize
from wayfolk.streaming.runner import CATCH_UP, Pace, run_stream


def stream_session_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append each incoming session to a table exactly once, even if it arrives late or is duplicated."""
    outputs = Outputs(spark, output_dir).within("session_ingest")
    sink = outputs.log("sessions")
    stream_df = Warehouse(spark, data_dir).stream("sessions", pace.files_per_batch)
    return cast_decimals_to_double(
        run_stream(stream_df, partial(admit_new_sessions, sink), sink, outputs, pace)
    )


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream the session feed, upsert the latest record for each session, and quarantine invalid lines.

    An out-of-order record never overwrites a newer one.
    """
    outputs = Outputs(spark, output_dir).within("feed_upsert")
    sink = outputs.keyed("sessions", "session_id")
    quarantine_table = outputs.log("quarantine")

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        parsed_df = materialize(feed.parse_feed(batch_df))
        latest_df = feed.get_latest_sessions(parsed_df)
        if sink.exists(before=batch_number):
            latest_df = materialize(latest_df)
            stored_df = sink.rows_for(latest_df, before=batch_number).selectExpr(
                "session_id", "line_id AS stored_line"
            )
            latest_df = latest_df.join(stored_df, "session_id", "left").where(
                "(stored_line >= line_id) IS NOT TRUE"
            )
        run_concurrently(
            batch_df.sparkSession,
            lambda: quarantine_table.append(
                feed.select_rejected_rows(parsed_df), batch_number
            ),
            lambda: sink.upsert(
                latest_df.selectExpr(*SESSION_FIELDS, "line_id"), batch_number
            ),
        )

    stream_df = Warehouse(spark, data_dir).stream("session_feed", pace.files_per_batch)
    return cast_decimals_to_double(
        run_stream(stream_df, write_batch, sink, outputs, pace)
    )


def stream_tribe_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    days_allowed: int = 7,
) -> DataFrame:
    """Maintain daily session, booking and cancellation counts per tribe, counting late sessions separately."""
    outputs = (
        Outputs(spark, output_dir)
        .within("tribe_daily")
        .pinned_to(days_allowed=days_allowed)
    )
    seen_table = outputs.log("sessions_seen")
    metrics_table = outputs.keyed("figures", "cluster", "session_date")

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_df = admit_new_sessions(seen_table, batch_df, batch_number)
        labels_df = Warehouse(spark, data_dir).tribe_labels
        upsert_aggregates(
            metrics_table,
            engagement.compute_daily_metrics(new_df, labels_df, days_allowed),
            batch_number,
        )

    stream_df = (
        Warehouse(spark, data_dir)
        .stream("sessions", pace.files_per_batch)
        .where("session_start IS NOT NULL AND user_id IS NOT NULL")
        .selectExpr(
            "session_id",
            "user_id",
            "load_date",
            "date(session_start) AS session_date",
            f"{IS_BOOKING} AS booking",
            f"{IS_CANCELLING} AS cancelling",
        )
    )
    return run_stream(stream_df, write_batch, metrics_table, outputs, pace)


def stream_trip_cancellations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    within_days: int = 30,
) -> DataFrame:
    """Join cancellations to their bookings, regardless of arrival order, to measure time to cancellation.

    Each pair is written once, by the batch that completes it. A batch reads only the earlier batches
    whose session dates fall within ``within_days`` of its own date range.
    """
    outputs = (
        Outputs(spark, output_dir)
        .within("trip_cancellations")
        .pinned_to(within_days=within_days)
    )
    seen_table = outputs.log("sessions_seen")
    pairs_table = outputs.log("pairs")

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_df = admit_new_sessions(
            seen_table, batch_df, batch_number, dated_by="session_date"
        )
        pairs_df = trips.match_cancellations(new_df, new_df, within_days)
        date_range = get_date_range(new_df, "session_date")
        if (
            date_range
            and (
                prior_df := seen_table.covering(
                    bounds := expand_date_range(date_range, within_days),
                    before=batch_number,
                )
            )
            is not None
        ):
            prior_df = prior_df.where(
                f"session_date BETWEEN {day(bounds[0])} AND {day(bounds[1])}"
            )
            pairs_df = pairs_df.union(
                trips.match_cancellations(new_df, prior_df, within_days)
            )
            pairs_df = pairs_df.union(
                trips.match_cancellations(prior_df, new_df, within_days)
            )
        pairs_table.append(pairs_df, batch_number)

    stream_df = (
        Warehouse(spark, data_dir)
        .stream("sessions", pace.files_per_batch)
        .where("trip_id IS NOT NULL AND session_start IS NOT NULL")
        .select("session_id", "user_id", "trip_id", "session_start", "cancellation")
        .selectExpr("*", "date(session_start) AS session_date")
    )
    return run_stream(stream_df, write_batch, pairs_table, outputs, pace)
