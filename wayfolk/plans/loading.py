"""Jobs that ingest session exports and persist the session log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfolk.concurrency import run_concurrently
from wayfolk.functions.dates import is_in_month, month_label
from wayfolk.functions.formulas import (
    cast_decimals_to_double,
    to_named_columns,
    with_formulas,
)
from wayfolk.operators import feed, incremental
from wayfolk.sources import Outputs, Warehouse
from wayfolk.sources.schemas import SESSION_FEED_SCHEMA, SESSION_FIELDS
from wayfolk.sources.scratch import checkpoint

# A session is late-arriving if it is loaded more than this many days after it started.
DAYS_TO_LOAD = 1


def session_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw export lines to the landing zone, load the valid rows and quarantine the rest.

    The landing files preserve the raw input for auditing. Returns the loaded rows.
    """
    outputs = Outputs(spark, output_dir)
    raw_df = outputs.json_lines("feed_landing", SESSION_FEED_SCHEMA).replace(
        Warehouse(spark, data_dir).session_feed
    )
    parsed_df = checkpoint(feed.parse_feed(raw_df))
    loaded_df, _ = run_concurrently(
        spark,
        lambda: outputs.table("feed_sessions").replace(
            feed.select_valid_rows(parsed_df)
        ),
        lambda: outputs.table("feed_quarantine").replace(
            feed.select_rejected_rows(parsed_df)
        ),
    )
    return cast_decimals_to_double(loaded_df)


def session_feed_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid export lines with a rejection reason so that they can be fixed upstream."""
    parsed_df = feed.parse_feed(Warehouse(spark, data_dir).session_feed)
    return (
        Outputs(spark, output_dir)
        .table("feed_quarantine")
        .replace(feed.select_rejected_rows(parsed_df))
    )


def session_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected sessions from the exports, using the latest valid line for each session.

    Each run first inserts warehouse sessions missing from the target table, without overwriting corrections.
    Returns the merged table with each row's merge action.
    """
    tables = Warehouse(spark, data_dir)
    target_table = Outputs(spark, output_dir).keyed("stored_sessions", "session_id")
    incremental.insert_missing(target_table, tables.sessions.select(*SESSION_FIELDS))
    changes = feed.get_latest_sessions(feed.parse_feed(tables.session_feed)).drop(
        "line_id"
    )
    return cast_decimals_to_double(incremental.merge(target_table, changes))


def session_archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Archive deduplicated sessions partitioned by start month, and reconcile source and archive row counts.

    If ``months`` is given (yyyy-MM, or ``unknown`` for sessions with a null start time), only those
    partitions are overwritten.
    """
    partition_exprs = {
        "session_month": f"coalesce({month_label('session_start')}, 'unknown')"
    }
    sessions = with_formulas(Warehouse(spark, data_dir).sessions, partition_exprs)
    if months:
        predicates = (
            (
                "session_start IS NULL"
                if month == "unknown"
                else is_in_month("session_start", month)
            )
            for month in months
        )
        sessions = sessions.where(" OR ".join(predicates))
    archived_df = (
        Outputs(spark, output_dir)
        .partitioned("session_archive", *partition_exprs)
        .replace_partitions(sessions.distinct())
    )

    agg_exprs = {
        "sessions_kept": "count(*)",
        "late_sessions": f"count_if(datediff(load_date, date(session_start)) > {DAYS_TO_LOAD})",
    }
    source_counts = sessions.groupBy(*partition_exprs).agg(
        expr("count(*) AS rows_read")
    )
    return source_counts.join(
        archived_df.groupBy(*partition_exprs).agg(*to_named_columns(agg_exprs)),
        "session_month",
        "left",
    ).selectExpr(
        "session_month",
        "rows_read",
        "sessions_kept",
        "rows_read - sessions_kept AS repeats_dropped",
        "late_sessions",
    )
