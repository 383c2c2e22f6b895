"""Incremental table updates, applied one numbered batch at a time.

Each step reads its tables as of before the batch and writes under the batch number. This makes replays
idempotent: rerunning an interrupted batch completes the missing writes without repeating any.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wayfolk.functions.dates import day
from wayfolk.operators.joins import narrowed
from wayfolk.operators.metrics import CANCELLATION_METRICS, Metrics, user_totals
from wayfolk.operators.trips import cancelled_trips
from wayfolk.settings import Settings
from wayfolk.sources import BookingLogs, Outputs
from wayfolk.sources.scratch import materialize
from wayfolk.sources.tables import KeyedTable, AppendOnlyTable

# SQL templates for merging a stored value with a batch value. A sum is null only if both inputs are null.
MERGE_SUM = "coalesce({stored} + {new}, {stored}, {new})"
MERGE_MAX = "greatest({stored}, {new})"


def upsert_aggregates(
    table: KeyedTable,
    batch: DataFrame,
    number: int,
    merge_rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge a batch's aggregates into the stored rows with the same keys and return the upserted rows.

    Columns are summed unless ``merge_rules`` specifies a different merge expression.
    """
    if table.exists(before=number) and not table.holds(number):
        # Materialize the batch: it is read twice, and its actual size determines the join strategy.
        batch = materialize(batch)
        value_types = {
            name: data_type for name, data_type in batch.dtypes if name not in table.key
        }
        stored_df = table.rows_for(batch, before=number).selectExpr(
            *table.key, *(f"{name} AS _{name}" for name in value_types)
        )
        merge_exprs = (
            f"CAST({(merge_rules or {}).get(name, MERGE_SUM).format(stored=f'_{name}', new=name)} AS {data_type}) AS {name}"
            for name, data_type in value_types.items()
        )
        batch = batch.join(stored_df, table.key, "left").selectExpr(
            *table.key, *merge_exprs
        )
    return table.upsert(batch, number)


def merge(table: KeyedTable, source_df: DataFrame) -> DataFrame:
    """Upsert ``source_df`` into the table, writing only new and changed rows.

    Returns the merged table with each row's ``merge_action``: inserted, updated or unchanged.
    """
    target_df = table.read()
    source_df = materialize(source_df)
    row_struct = f"struct({', '.join(target_df.columns)})"
    joined_df = source_df.join(
        table.rows_for(source_df).selectExpr(*table.key, f"{row_struct} AS _stored"),
        table.key,
        "left",
    )
    action_expr = "if(_stored IS NULL, 'inserted', 'updated') AS merge_action"
    changes_df = materialize(
        joined_df.where(f"NOT _stored <=> {row_struct}").selectExpr(
            *target_df.columns, action_expr
        )
    )
    if not changes_df.isEmpty():
        table.upsert(changes_df.drop("merge_action"))
    unchanged_df = target_df.join(changes_df.select(table.key), table.key, "left_anti")
    return changes_df.unionByName(
        unchanged_df.withColumn("merge_action", lit("unchanged"))
    )


def insert_missing(table: KeyedTable, df: DataFrame) -> None:
    """Insert the distinct rows of ``df`` whose key is not in the table. Existing rows are left unchanged."""
    if not table.exists():
        table.publish(df.distinct())
    elif not (
        new_df := materialize(df.join(table.read(), table.key, "left_anti").distinct())
    ).isEmpty():
        table.upsert(new_df)


def get_date_range(df: DataFrame, column: str) -> tuple[date, date] | None:
    """Return the minimum and maximum of a date column, or None if it has no non-null values."""
    ((min_date, max_date),) = df.agg(F.min(column), F.max(column)).collect()
    return (min_date, max_date) if min_date else None


def admit_new_sessions(
    ledger: AppendOnlyTable, batch: DataFrame, number: int, dated_by: str = "load_date"
) -> DataFrame:
    """Deduplicate sessions within the batch and against earlier batches, then append and return the new ones.

    Duplicates are identical in every column, including the non-null date column ``dated_by``, so a batch is
    compared only with stored batches that overlap its date range. This avoids both a watermark, which
    would drop late-arriving sessions, and state that grows with the full history.
    """
    new_df = batch.distinct()
    date_range = get_date_range(batch, dated_by)
    if (
        date_range
        and (overlapping_df := ledger.covering(date_range, before=number)) is not None
    ):
        seen_ids_df = overlapping_df.where(
            f"{dated_by} BETWEEN {day(date_range[0])} AND {day(date_range[1])}"
        ).select("session_id")
        new_df = new_df.join(
            narrowed(seen_ids_df, batch, ["session_id"]), "session_id", "left_anti"
        )
    return ledger.append(new_df, number, date_range)


class RunningTotals:
    """Cumulative per-user metric totals across all processed batches.

    Cancelled trips need a distinct count, which is not additive, so their keys are stored in a separate table.
    """

    def __init__(self, outputs: Outputs, metrics: Metrics, settings: Settings):
        self.table = outputs.keyed("user_totals", "user_id")
        self._cancelled_trips = outputs.keyed("cancelled_trips", "user_id", "trip_id")
        additive_totals = {
            name: sql
            for name, sql in metrics.trip_totals.items()
            if name not in CANCELLATION_METRICS.trip_totals
        }
        self._metrics = replace(metrics, trip_totals=additive_totals)
        self._settings = settings

    def clear(self, number: int) -> None:
        """Reset the state accumulated before batch ``number``."""
        for table in (self.table, self._cancelled_trips):
            if table.exists(before=number):
                table.start_over(table.read(before=number).limit(0), number)

    def add(self, batch: BookingLogs, number: int) -> DataFrame:
        """Merge one batch of sessions into the totals and return the updated totals for its users."""
        cancelled_df = cancelled_trips(batch.sessions)
        if self._cancelled_trips.exists(before=number):
            cancelled_df = materialize(cancelled_df)
            already_counted_df = self._cancelled_trips.rows_for(
                cancelled_df, before=number
            )
            cancelled_df = cancelled_df.join(
                already_counted_df, cancelled_df.columns, "left_anti"
            )
        newly_cancelled_df = self._cancelled_trips.upsert(cancelled_df, number)
        counts_df = newly_cancelled_df.groupBy("user_id").agg(
            expr("count(*) AS cancelled_trips")
        )
        totals_df = user_totals(batch, self._metrics, self._settings).join(
            counts_df, "user_id", "left"
        )
        return upsert_aggregates(
            self.table, totals_df, number, {"latest_session": MERGE_MAX}
        )
