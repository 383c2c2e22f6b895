"""Incremental refresh of the stored user profile, without reprocessing the session history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfolk.functions.dates import day, month_start
from wayfolk.operators import metrics, profiles
from wayfolk.operators.activity import is_recent
from wayfolk.operators.incremental import RunningTotals
from wayfolk.operators.profiles import HOTEL_HUNTER
from wayfolk.operators.scaling import Scaler
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs, Warehouse, files
from wayfolk.sources.scratch import materialize
from wayfolk.sources.tables import FULL, TableVersion

HISTORY_END = date(2023, 7, 1)

# A batch ID is the delivery number followed by six digits: the load month as yyyyMM, or 000001 for the historical batch.
_NUMBERS_PER_DELIVERY = 10**6


class IncrementalProfile:
    """Maintains the profile table, its running totals and the log of processed session files.

    Totals also cover inactive users, so their full history is available if they become active.
    """

    def __init__(
        self, tables: Warehouse, outputs: Outputs, settings: Settings, history_end: date
    ):
        state = outputs.within("stored_profile_state").pinned_to(
            history_end=history_end, **settings.activity
        )
        self._is_history = f"load_date < {day(history_end)}"
        session_count_exprs = {
            "recent_in_history": f"count_if({self._is_history} AND {is_recent(settings)})",
            "later_sessions": f"count_if(NOT {self._is_history})",
        }
        self.table = outputs.keyed("stored_profile", "user_id")
        self._totals = RunningTotals(
            state,
            metrics.PROFILE_METRICS | metrics.Metrics(totals=session_count_exprs),
            settings,
        )
        self._deliveries = state.log("deliveries")
        self._tables = tables
        self._settings = settings
        self._savings_after: dict[int, Scaler] = {}

    def catch_up(self) -> None:
        """Resume the last delivery if it is incomplete, then process any new files as a new delivery.

        Rewriting or removing a processed file triggers a full rebuild, because its rows cannot be retracted.
        """
        current_files = materialize(
            files.list_data_files(self._tables.spark, self._tables.path("sessions"))
        )
        if (
            self._deliveries.exists()
            and self._deliveries.read().subtract(current_files).isEmpty()
        ):
            self._apply_delivery(self._deliveries.versions()[-1])
            if (new_files := current_files.subtract(self._deliveries.read())).isEmpty():
                return
            self._deliveries.append(new_files)
        else:
            self._deliveries.publish(current_files)
        self._apply_delivery(self._deliveries.versions()[-1])

    def actions(self) -> DataFrame:
        """Return each user's refresh action (inserted, updated or kept) relative to the historical profile."""
        return self._totals.table.read().selectExpr(
            "user_id",
            f"""CASE WHEN recent_in_history <= {self._settings.session_threshold} THEN 'inserted'
                     WHEN later_sessions > 0 THEN 'updated'
                     ELSE 'kept' END AS refresh_action""",
        )

    def _apply_delivery(self, delivery: TableVersion) -> None:
        paths = [
            file.path
            for file in self._tables.spark.read.parquet(delivery.path).collect()
        ]
        sessions = self._tables.read_files("sessions", paths)
        base_batch_id = delivery.number * _NUMBERS_PER_DELIVERY
        if delivery.kind == FULL:
            self._totals.clear(base_batch_id)
        self._apply(
            sessions.where(self._is_history),
            base_batch_id + 1,
            starts_over=delivery.kind == FULL,
        )

        incremental_sessions = sessions.where(f"NOT {self._is_history}")
        for (month,) in sorted(
            incremental_sessions.selectExpr(month_start("load_date"))
            .distinct()
            .collect()
        ):
            batch = incremental_sessions.where(
                f"load_date BETWEEN {day(month)} AND last_day({day(month)})"
            )
            self._apply(batch, base_batch_id + 100 * month.year + month.month)

    def _apply(
        self, sessions: DataFrame, batch_id: int, starts_over: bool = False
    ) -> None:
        """Upsert profiles from a batch of sessions. Batch IDs must increase; reapplying a batch is a no-op."""
        if self.table.holds(batch_id):
            return
        affected_totals = self._totals.add(
            self._tables.replacing(sessions=sessions), batch_id
        )
        savings_scaler = self._savings(batch_id)
        if not starts_over:
            # A change in the min or max savings also rescales the index of users with no sessions in this batch.
            previous_scaler = self._savings(
                self.table.versions(before=batch_id)[-1].number
            )
            if previous_scaler.min_max(HOTEL_HUNTER.savings) != savings_scaler.min_max(
                HOTEL_HUNTER.savings
            ):
                affected_totals = self._totals.table.read(before=batch_id + 1)
        updated_profiles = profiles.with_hunter_indices(
            self._active(affected_totals), savings_scaler, HOTEL_HUNTER
        )
        write_batch = self.table.start_over if starts_over else self.table.upsert
        write_batch(profiles.select_profile_columns(updated_profiles), batch_id)

    def _active(self, totals: DataFrame) -> DataFrame:
        return metrics.derive_metrics(
            totals, self._tables.users, metrics.PROFILE_METRICS, self._settings
        )

    def _savings(self, batch_id: int) -> Scaler:
        """Return the scaler fitted on all active users' hotel savings as of the given batch."""
        if batch_id not in self._savings_after:
            active_users = self._active(self._totals.table.read(before=batch_id + 1))
            self._savings_after[batch_id] = profiles.fit_savings_scaler(
                active_users, HOTEL_HUNTER
            )
        return self._savings_after[batch_id]


def user_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Build and store the profile from sessions loaded before ``history_end``, then upsert later loads by month.

    Safe to run at any time: each run processes new session files regardless of the dates they contain. Returns the
    main stored metrics and each user's refresh action (inserted, updated or kept).
    """
    profile = IncrementalProfile(
        Warehouse(spark, data_dir), Outputs(spark, output_dir), settings, history_end
    )
    profile.catch_up()
    profile_summary = profile.table.read().select(
        "user_id",
        "latest_session",
        "total_sessions",
        "total_trips",
        "total_cancellations",
        "conversion_rate",
        "total_usd_spent",
        "hotel_hunter_index",
    )
    return profile_summary.join(profile.actions(), "user_id")
