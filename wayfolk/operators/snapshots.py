"""Point-in-time user features and the history of tribe membership across snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from wayfolk.functions.dates import age_in_years
from wayfolk.functions.formulas import to_named_columns, with_formulas
from wayfolk.operators import metrics
from wayfolk.operators.features import FEATURE_METRICS, FEATURES, BARGAIN_HUNTER_INDICES
from wayfolk.operators.profiles import with_hunter_indices
from wayfolk.operators.scaling import ScalerPerDay
from wayfolk.settings import Settings
from wayfolk.sources import BookingLogs
from wayfolk.sources.scratch import materialize


def build_point_in_time_features(
    logs: BookingLogs, snapshot_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Build the feature table as of each ``snapshot_date``, using only sessions loaded before that date.

    The logs are joined once for all dates. Active users and savings scaling are determined per snapshot.
    """
    totals = metrics.user_totals(
        logs, FEATURE_METRICS, settings, known_on=sorted(set(snapshot_dates))
    )
    user_metrics = metrics.derive_metrics(totals, logs.users, FEATURE_METRICS, settings)
    metrics_with_age = with_formulas(
        user_metrics, {"age": age_in_years("birthdate", "snapshot_date")}
    )
    savings_cols = {index.name: index.savings for index in BARGAIN_HUNTER_INDICES}
    raw_features = materialize(
        metrics_with_age.select(
            "user_id",
            "snapshot_date",
            *(savings_cols.get(name, name) for name in FEATURES),
        )
    )
    scaler = ScalerPerDay.fit(
        raw_features, list(savings_cols.values()), "snapshot_date"
    )
    return with_hunter_indices(raw_features, scaler, *BARGAIN_HUNTER_INDICES).select(
        "user_id", "snapshot_date", *FEATURES
    )


def tribe_history(assignments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per user and run of consecutive snapshots in the same cluster."""
    user_window = "OVER (PARTITION BY user_id ORDER BY snapshot_date)"
    with_change_flag = with_formulas(
        assignments, {"moved": f"NOT cluster <=> lag(cluster) {user_window}"}
    )
    with_run_id = with_formulas(
        with_change_flag, {"run": f"count_if(moved) {user_window}"}
    )
    agg_exprs = {
        "valid_from": "min(snapshot_date)",
        "mean_squared_distance": "avg(squared_distance)",
    }
    runs = with_run_id.groupBy("user_id", "run", "cluster").agg(
        *to_named_columns(agg_exprs)
    )
    valid_to = (
        "lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to"
    )
    return runs.selectExpr(
        "user_id", "valid_from", valid_to, "cluster", "mean_squared_distance"
    )
