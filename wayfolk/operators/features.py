"""Feature engineering for user segmentation."""

from pyspark.sql import DataFrame

from wayfolk.functions.dates import age_in_years, days_since
from wayfolk.functions.formulas import with_formulas
from wayfolk.operators import metrics
from wayfolk.operators.profiles import (
    FLIGHT_HUNTER,
    HOTEL_HUNTER,
    fit_transform_hunter_indices,
)
from wayfolk.settings import Settings
from wayfolk.sources import BookingLogs

# Segmentation features, in the order used by cluster centres and reports.
FEATURES = (
    "total_cancellation_rate",
    "average_checked_bags",
    "conversion_rate",
    "prefers_flights",
    "prefers_hotels",
    "prefers_both",
    "discount_responsiveness",
    "flight_discount_proportion",
    "average_flight_discount",
    "hotel_discount_proportion",
    "average_hotel_discount",
    "both_discount_proportion",
    "flight_hunter_index",
    "hotel_hunter_index",
    "total_hotel_usd_spent",
    "total_flight_usd_spent",
    "age",
)
BEHAVIOUR_FEATURES = tuple(feature for feature in FEATURES if feature != "age")

FEATURE_METRICS = metrics.PROFILE_METRICS | metrics.FLIGHT_SAVINGS_METRICS
BARGAIN_HUNTER_INDICES = (FLIGHT_HUNTER, HOTEL_HUNTER)


def with_age(df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``age`` from ``birthdate``."""
    return with_formulas(df, {"age": age_in_years("birthdate", settings.as_of)})


def with_age_and_recency(df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``age`` from ``birthdate`` and ``days_since_last_session`` from ``latest_session``."""
    recency_exprs = {
        "days_since_last_session": days_since("latest_session", settings.as_of)
    }
    return with_formulas(with_age(df, settings), recency_exprs)


def summarize_ages(users: DataFrame) -> DataFrame:
    """Return one row with the user count, the non-null age count and the mean age."""
    return users.selectExpr(
        "count(*) AS active_users",
        "count(age) AS users_with_age",
        "avg(age) AS mean_age",
    )


def build_feature_inputs(
    user_metrics: DataFrame, settings: Settings, *more_columns: str
) -> DataFrame:
    """Select the per-user features and the savings columns used to derive the bargain hunter indices."""
    savings_by_index = {index.name: index.savings for index in BARGAIN_HUNTER_INDICES}
    columns = [savings_by_index.get(feature, feature) for feature in FEATURES]
    return with_age_and_recency(user_metrics, settings).selectExpr(
        "user_id", *columns, *more_columns
    )


def feature_table(
    logs: BookingLogs, settings: Settings, *more_columns: str
) -> DataFrame:
    """Build the unscaled features for every active user, plus any requested profile or recency columns.

    The result is checkpointed so that models can make multiple passes over it without rescanning the logs.
    """
    inputs = build_feature_inputs(
        metrics.compute_user_metrics(logs, FEATURE_METRICS, settings),
        settings,
        *more_columns
    )
    return fit_transform_hunter_indices(inputs, *BARGAIN_HUNTER_INDICES).selectExpr(
        "user_id", *FEATURES, *more_columns
    )
