"""Jobs that select active users and compute their metrics.

A user is active if they are in ``users`` and have more than ``settings.session_threshold`` session
rows that start on or after ``settings.cutoff``. Metrics use all of an active user's rows, regardless of date.
"""

from pyspark.sql import DataFrame, SparkSession

from wayfolk.functions.formulas import cast_decimals_to_double
from wayfolk.operators import activity, extract, features, metrics, profiles, trips
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Warehouse


def user_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the booking logs into one row of demographics and metrics per active user."""
    return profiles.user_profile(Warehouse(spark, data_dir), settings)


def eligible_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the user IDs with enough recent sessions to be analysed, whether or not they have an account."""
    return activity.eligible_users(Warehouse(spark, data_dir).sessions, settings)


def activity_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    highest_threshold: int = 20,
) -> DataFrame:
    """Count the users, sessions and trips retained at each activity threshold."""
    tables = Warehouse(spark, data_dir)
    return activity.sweep_thresholds(
        tables.users, tables.sessions, settings, highest_threshold
    )


def wide_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join active users' sessions to their flights and hotels without dropping or duplicating rows."""
    tables = Warehouse(spark, data_dir)
    users = tables.users.select("user_id", "home_country")
    flights = tables.flights.selectExpr(
        "trip_id", "true AS flown", "destination", "checked_bags", "base_fare_usd"
    )
    hotels = tables.hotels.selectExpr(
        "trip_id", "true AS lodged", "hotel_name", "rooms", "hotel_per_room_usd"
    )
    wide_df = extract.wide_sessions(
        users, tables.sessions, flights, hotels, settings=settings
    ).selectExpr(
        "user_id",
        "session_id",
        "trip_id",
        "session_start",
        "cancellation",
        "home_country",
        "flown IS TRUE AS has_flight",
        "destination",
        "checked_bags",
        "base_fare_usd",
        "lodged IS TRUE AS has_hotel",
        "hotel_name",
        "rooms",
        "hotel_per_room_usd",
    )
    return cast_decimals_to_double(wide_df)


def user_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each active user's sessions, trips and clicks."""
    metrics_df = metrics.compute_user_metrics(
        Warehouse(spark, data_dir), metrics.VOLUME_METRICS, settings
    )
    return metrics_df.select(
        "user_id", "total_sessions", "total_trips", "total_clicks", "average_clicks"
    )


def user_bookings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each active user's booking counts, cancellation count and average checked bags."""
    metric_set = (
        metrics.BOOKING_METRICS | metrics.CANCELLATION_METRICS | metrics.LUGGAGE_METRICS
    )
    metrics_df = metrics.compute_user_metrics(
        Warehouse(spark, data_dir), metric_set, settings
    )
    return metrics_df.select(
        "user_id",
        *metrics.BOOKING_METRICS.totals,
        "total_cancellations",
        "average_checked_bags"
    )


def user_discounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the frequency and average size of the discounts offered to each active user."""
    metrics_df = metrics.compute_user_metrics(
        Warehouse(spark, data_dir), metrics.DISCOUNT_METRICS, settings
    )
    return metrics_df.select("user_id", *metrics.DISCOUNT_METRICS.derived)


def user_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each active user's total hotel and flight spend and average hotel savings in USD."""
    metric_set = (
        metrics.SPENDING_METRICS
        | metrics.PACKAGE_SPENDING_METRICS
        | metrics.HOTEL_SAVINGS_METRICS
    )
    return metrics.compute_user_metrics(
        Warehouse(spark, data_dir), metric_set, settings
    ).select(
        "user_id",
        "ads_hotel",
        "total_hotel_usd_spent",
        "total_flight_usd_spent",
        "total_usd_spent_both",
    )


def user_behaviour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive each active user's conversion, cancellation, preference, engagement and discount ratios."""
    metrics_df = metrics.compute_user_metrics(
        Warehouse(spark, data_dir), metrics.BEHAVIOUR_METRICS, settings
    )
    return metrics_df.select("user_id", *metrics.RATIO_METRICS.derived)


def user_hotel_hunter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Min-max scale hotel savings across active users and compute each user's hotel bargain hunter index."""
    index = profiles.HOTEL_HUNTER
    metrics_df = metrics.compute_user_metrics(
        Warehouse(spark, data_dir),
        metrics.DISCOUNT_METRICS | metrics.HOTEL_SAVINGS_METRICS,
        settings,
    )
    scored_df = profiles.fit_transform_hunter_indices(
        metrics_df.select("user_id", index.savings, index.share, index.depth), index
    )
    return scored_df.select("user_id", index.savings, index.scaled_savings, index.name)


def user_net_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the profile's spend, which double-counts cancelled trips, with actual net spend."""
    tables = Warehouse(spark, data_dir)
    return trips.compute_net_spend(
        tables.users, tables.sessions, tables.flights, tables.hotels, settings
    )


def trip_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking and cancellation sessions into one row per trip, with its status and price."""
    tables = Warehouse(spark, data_dir)
    return trips.trip_ledger(tables.sessions, tables.flights, tables.hotels)


def user_age_recency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active user's age and the number of days since their last session."""
    metrics_df = metrics.compute_user_metrics(
        Warehouse(spark, data_dir), metrics.RECENCY_METRICS, settings
    )
    age_recency_df = features.with_age_and_recency(metrics_df, settings)
    return age_recency_df.select(
        "user_id", "age", "latest_session", "days_since_last_session"
    )


def active_mean_age(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean age of all active users as a baseline for per-tribe ages."""
    tables = Warehouse(spark, data_dir)
    active_df = activity.active_users(tables.users, tables.sessions, settings)
    return features.summarize_ages(features.with_age(active_df, settings))
