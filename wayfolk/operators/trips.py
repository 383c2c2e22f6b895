"""Join sessions to flights and hotels, and derive trip prices and cancellation status."""

from pyspark.sql import DataFrame

from wayfolk.functions.dates import seconds_between
from wayfolk.functions.formulas import to_named_columns
from wayfolk.functions.money import cents_to_dollars, to_hundredths, total_dollars
from wayfolk.operators.activity import active_users
from wayfolk.operators.hot_keys import Probe
from wayfolk.operators.joins import skew_join, lookup_join, hint_unique_keys
from wayfolk.settings import Settings
from wayfolk.sizing import fits_broadcast
from wayfolk.sources.schemas import DESTINATION_COORD_COLUMNS

HAS_TRIP = "(trip_id IS NOT NULL)"
# A null cancellation flag is treated as not cancelled.
IS_CANCELLING = "(cancellation IS TRUE)"
IS_BOOKING = "(trip_id IS NOT NULL AND cancellation IS NOT TRUE)"

# Undiscounted prices in cents. FARE and HOTEL_COST are null if any of their inputs is null.
FARE = to_hundredths("base_fare_usd")
HOTEL_COST = f"({to_hundredths('hotel_per_room_usd')} * rooms)"
TRIP_PRICE = f"(coalesce({FARE}, 0D) + coalesce({HOTEL_COST}, 0D))"


def select_flight_facts(flights: DataFrame) -> DataFrame:
    """Select the flight columns needed for metrics."""
    return flights.select(
        "trip_id", "base_fare_usd", "checked_bags", *DESTINATION_COORD_COLUMNS
    )


def select_fares(flights: DataFrame) -> DataFrame:
    """Select the flight columns needed for pricing."""
    return flights.select("trip_id", "base_fare_usd")


def select_hotel_facts(hotels: DataFrame) -> DataFrame:
    """Select the hotel columns needed for metrics."""
    return hotels.select("trip_id", "hotel_per_room_usd", "rooms")


def join_trip_sessions(
    sessions: DataFrame, *tables: DataFrame, keys_from: DataFrame | Probe | None = None
) -> DataFrame:
    """Left-join the sessions that have a ``trip_id`` to ``tables`` (flights, hotels or both)."""
    key_source = None if keys_from is None else keys_from.where(HAS_TRIP)
    lookup_tables = [hint_unique_keys(table) for table in tables]
    return lookup_join(
        sessions.where(HAS_TRIP),
        lookup_tables,
        "trip_id",
        "left",
        spread_by="session_id",
        keys_from=key_source,
    )


def with_trip_details(
    sessions: DataFrame, *tables: DataFrame, keys_from: DataFrame | Probe | None = None
) -> DataFrame:
    """Left-join all sessions to their trip details. Sessions without a trip, the majority, bypass the shuffle.

    If ``sessions`` is a join result, pass its source as ``keys_from`` so hot key detection doesn't recompute that join.
    """
    if all(fits_broadcast(table) for table in tables):
        return lookup_join(sessions, tables, "trip_id", "left", spread_by="session_id")
    browsing_sessions = sessions.where("trip_id IS NULL")
    return join_trip_sessions(sessions, *tables, keys_from=keys_from).unionByName(
        browsing_sessions, allowMissingColumns=True
    )


def join_trip_prices(
    sessions: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    keys_from: DataFrame | Probe | None = None,
) -> DataFrame:
    """Return the sessions that have a ``trip_id``, with the undiscounted trip price as ``trip_cents``.

    Unless there are hot keys, the result is partitioned by ``trip_id``, so grouping by trip needs no extra shuffle.
    """
    priced_sessions = join_trip_sessions(
        sessions, select_fares(flights), select_hotel_facts(hotels), keys_from=keys_from
    )
    return priced_sessions.selectExpr(*sessions.columns, f"{TRIP_PRICE} AS trip_cents")


def trip_ledger(
    sessions: DataFrame, flights: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Return one row per trip in ``sessions``, with its user, booking and cancellation times, and prices."""
    agg_exprs = {
        "user_id": "min(user_id)",
        "booked_at": f"min(session_start) FILTER (WHERE NOT {IS_CANCELLING})",
        "cancelled_at": f"min(session_start) FILTER (WHERE {IS_CANCELLING})",
        "cancelled": f"bool_or({IS_CANCELLING})",
    }
    trips = (
        sessions.where(HAS_TRIP).groupBy("trip_id").agg(*to_named_columns(agg_exprs))
    )
    return (
        trips.join(hint_unique_keys(select_fares(flights)), "trip_id", "left")
        .join(hint_unique_keys(select_hotel_facts(hotels)), "trip_id", "left")
        .selectExpr(
            "trip_id",
            *agg_exprs,
            f"{cents_to_dollars(FARE)} AS flight_usd",
            f"{cents_to_dollars(HOTEL_COST)} AS hotel_usd",
        )
    )


def compute_net_spend(
    users: DataFrame,
    sessions: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute each active user's reported (per session row), booked (per trip), cancelled and net spend."""
    trip_exprs = {
        "logged": "sum(trip_cents)",
        "price": "max(trip_cents)",
        "called_off": f"bool_or({IS_CANCELLING})",
    }
    spend_exprs = {
        "reported": "sum(logged)",
        "booked": "sum(price)",
        "cancelled": "sum(price) FILTER (WHERE called_off)",
        "net": "sum(price) FILTER (WHERE NOT called_off)",
    }
    session_facts = sessions.select("session_id", "user_id", "trip_id", "cancellation")
    user_trips = (
        join_trip_prices(session_facts, flights, hotels)
        .groupBy("user_id", "trip_id")
        .agg(*to_named_columns(trip_exprs))
    )
    user_spend = user_trips.groupBy("user_id").agg(*to_named_columns(spend_exprs))
    active_user_spend = active_users(users, sessions, settings).join(
        user_spend, "user_id", "left"
    )
    return active_user_spend.select(
        "user_id",
        *to_named_columns({f"{name}_usd": total_dollars(name) for name in spend_exprs}),
    )


def cancelled_trips(sessions: DataFrame) -> DataFrame:
    """Return each user's distinct cancelled trips."""
    cancellations = sessions.where(
        f"{IS_CANCELLING} AND {HAS_TRIP} AND user_id IS NOT NULL"
    )
    return cancellations.select("user_id", "trip_id").distinct()


def get_uncancelled_trips(sessions: DataFrame) -> DataFrame:
    """Return one row per trip that was never cancelled, with the smallest ``user_id`` among its sessions."""
    agg_exprs = {"user_id": "min(user_id)", "cancelled": f"bool_or({IS_CANCELLING})"}
    return (
        sessions.where(HAS_TRIP)
        .groupBy("trip_id")
        .agg(*to_named_columns(agg_exprs))
        .where("NOT cancelled")
        .drop("cancelled")
    )


def match_cancellations(
    booking_sessions: DataFrame, cancellation_sessions: DataFrame, within_days: int
) -> DataFrame:
    """Join each booking to every cancellation of the same trip that starts up to ``within_days`` days later.

    The range join uses time buckets of that length. A cancellation is compared only with bookings in its own
    bucket and the previous one, so a hot ``trip_id`` doesn't pair sessions that are far apart in time.
    """
    time_bucket = f"floor(unix_date(date(session_start)) / {max(within_days, 1)})"
    bookings = booking_sessions.where(IS_BOOKING).selectExpr(
        "session_id AS booking_session_id",
        "trip_id",
        "user_id",
        "session_start AS booked_at",
        f"{time_bucket} AS span",
    )
    cancellations = cancellation_sessions.where(IS_CANCELLING).selectExpr(
        "session_id AS cancel_session_id",
        "trip_id",
        "session_start AS cancelled_at",
        f"explode(array({time_bucket}, {time_bucket} - 1)) AS span",
    )
    candidates = skew_join(
        bookings,
        cancellations,
        ["trip_id", "span"],
        ("booking_session_id", "cancel_session_id"),
    )
    return candidates.where(
        f"cancelled_at BETWEEN booked_at AND booked_at + INTERVAL {within_days} DAYS"
    ).selectExpr(
        "booking_session_id",
        "cancel_session_id",
        "trip_id",
        "user_id",
        f"{seconds_between('booked_at', 'cancelled_at')} AS seconds_to_cancel",
    )
