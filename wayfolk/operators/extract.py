"""Denormalized extract of active users' sessions, joined with user, flight and hotel data."""

from pyspark.sql import DataFrame

from wayfolk.functions.dates import seconds_between
from wayfolk.operators.activity import active_users
from wayfolk.operators.hot_keys import Probe
from wayfolk.operators.joins import lookup_join, hint_unique_keys
from wayfolk.operators.ordering import with_row_number
from wayfolk.settings import Settings

# Each entry is (output column, data type, source expression, default for nulls).
_COLUMN_SPECS = (
    ("user_id", "bigint", "user_id", None),
    ("trip_id", "string", "trip_id", "''"),
    ("birthdate", "date", "birthdate", None),
    ("gender", "string", "gender", "''"),
    ("married", "boolean", "married", None),
    ("has_children", "boolean", "has_children", None),
    ("home_country", "string", "home_country", "''"),
    ("home_city", "string", "home_city", "''"),
    ("sign_up_date", "date", "sign_up_date", None),
    ("f_discount", "boolean", "flight_discount", None),
    ("h_discount", "boolean", "hotel_discount", None),
    ("fd_amount", "double", "flight_discount_amount", "0"),
    ("hd_amount", "double", "hotel_discount_amount", "0"),
    ("f_booked", "boolean", "flight_booked", None),
    ("h_booked", "boolean", "hotel_booked", None),
    ("s_timestamp", "timestamp_ntz", "session_end", None),
    ("cancelled", "boolean", "cancellation", None),
    ("page_clicks", "int", "page_clicks", "0"),
    ("h_hotel", "string", "hotel_name", "''"),
    ("h_rooms", "int", "rooms", None),
    ("h_timespent", "bigint", seconds_between("check_in_time", "check_out_time"), None),
    ("hotel_per_room_usd", "double", "hotel_per_room_usd", None),
    ("f_destination", "string", "destination", "''"),
    ("f_return_booked", "boolean", "return_flight_booked", None),
    ("f_timespent", "bigint", seconds_between("departure_time", "return_time"), None),
    ("f_checked_bags", "int", "checked_bags", None),
    ("home_airport_lat", "double", "home_airport_lat", None),
    ("home_airport_lon", "double", "home_airport_lon", None),
    ("destination_airport_lat", "double", "destination_airport_lat", None),
    ("destination_airport_lon", "double", "destination_airport_lon", None),
    ("base_fare_usd", "double", "base_fare_usd", "0"),
)
EXTRACT_SCHEMA = {name: data_type for name, data_type, _, _ in _COLUMN_SPECS}
EXTRACT_ORDER = ("user_id", "session_id")


def wide_sessions(
    users: DataFrame, sessions: DataFrame, *trip_tables: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per session row of an active user, joined with the user and trip table columns.

    Sessions are scanned to count activity, to sample for hot keys, and once for the joins. Sessions with a null
    ``trip_id`` are salted in the trip join like any other hot key.
    """
    probe = Probe(sessions.select("session_id", "user_id", "trip_id"), shared=True)
    user_lookup = hint_unique_keys(active_users(users, sessions, settings))
    active_user_sessions = lookup_join(
        sessions, user_lookup, "user_id", spread_by="session_id", keys_from=probe
    )
    trip_lookups = [hint_unique_keys(table) for table in trip_tables]
    return lookup_join(
        active_user_sessions,
        trip_lookups,
        "trip_id",
        "left",
        spread_by="session_id",
        keys_from=probe,
    )


def session_extract(wide_df: DataFrame) -> DataFrame:
    """Select and cast the extract columns, keeping ``session_id`` to order each user's rows."""
    columns = [
        f"CAST({source if default is None else f'coalesce({source}, {default})'} AS {data_type}) AS {name}"
        for name, data_type, source, default in _COLUMN_SPECS
    ]
    return wide_df.selectExpr(*columns, "session_id")


def paginate(extract: DataFrame, page_size: int) -> DataFrame:
    """Add ``row_no`` and ``page_no``. All pages come from one sort, so they neither overlap nor skip rows."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    numbered = with_row_number(extract, EXTRACT_ORDER, "row_no")
    return numbered.selectExpr("*", f"(row_no - 1) DIV {page_size} + 1 AS page_no")
