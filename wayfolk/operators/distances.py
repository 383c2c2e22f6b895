"""Flight distances from users' home airports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayfolk.functions.formulas import to_named_columns
from wayfolk.functions.geodesy import (
    great_circle_km,
    is_valid_coordinate,
    with_geodesic_km,
)
from wayfolk.operators.hot_keys import Probe
from wayfolk.operators.joins import lookup_join, hint_unique_keys
from wayfolk.operators.trips import HAS_TRIP, join_trip_sessions
from wayfolk.sources.schemas import DESTINATION_COORD_COLUMNS, HOME_COORD_COLUMNS

BAND_KM = 1000


def with_flight_distance(df: DataFrame) -> DataFrame:
    """Add ``distance_km``, the geodesic distance between the home and destination airports."""
    return with_geodesic_km(df, HOME_COORD_COLUMNS, DESTINATION_COORD_COLUMNS)


def with_home_airport(sessions: DataFrame, users: DataFrame, probe: Probe) -> DataFrame:
    """Add the user's home airport coordinates to each session, or null for an unknown user."""
    home_airports = hint_unique_keys(users.select("user_id", *HOME_COORD_COLUMNS))
    return lookup_join(
        sessions,
        home_airports,
        "user_id",
        "left",
        spread_by="session_id",
        keys_from=probe,
    )


def routes(users: DataFrame, sessions: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the trip count and distance of every route flown by a known user."""
    trip_sessions = sessions.where(HAS_TRIP).select("session_id", "user_id", "trip_id")
    probe = Probe(trip_sessions, shared=True)
    flight_sessions = join_trip_sessions(
        trip_sessions,
        flights.select("trip_id", *DESTINATION_COORD_COLUMNS),
        keys_from=probe,
    )
    sessions_with_coords = with_home_airport(
        flight_sessions.where(is_valid_coordinate(DESTINATION_COORD_COLUMNS)),
        users,
        probe,
    ).where(is_valid_coordinate(HOME_COORD_COLUMNS))
    return with_flight_distance(
        sessions_with_coords.groupBy(
            *HOME_COORD_COLUMNS, *DESTINATION_COORD_COLUMNS
        ).agg(expr("count(DISTINCT trip_id) AS trips"))
    )


def sphere_error_by_band(routes_df: DataFrame) -> DataFrame:
    """Summarize the error of great-circle distances against geodesic distances, per 1,000 km band."""
    errors = routes_df.where("distance_km > 0").selectExpr(
        f"int(floor(distance_km / {BAND_KM}) * {BAND_KM}) AS band_km",
        f"abs(distance_km - {great_circle_km(HOME_COORD_COLUMNS, DESTINATION_COORD_COLUMNS)}) AS error_km",
        "distance_km",
        "trips",
    )
    agg_exprs = {
        "routes": "count(*)",
        "trips": "sum(trips)",
        "mean_error_km": "avg(error_km)",
        "max_error_km": "max(error_km)",
        "max_relative_error": "max(error_km / distance_km)",
    }
    return errors.groupBy("band_km").agg(*to_named_columns(agg_exprs))
