"""Geospatial jobs. All distances are geodesic distances on the WGS-84 ellipsoid, in kilometres."""

from pyspark.sql import DataFrame, SparkSession

from wayfolk.operators import distances, extract, geofences, hotels, metrics
from wayfolk.operators.scaling import Scaler
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Warehouse
from wayfolk.sources.schemas import DESTINATION_COORD_COLUMNS, HOME_COORD_COLUMNS
from wayfolk.sources.scratch import checkpoint


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and trip count of each route flown from a home airport to a destination."""
    tables = Warehouse(spark, data_dir)
    return distances.routes(tables.users, tables.sessions, tables.flights)


def session_distances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the flight distance for each session of an active user, or null if it has no flight."""
    tables = Warehouse(spark, data_dir)
    origins = tables.users.select("user_id", *HOME_COORD_COLUMNS)
    destinations = tables.flights.select("trip_id", *DESTINATION_COORD_COLUMNS)
    wide_df = extract.wide_sessions(
        origins, tables.sessions, destinations, settings=settings
    )
    return distances.with_flight_distance(wide_df).select(
        "user_id", "session_id", "trip_id", "distance_km"
    )


def user_ads_per_km(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each active user's flight discount in USD per kilometre, raw and min-max scaled across active users."""
    user_metrics = metrics.compute_user_metrics(
        Warehouse(spark, data_dir), metrics.FLIGHT_SAVINGS_METRICS, settings
    )
    savings = checkpoint(
        user_metrics.select("user_id", *metrics.FLIGHT_SAVINGS_METRICS.derived)
    )
    return Scaler.fit(savings, ["ads_per_km"]).with_min_max(savings)


def sphere_distance_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the spherical Earth approximation on flown routes, by distance band."""
    return distances.sphere_error_by_band(route_distances(spark, data_dir))


def geofenced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match travellers to the partner sites whose geofence contains their destination airport."""
    tables = Warehouse(spark, data_dir)
    return geofences.offers(tables.sessions, tables.flights, tables.partner_sites)


def hotel_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each hotel's location from its guests' most common destination airport, as hotels have no coordinates."""
    tables = Warehouse(spark, data_dir)
    return hotels.infer_hotel_locations(tables.flights, tables.hotels)


def hotel_recommendations(
    spark: SparkSession, data_dir: str, per_trip: int = 3
) -> DataFrame:
    """Recommend destination hotels for flight-only trips by tribe popularity, falling back to overall popularity."""
    tables = Warehouse(spark, data_dir)
    return hotels.recommend_hotels(
        tables.sessions, tables.flights, tables.hotels, tables.tribe_labels, per_trip
    )
