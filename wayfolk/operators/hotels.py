"""Hotel location inference and recommendations.

The logs have no hotel coordinates, so a hotel's airport is inferred from trips that include both a
flight and a hotel. Hotels are identified by exact name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayfolk.functions.formulas import to_named_columns, with_formulas
from wayfolk.functions.geodesy import is_valid_coordinate
from wayfolk.operators.joins import lookup_join, hint_unique_keys
from wayfolk.operators.trips import HAS_TRIP, get_uncancelled_trips
from wayfolk.sources.schemas import DESTINATION_COORD_COLUMNS
from wayfolk.sources.scratch import materialize

_HAS_HOTEL_NAME = "hotel_name != ''"


def infer_hotel_locations(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return each hotel's most common arrival airport and its share of the stays that include a flight.

    Ties are broken by highest latitude, then highest longitude.
    """
    stays = (
        hotels.where(_HAS_HOTEL_NAME)
        .select("trip_id", "hotel_name")
        .join(hint_unique_keys(_select_valid_destinations(flights)), "trip_id")
    )
    per_airport = stays.groupBy("hotel_name", *DESTINATION_COORD_COLUMNS).agg(
        expr("count(*) AS arrivals")
    )
    agg_exprs = {
        "usual": f"max(struct(arrivals, {', '.join(DESTINATION_COORD_COLUMNS)}))",
        "stays": "sum(arrivals)",
    }
    per_hotel = (
        per_airport.groupBy("hotel_name")
        .agg(*to_named_columns(agg_exprs))
        .select("hotel_name", "usual.*", "stays")
    )
    lat, lon = DESTINATION_COORD_COLUMNS
    return per_hotel.selectExpr(
        "hotel_name",
        f"{lat} AS airport_lat",
        f"{lon} AS airport_lon",
        "stays",
        "arrivals / stays AS airport_share",
    )


def recommend_hotels(
    sessions: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    labels: DataFrame,
    top_n: int,
) -> DataFrame:
    """For each flight booked without a hotel, recommend the hotels most booked by the user's tribe at that airport.

    If the user has no tribe, or the tribe has no stays there, fall back to the hotels most booked by all users
    and set ``from_own_tribe`` to false. Cancelled trips are excluded from both rankings and recommendations.
    """
    flight_trips = get_uncancelled_trips(sessions).join(
        hint_unique_keys(_select_valid_destinations(flights)), "trip_id"
    )
    stays = hint_unique_keys(
        hotels.selectExpr("trip_id", "hotel_name", "true AS has_hotel")
    )
    trips = flight_trips.join(stays, "trip_id", "left")
    labelled_trips = materialize(
        lookup_join(
            trips,
            hint_unique_keys(labels),
            "user_id",
            "left",
            spread_by="trip_id",
            keys_from=sessions.where(HAS_TRIP),
        )
    )

    join_keys = ["cluster", *DESTINATION_COORD_COLUMNS]
    tribe_rankings = _rank_top_hotels(labelled_trips, join_keys, top_n)
    overall_rankings = _rank_top_hotels(
        labelled_trips, DESTINATION_COORD_COLUMNS, top_n
    )
    flight_only_trips = labelled_trips.where(
        "has_hotel IS NULL AND user_id IS NOT NULL"
    ).select("user_id", "trip_id", *join_keys)
    joined_trips = materialize(
        lookup_join(
            flight_only_trips, tribe_rankings, join_keys, "left", spread_by="trip_id"
        )
    )
    unmatched_trips = joined_trips.where("hotel_rank IS NULL").select(
        *flight_only_trips.columns
    )
    tribe_matches = joined_trips.where("hotel_rank IS NOT NULL").selectExpr(
        "*", "true AS from_own_tribe"
    )
    fallback_matches = lookup_join(
        unmatched_trips,
        overall_rankings,
        DESTINATION_COORD_COLUMNS,
        spread_by="trip_id",
    ).selectExpr("*", "false AS from_own_tribe")
    recommendations = tribe_matches.unionByName(fallback_matches)
    return recommendations.select(
        "user_id",
        "trip_id",
        "cluster",
        "hotel_rank",
        "hotel_name",
        "stays",
        "from_own_tribe",
    )


def _rank_top_hotels(
    trips: DataFrame, partition_columns: Sequence[str], top_n: int
) -> DataFrame:
    stay_counts = (
        trips.where(_HAS_HOTEL_NAME)
        .groupBy(*partition_columns, "hotel_name")
        .agg(expr("count(*) AS stays"))
    )
    # Spark applies the rank limit in each task before the shuffle, so airports with many hotels don't cause skew.
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_columns)} ORDER BY stays DESC, hotel_name)"
    return materialize(
        with_formulas(stay_counts, {"hotel_rank": rank_expr}).where(
            f"hotel_rank <= {top_n}"
        )
    )


def _select_valid_destinations(flights: DataFrame) -> DataFrame:
    return flights.where(is_valid_coordinate(DESTINATION_COORD_COLUMNS)).select(
        "trip_id", *DESTINATION_COORD_COLUMNS
    )
