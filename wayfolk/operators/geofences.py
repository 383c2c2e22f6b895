"""Spatial join between travellers' destinations and partner sites' promotion geofences.

Points and geofences are equi-joined on grid cells in earth-centred Cartesian coordinates, so the poles
and the date line need no special handling. Each geofence uses the finest grid whose cells are at least
as wide as its diameter, so it overlaps at most eight cells regardless of size. The grid join generates
candidates with no false negatives, which are then filtered by geodesic distance.
"""

from pyspark.sql import DataFrame

from wayfolk.functions.formulas import double, with_formulas
from wayfolk.functions.geodesy import (
    EQUATOR_RADIUS_KM,
    LatLon,
    cartesian_km,
    is_valid_coordinate,
    with_geodesic_km,
)
from wayfolk.operators.joins import lookup_join, hint_unique_keys
from wayfolk.operators.trips import HAS_TRIP, IS_CANCELLING
from wayfolk.sizing import fits_broadcast
from wayfolk.sources.schemas import DESTINATION_COORD_COLUMNS, SITE_COORD_COLUMNS
from wayfolk.sources.scratch import materialize

# The widest cell fits a geofence that covers the whole earth.
CELL_WIDTHS_KM = (2, 8, 32, 128, 512, 2048, 8192, 32768)

_AXES = ("x", "y", "z")
_CELL_COLUMNS = ("cell_width", "cell_x", "cell_y", "cell_z")
_CELL_WIDTHS_SQL = f"array({', '.join(map(str, CELL_WIDTHS_KM))})"
_ROUNDING_MARGIN_KM = 1e-6


def find_covering_sites(
    points: DataFrame, coord_columns: LatLon, sites: DataFrame
) -> DataFrame:
    """For each distinct point, return the ``site_id`` and ``distance_km`` of every site whose geofence covers it."""
    distinct_points = (
        points.where(is_valid_coordinate(coord_columns))
        .select(*coord_columns)
        .distinct()
    )
    candidates = lookup_join(
        _assign_grid_cells(distinct_points, coord_columns),
        materialize(_explode_site_cells(sites)),
        _CELL_COLUMNS,
        spread_by="x",
    )
    euclidean_distance = "sqrt({})".format(
        " + ".join(f"pow({axis} - site_{axis}, 2D)" for axis in _AXES)
    )
    nearby = candidates.where(f"{euclidean_distance} <= reach_km").select(
        *coord_columns, "site_id", *SITE_COORD_COLUMNS, "radius_km"
    )
    matches = with_geodesic_km(nearby, coord_columns, SITE_COORD_COLUMNS).where(
        "distance_km <= radius_km"
    )
    return matches.select(*coord_columns, "site_id", "distance_km")


def offers(sessions: DataFrame, flights: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per traveller, uncancelled trip and site that covers the trip's destination."""
    coverage = materialize(
        find_covering_sites(flights, DESTINATION_COORD_COLUMNS, sites)
    )
    cancelled_trips = (
        sessions.where(f"{IS_CANCELLING} AND {HAS_TRIP}").select("trip_id").distinct()
    )
    uncancelled_flights = flights.select("trip_id", *DESTINATION_COORD_COLUMNS).join(
        cancelled_trips, "trip_id", "left_anti"
    )
    user_sessions = sessions.where("user_id IS NOT NULL").select(
        "session_id", "user_id", "trip_id"
    )
    flight_sessions = lookup_join(
        user_sessions,
        hint_unique_keys(uncancelled_flights),
        "trip_id",
        spread_by="session_id",
    )
    user_trips = flight_sessions.drop("session_id").distinct()
    if not fits_broadcast(coverage):
        # Materialize so that sampling for hot destination keys doesn't recompute the sessions join.
        user_trips = materialize(user_trips)
    matches = lookup_join(
        user_trips,
        coverage,
        DESTINATION_COORD_COLUMNS,
        spread_by="hash(user_id, trip_id)",
    )
    return matches.select("user_id", "trip_id", "site_id", "distance_km")


def _assign_grid_cells(points: DataFrame, coord_columns: LatLon) -> DataFrame:
    cartesian_points = with_formulas(
        points, dict(zip(_AXES, cartesian_km(coord_columns)))
    )
    exploded_points = cartesian_points.selectExpr(
        "*", f"explode({_CELL_WIDTHS_SQL}) AS cell_width"
    )
    return with_formulas(
        exploded_points,
        {f"cell_{axis}": f"floor({axis} / cell_width)" for axis in _AXES},
    )


def _explode_site_cells(sites: DataFrame) -> DataFrame:
    valid_sites = sites.where(
        f"{is_valid_coordinate(SITE_COORD_COLUMNS)} AND radius_km >= 0 AND radius_km < double('inf')"
    )
    geometry_exprs = {
        f"site_{axis}": position
        for axis, position in zip(_AXES, cartesian_km(SITE_COORD_COLUMNS))
    } | {
        "reach_km": f"least(radius_km, {double(2 * EQUATOR_RADIUS_KM)}) + {double(_ROUNDING_MARGIN_KM)}",
        "cell_width": f"array_min(filter({_CELL_WIDTHS_SQL}, width -> width >= 2 * reach_km))",
    }
    cells = with_formulas(
        valid_sites.select("site_id", *SITE_COORD_COLUMNS, "radius_km"), geometry_exprs
    )
    for axis in _AXES:
        first_cell, last_cell = (
            f"floor((site_{axis} {sign} reach_km) / cell_width)" for sign in "-+"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    return cells
