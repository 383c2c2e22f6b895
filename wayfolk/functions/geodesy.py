"""Geodesic distances on the WGS-84 ellipsoid, using built-in Spark functions.

A geodesic on the ellipsoid maps to a great circle on Bessel's auxiliary sphere and is determined by
its initial azimuth (Karney, "Algorithms for geodesics", 2013). Starting from the endpoint farther
from the equator, the longitude difference increases monotonically with that azimuth. The steps are:

1. Estimate the azimuth. Three fixed-point iterations are enough for typical routes. For nearly
   antipodal endpoints, where the iteration diverges, use bisection, which always converges.
2. Compute the path length as a truncated series in the integrals of even powers of sin(latitude).
3. Correct for the small longitude residual. Moving the endpoint along its parallel changes the
   length by a known first-order term, which is subtracted. The remaining error is quadratic in the
   azimuth error, and below a millimetre.
"""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame

from wayfolk.functions.formulas import double, with_formulas, with_columns_no_pushdown

LatLon = tuple[str, str]
"""The names of a latitude and a longitude column, in degrees."""

# WGS-84 ellipsoid parameters, and the radius of the usual spherical approximation.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
MEAN_RADIUS_KM = 6371.0

_POLAR_RADIUS_KM = EQUATOR_RADIUS_KM * (1 - FLATTENING)
_ECCENTRICITY_SQ = FLATTENING * (2 - FLATTENING)
_SECOND_ECCENTRICITY_SQ = _ECCENTRICITY_SQ / (1 - _ECCENTRICITY_SQ)
_LONGITUDE_CORRECTION_FACTOR = (1 - FLATTENING) / (2 - FLATTENING)

# Taylor coefficients, in sin(reduced latitude) ** 2, of the length and the longitude correction per unit of arc.
_LENGTH_SERIES = (
    1,
    _SECOND_ECCENTRICITY_SQ / 2,
    -(_SECOND_ECCENTRICITY_SQ**2) / 8,
    _SECOND_ECCENTRICITY_SQ**3 / 16,
    -5 * _SECOND_ECCENTRICITY_SQ**4 / 128,
)
_LONGITUDE_CORRECTION_SERIES = (
    1,
    -_LONGITUDE_CORRECTION_FACTOR * _SECOND_ECCENTRICITY_SQ / 2,
    (_LONGITUDE_CORRECTION_FACTOR + 2 * _LONGITUDE_CORRECTION_FACTOR**2)
    * _SECOND_ECCENTRICITY_SQ**2
    / 8,
)

_BISECTION_STEPS = 26
_NEARLY_ANTIPODAL_COSINE = math.cos(math.radians(170))

# Successive estimates of the longitude difference between the endpoints on the auxiliary sphere.
_SPHERE_LONGITUDE_COLUMNS = ("_span", "_turn1", "_turn2", "_turn3")
_HEADING_COLUMNS = ("_clairaut", "_north1", "_north2")
_INITIAL_MOMENT_COLUMNS = ("_moment0", "_moment1")


def is_valid_coordinate(point: LatLon) -> str:
    """Return a predicate that is true for a latitude in [-90, 90] with a finite longitude, otherwise false or null."""
    lat, lon = point
    return f"(abs({lat}) <= 90D AND abs({lon}) < double('inf'))"


def with_geodesic_km(
    df: DataFrame, start: LatLon, end: LatLon, output_col: str = "distance_km"
) -> DataFrame:
    """Add the geodesic distance in km between two points, or null if either has invalid coordinates.

    The distance is exactly 0 for identical points and exactly symmetric.
    """
    # Each step is a separate projection, so later steps reuse its values without recomputing them.
    steps = [
        _canonicalize_route(start, end),
        _reduced_latitudes(),
        *(
            {next_col: _next_sphere_longitude(prev_col)}
            for prev_col, next_col in pairwise(_SPHERE_LONGITUDE_COLUMNS)
        ),
        {
            "_azimuth": f"if({_is_nearly_antipodal()}, {_bisected_azimuth()}, {_azimuth_from_sphere_longitude(_SPHERE_LONGITUDE_COLUMNS[-1])})"
        },
        dict(zip(_HEADING_COLUMNS, _heading_terms("_azimuth"))),
        dict(zip(_INITIAL_MOMENT_COLUMNS, _initial_moments(*_HEADING_COLUMNS))),
    ]
    distance_df = with_columns_no_pushdown(
        reduce(with_formulas, steps, df), {output_col: _corrected_length()}
    )
    return distance_df.selectExpr(*df.columns, output_col)


def great_circle_km(
    start: LatLon, end: LatLon, radius_km: float = MEAN_RADIUS_KM
) -> str:
    """Return the great-circle distance, using a formula that is numerically stable for nearby and antipodal points."""
    lat1 = f"radians({start[0]})"
    lat2 = f"radians({end[0]})"
    delta_lon = _longitude_difference(start, end)
    east = f"cos({lat2}) * sin({delta_lon})"
    north = f"cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon})"
    cos_angle = (
        f"sin({lat1}) * sin({lat2}) + cos({lat1}) * cos({lat2}) * cos({delta_lon})"
    )
    return f"{double(radius_km)} * atan2(hypot({east}, {north}), {cos_angle})"


def cartesian_km(point: LatLon) -> tuple[str, str, str]:
    """Return Earth-centred (ECEF) x, y and z. Euclidean distance between points never exceeds geodesic distance."""
    lat = f"radians({point[0]})"
    lon = f"radians({point[1]} % 360)"
    prime_vertical_radius = f"{double(EQUATOR_RADIUS_KM)} / sqrt(1 - {double(_ECCENTRICITY_SQ)} * sin({lat}) * sin({lat}))"
    return (
        f"{prime_vertical_radius} * cos({lat}) * cos({lon})",
        f"{prime_vertical_radius} * cos({lat}) * sin({lon})",
        f"{prime_vertical_radius} * {double(1 - _ECCENTRICITY_SQ)} * sin({lat})",
    )


def _longitude_difference(start: LatLon, end: LatLon) -> str:
    return f"radians(180D - abs(abs({end[1]} - {start[1]}) % 360D - 180D))"


def _canonicalize_route(start: LatLon, end: LatLon) -> dict[str, str]:
    """Reflect the route so that it starts at the endpoint farther from the equator.

    ``_near`` is positive when the endpoints are on opposite sides of the equator. ``_far`` is null
    for invalid coordinates, and the null propagates through all later steps.
    """
    lat1, lat2 = start[0], end[0]
    return {
        "_far": f"CASE WHEN {is_valid_coordinate(start)} AND {is_valid_coordinate(end)} THEN greatest(abs({lat1}), abs({lat2})) END",
        "_near": f"-sign({lat1}) * sign({lat2}) * least(abs({lat1}), abs({lat2}))",
        "_span": _longitude_difference(start, end),
    }


def _reduced_latitudes() -> dict[str, str]:
    far_lat, near_lat = (
        f"atan({double(1 - FLATTENING)} * tan(radians({latitude})))"
        for latitude in ("_far", "_near")
    )
    return {
        "_sin1": f"sin({far_lat})",
        "_cos1": f"cos({far_lat})",
        "_sin2": f"sin({near_lat})",
        "_cos2": f"cos({near_lat})",
        "_widening": f"abs(sin({far_lat} - {near_lat}) * sin({far_lat} + {near_lat}))",
    }


def _central_angle_cosine(sphere_lon: str) -> str:
    return f"(_cos1 * _cos2 * cos({sphere_lon}) - _sin1 * _sin2)"


def _is_nearly_antipodal() -> str:
    return f"{_central_angle_cosine('_span')} < {double(_NEARLY_ANTIPODAL_COSINE)}"


def _next_sphere_longitude(sphere_lon: str) -> str:
    # Scale the cosine so that it stays in the domain of acos despite rounding, and the arc's sine is nonzero.
    cos_angle = f"({_central_angle_cosine(sphere_lon)} * {double(1 - 1e-15)})"
    return f"_span + {double(FLATTENING)} * _cos1 * _cos2 * sin({sphere_lon}) * acos({cos_angle}) / sqrt(1D - pow({cos_angle}, 2D))"


def _azimuth_from_sphere_longitude(sphere_lon: str) -> str:
    """Return the initial azimuth, measured from the direction toward the equator."""
    return f"atan2(_cos2 * sin({sphere_lon}), _cos1 * _sin2 + _sin1 * _cos2 * cos({sphere_lon}))"


def _bisected_azimuth() -> str:
    heading = _heading_terms("_guess")
    delta_lon = _ellipsoid_longitude_difference(*heading, _initial_moments(*heading))
    return f"""
        aggregate(
            sequence(2, {_BISECTION_STEPS + 1}),
            pi() / 2D,
            (_guess, _halving) -> _guess + sign(_span - {delta_lon}) * pi() / pow(2D, _halving))
    """


def _corrected_length() -> str:
    moments = list(_INITIAL_MOMENT_COLUMNS)
    while len(moments) < len(_LENGTH_SERIES):
        moments.append(_next_moment(len(moments), moments[-1], *_HEADING_COLUMNS))
    length = f"{double(_POLAR_RADIUS_KM)} * {_sum_series(_LENGTH_SERIES, moments)}"
    correction = f"{double(EQUATOR_RADIUS_KM)} * _clairaut * ({_ellipsoid_longitude_difference(*_HEADING_COLUMNS, moments)} - _span)"
    return f"if(_far = -_near AND (_span = 0D OR _far = 90D), 0D, abs({length} - {correction}))"


def _heading_terms(azimuth: str) -> tuple[str, str, str]:
    """Return Clairaut's constant, and cos(reduced latitude) * cos(azimuth) at both endpoints."""
    north = f"(_cos1 * cos({azimuth}))"
    return (
        f"(_cos1 * abs(sin({azimuth})))",
        north,
        f"sqrt(pow({north}, 2D) + _widening)",
    )


def _initial_moments(clairaut: str, north1: str, north2: str) -> list[str]:
    arc = f"(atan2(_sin1, {north1}) + atan2(_sin2, {north2}))"
    return [arc, _next_moment(1, arc, clairaut, north1, north2)]


def _next_moment(
    order: int, prev_moment: str, clairaut: str, north1: str, north2: str
) -> str:
    """Integrate sin(reduced latitude) ** (2 * order) along the arc, using the reduction formula."""
    odd_power = 2 * order - 1
    boundary_terms = (
        f"{'_sin1 * ' * odd_power}{north1} + {'_sin2 * ' * odd_power}{north2}"
    )
    return f"(({odd_power}D * (1D - pow({clairaut}, 2D)) * {prev_moment} - ({boundary_terms})) * {double(1 / (2 * order))})"


def _ellipsoid_longitude_difference(
    clairaut: str, north1: str, north2: str, moments: list[str]
) -> str:
    sphere_lon = (
        f"atan2({clairaut} * _sin1, {north1}) + atan2({clairaut} * _sin2, {north2})"
    )
    return f"({sphere_lon} - {double(FLATTENING)} * {clairaut} * {_sum_series(_LONGITUDE_CORRECTION_SERIES, moments)})"


def _sum_series(coefficients: tuple[float, ...], moments: list[str]) -> str:
    return "({})".format(
        " + ".join(
            f"{double(factor)} * {moment}"
            for factor, moment in zip(coefficients, moments)
        )
    )
