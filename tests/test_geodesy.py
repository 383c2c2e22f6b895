"""Test ellipsoidal geodesic distances against published values and numerical integration."""

import numpy as np
import pyarrow as pa
import pytest

from wayfolk.functions.geodesy import (
    EQUATOR_RADIUS_KM,
    FLATTENING,
    cartesian_km,
    great_circle_km,
    with_geodesic_km,
)

START, END = ("lat1", "lon1"), ("lat2", "lon2")
MILLIMETRE_IN_KM = 1e-6


def make_routes_df(spark, routes):
    columns = [pa.array(column, pa.float64()) for column in zip(*routes)]
    return spark.createDataFrame(pa.table(columns, names=[*START, *END]))


def compute_distances(spark, routes):
    return (
        with_geodesic_km(make_routes_df(spark, routes), START, END)
        .toArrow()["distance_km"]
        .to_pylist()
    )


def integrate_geodesics(latitude, azimuth, arc):
    """Compute the endpoints and lengths of geodesics starting at longitude 0 using Gauss-Legendre quadrature."""
    axis_ratio = 1 - FLATTENING
    reduced_lat = np.arctan(axis_ratio * np.tan(np.radians(latitude)))
    sin_alpha0 = np.sin(azimuth) * np.cos(reduced_lat)
    cos_alpha0 = np.hypot(np.cos(azimuth), np.sin(azimuth) * np.sin(reduced_lat))
    sigma1 = np.arctan2(np.sin(reduced_lat), np.cos(azimuth) * np.cos(reduced_lat))
    nodes, weights = np.polynomial.legendre.leggauss(24)
    sigma = sigma1[:, None] + arc[:, None] * (nodes + 1) / 2
    integrand = np.sqrt(
        1 + (axis_ratio**-2 - 1) * (cos_alpha0[:, None] * np.sin(sigma)) ** 2
    )
    length = EQUATOR_RADIUS_KM * axis_ratio * (integrand @ weights) * arc / 2
    lon_correction = (
        FLATTENING
        * sin_alpha0
        * (((1 + axis_ratio) / (1 + axis_ratio * integrand)) @ weights)
        * arc
        / 2
    )
    spherical_lon = np.arctan2(
        np.sin(arc) * np.sin(azimuth),
        np.cos(reduced_lat) * np.cos(arc)
        - np.sin(reduced_lat) * np.sin(arc) * np.cos(azimuth),
    )
    end_lat = np.arctan2(
        cos_alpha0 * np.sin(sigma1 + arc),
        axis_ratio * np.hypot(sin_alpha0, cos_alpha0 * np.cos(sigma1 + arc)),
    )
    return np.degrees(end_lat), np.degrees(spherical_lon - lon_correction), length


def test_matches_published_distances(spark):
    expected = {
        (0, 0, 0, 1): 111.319490793,
        (0, 0, 90, 0): 10001.965729313,
        (0, 0, 0, 180): 20003.931458625,
        (90, 0, -90, 77): 20003.931458625,
        (-30, 0, 29.9, 179.8): 19989.832827610,
        (-30.12345, 0, -30.12344, 0.00005): 0.004944208,
        (41.49008, -71.312796, 41.499498, -81.695391): 866.455432910,
    }
    assert compute_distances(spark, list(expected)) == pytest.approx(
        list(expected.values()), abs=MILLIMETRE_IN_KM
    )


def test_short_typical_and_near_antipodal_routes_have_millimetre_accuracy(spark):
    rng = np.random.default_rng(0)
    arc = np.concatenate(
        [
            10 ** rng.uniform(-8, -1, 1000),
            rng.uniform(0, np.pi, 2000),
            np.pi - 10 ** rng.uniform(-9, 0, 2000),
        ]
    )
    latitude = rng.uniform(-90, 90, len(arc)) * rng.choice(
        [1, 1, 1e-3, 1e-9, 0], len(arc)
    )
    azimuth = np.pi / 2 + rng.uniform(-np.pi, np.pi, len(arc)) * rng.choice(
        [1, 1, 1e-2, 1e-8], len(arc)
    )
    end_latitude, end_longitude, length = integrate_geodesics(latitude, azimuth, arc)
    routes = list(
        zip(latitude, np.full(len(arc), 170.0), end_latitude, 170 + end_longitude)
    )
    assert np.abs(compute_distances(spark, routes) - length).max() < MILLIMETRE_IN_KM


def test_distance_is_symmetric(spark):
    routes = np.random.default_rng(1).uniform(-1, 1, (500, 4)) * [90, 180, 90, 180]
    assert compute_distances(spark, routes) == compute_distances(
        spark, routes[:, [2, 3, 0, 1]]
    )


def test_coincident_points_have_zero_distance(spark):
    routes = [
        (0, 0, 0, 0),
        (12.3, 45.6, 12.3, 45.6),
        (-17, 180, -17, -180),
        (90, 10, 90, -70),
        (5, 370, 5, 10),
    ]
    assert compute_distances(spark, routes) == [0.0] * len(routes)


@pytest.mark.parametrize("unusable", [None, float("nan"), float("inf"), float("-inf")])
def test_missing_or_invalid_coordinate_returns_null(spark, unusable):
    routes = [
        [unusable if index == invalid_index else 10.0 + index for index in range(4)]
        for invalid_index in range(4)
    ]
    assert (
        compute_distances(spark, [*routes, (90.001, 0, 0, 0), (0, 0, -91, 0)])
        == [None] * 6
    )


def test_chord_is_lower_bound_and_great_circle_approximates_geodesic(spark):
    routes = np.random.default_rng(2).uniform(-1, 1, (500, 4)) * [90, 180, 90, 180]
    squared_chord_expr = " + ".join(
        f"pow({a} - {b}, 2)" for a, b in zip(cartesian_km(START), cartesian_km(END))
    )
    distances = with_geodesic_km(make_routes_df(spark, routes), START, END)
    comparison = distances.selectExpr(
        "distance_km", f"sqrt({squared_chord_expr})", great_circle_km(START, END)
    )
    for geodesic, chord, great_circle in comparison.collect():
        assert chord <= geodesic
        assert great_circle == pytest.approx(geodesic, rel=0.006)
