"""Test user metrics against hand-calculated values on small datasets."""

from datetime import date, datetime

import pytest

from tests.comparing import index_by_key, rows
from tests.warehouses import make_active_user_sessions, session, write_warehouse
from wayfolk import Settings
from wayfolk.plans import features, geography, user_metrics

ONE_DEGREE_KM = 111.319490793


def test_active_users_require_more_than_seven_session_rows_since_cutoff(
    spark, tmp_path
):
    cutoff = datetime(2023, 1, 4)
    before_cutoff = datetime(2023, 1, 3, 23, 59, 59, 999999)
    sessions = [
        *make_active_user_sessions(1, 8, session_start=cutoff),
        *make_active_user_sessions(1, 3, session_start=before_cutoff),
        *make_active_user_sessions(2, 7),
        session(2, session_start=before_cutoff),
        session(2, session_start=None),
        *[session(3)] * 8,
        *make_active_user_sessions(99),
        *make_active_user_sessions(None),
    ]
    data = write_warehouse(
        tmp_path,
        users=[{"user_id": user_id} for user_id in (1, 2, 3)],
        sessions=sessions,
    )

    assert rows(user_metrics.eligible_users(spark, data)) == [(1, 8), (3, 8), (99, 8)]
    assert rows(user_metrics.user_volume(spark, data)) == [
        (1, 11, 0, None, None),
        (3, 8, 0, None, None),
    ]
    custom_settings = Settings(cutoff=date(2023, 1, 3), session_threshold=8)
    assert rows(user_metrics.eligible_users(spark, data, custom_settings)) == [(1, 11)]


@pytest.fixture(scope="module")
def travellers(tmp_path_factory):
    """Write a test warehouse with three users.

    User 1 books a package, cancels it twice and books a flight. User 2 books a hotel. User 3 only browses.
    """
    package = {"trip_id": "package", "flight_booked": True, "hotel_booked": True}
    hotel_offer = {"flight_discount": False, "hotel_discount": True}
    sessions = [
        session(
            1, **package, **hotel_offer, hotel_discount_amount="0.20", page_clicks=30
        ),
        *make_active_user_sessions(1, 2, **package, cancellation=True, page_clicks=10),
        session(
            1,
            trip_id="flight",
            flight_booked=True,
            hotel_booked=False,
            flight_discount=True,
            hotel_discount=False,
            flight_discount_amount="0.50",
            session_end=datetime(2023, 8, 30, 23, 59),
        ),
        session(
            1, flight_discount=True, hotel_discount=None, flight_discount_amount="0.10"
        ),
        session(
            1, flight_discount=True, hotel_discount=False, flight_discount_amount="0.00"
        ),
        *make_active_user_sessions(1, 4),
        session(
            2,
            trip_id="hotel",
            hotel_booked=True,
            **hotel_offer,
            hotel_discount_amount="0.10"
        ),
        *make_active_user_sessions(2, 7),
        *make_active_user_sessions(3),
    ]
    home_coords = {"home_airport_lat": 0.0, "home_airport_lon": 0.0}
    destination_coords = {
        "destination_airport_lat": 0.0,
        "destination_airport_lon": 1.0,
    }
    return write_warehouse(
        tmp_path_factory.mktemp("travellers"),
        users=[
            {"user_id": 1, "birthdate": date(1990, 9, 1), **home_coords},
            {"user_id": 2},
            {"user_id": 3},
        ],
        sessions=sessions,
        flights=[
            {
                "trip_id": "package",
                "base_fare_usd": "100.10",
                "checked_bags": 2,
                **destination_coords,
            },
            {"trip_id": "flight", "base_fare_usd": "80.00", "checked_bags": 0},
        ],
        hotels=[
            {"trip_id": "package", "hotel_per_room_usd": "50.00", "rooms": 2},
            {"trip_id": "hotel", "hotel_per_room_usd": "70.00", "rooms": 1},
        ],
    )


def test_user_profile_metrics(spark, travellers):
    expected = {
        "total_sessions": 10,
        "total_trips": 4,
        "total_cancellations": 1,
        "total_cancellation_rate": 0.25,
        "conversion_rate": 0.4,
        "prefers_flights": 0.25,
        "prefers_hotels": 0,
        "prefers_both": 0.75,
        "average_checked_bags": 1.5,
        "total_clicks": 50,
        "average_clicks": 50 / 3,
        "click_efficiency": 12.5,
        "average_flight_discount": 0.2,
        "average_hotel_discount": 0.2,
        "flight_discount_proportion": 0.1,
        "hotel_discount_proportion": 0.1,
        "both_discount_proportion": 0,
        "discount_responsiveness": 0.025,
        "total_flight_usd_spent": 380.3,
        "total_hotel_usd_spent": 300,
        "total_usd_spent": 680.3,
        "hotel_hunter_index": 0.02,
    }
    profile = index_by_key(user_metrics.user_profile(spark, travellers), "user_id")
    assert {name: profile[1][name] for name in expected} == pytest.approx(expected)
    assert profile[2]["hotel_hunter_index"] == 0

    defaults = dict.fromkeys(expected, 0) | {
        "total_sessions": 8,
        "total_clicks": None,
        "average_clicks": None,
    }
    assert {name: profile[3][name] for name in expected} == defaults
    assert (profile[3]["gender"], profile[3]["married"]) == ("", None)


def test_net_spend_excludes_cancelled_trips(spark, travellers):
    assert rows(user_metrics.user_net_spend(spark, travellers)) == [
        (1, 680.3, 280.1, 200.1, 80.0),
        (2, 70.0, 70.0, 0.0, 70.0),
        (3, 0.0, 0.0, 0.0, 0.0),
    ]


def test_ads_per_km_includes_discounts_on_flights_without_distance(spark, travellers):
    first_row, *other_rows = rows(geography.user_ads_per_km(spark, travellers))
    assert first_row == pytest.approx(
        (1, 40, 3 * ONE_DEGREE_KM, 40 / (3 * ONE_DEGREE_KM), 1)
    )
    assert other_rows == [(2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]


def test_age_uses_average_year_length(spark, travellers):
    assert rows(user_metrics.user_age_recency(spark, travellers))[0] == (
        1,
        32,
        date(2023, 8, 30),
        2,
    )
    backdated_settings = Settings(as_of=date(1990, 8, 31))
    assert rows(
        user_metrics.active_mean_age(spark, travellers, backdated_settings)
    ) == [(3, 1, -1.0)]


def test_single_user_features_scale_to_zero(spark, tmp_path):
    hotel_offer = {
        "hotel_discount": True,
        "flight_discount": False,
        "hotel_discount_amount": "0.10",
    }
    data = write_warehouse(
        tmp_path,
        users=[{"user_id": 1}],
        sessions=make_active_user_sessions(1, trip_id="stay", **hotel_offer),
        hotels=[{"trip_id": "stay", "hotel_per_room_usd": "10.00", "rooms": 1}],
    )
    assert rows(user_metrics.user_hotel_hunter(spark, data)) == [(1, 1.0, 0.0, 0.0)]
    assert rows(features.features_zscore(spark, data)) == [(1, *[0.0] * 16, None)]
