"""Tests for hotel recommendations, peak seasons and perk grant impact against hand-calculated results."""

from datetime import date, datetime, timedelta

from tests.comparing import rows
from tests.warehouses import session, write_warehouse
from wayfolk.plans import engagement, geography

NORTHERN_DESTINATION = {
    "destination_airport_lat": 60.0,
    "destination_airport_lon": 10.0,
}
SOUTHERN_DESTINATION = {
    "destination_airport_lat": -30.0,
    "destination_airport_lon": 20.0,
}


def test_hotels_are_located_by_most_frequent_airport_and_recommended_by_tribe(
    spark, tmp_path
):
    # Each trip is (user_id, airport, hotel). The second-to-last trip is cancelled, and user 4 has no tribe.
    trips = [
        (1, NORTHERN_DESTINATION, "Aurora"),
        (1, NORTHERN_DESTINATION, "Birch"),
        (1, NORTHERN_DESTINATION, "Birch"),
        (1, SOUTHERN_DESTINATION, "Birch"),
        (2, NORTHERN_DESTINATION, "Cedar"),
        (3, NORTHERN_DESTINATION, None),
        (4, NORTHERN_DESTINATION, None),
        (1, NORTHERN_DESTINATION, "Birch"),
        (2, SOUTHERN_DESTINATION, None),
    ]
    data_dir = write_warehouse(
        tmp_path,
        sessions=[
            session(user_id, trip_id=str(n)) for n, (user_id, _, _) in enumerate(trips)
        ]
        + [session(1, trip_id="7", cancellation=True)],
        flights=[
            {"trip_id": str(n)} | airport for n, (_, airport, _) in enumerate(trips)
        ],
        hotels=[
            {"trip_id": str(n), "hotel_name": hotel}
            for n, (_, _, hotel) in enumerate(trips)
            if hotel
        ],
        tribe_labels=[
            {"user_id": user_id, "cluster": user_id % 2} for user_id in (1, 2, 3)
        ],
    )
    assert rows(geography.hotel_locations(spark, data_dir)) == [
        ("Aurora", 60, 10, 1, 1),
        ("Birch", 60, 10, 4, 0.75),
        ("Cedar", 60, 10, 1, 1),
    ]
    assert rows(geography.hotel_recommendations(spark, data_dir)) == [
        (2, "8", 0, 1, "Birch", 1, False),
        (3, "5", 1, 1, "Birch", 2, True),
        (3, "5", 1, 2, "Aurora", 1, True),
        (4, "6", None, 1, "Birch", 2, False),
        (4, "6", None, 2, "Aurora", 1, False),
        (4, "6", None, 3, "Cedar", 1, False),
    ]


def test_trip_month_uses_earlier_of_departure_and_check_in(spark, tmp_path):
    july = datetime(2023, 7, 1)
    data_dir = write_warehouse(
        tmp_path,
        sessions=[session(1, trip_id=trip_id) for trip_id in "aabcd"],
        flights=[
            {"trip_id": trip_id, "departure_time": july, "base_fare_usd": "100.00"}
            for trip_id in "abcd"
        ],
        hotels=[
            {
                "trip_id": "d",
                "check_in_time": july - timedelta(hours=1),
                "hotel_per_room_usd": "5.00",
                "rooms": 2,
            }
        ],
        tribe_labels=[{"user_id": 1, "cluster": 0}],
    )
    assert rows(engagement.tribe_peak_seasons(spark, data_dir, peak_months=1)) == [
        (0, date(2023, 6, 1), 1, 110, 0.5, False),
        (0, date(2023, 7, 1), 3, 300, 1.5, True),
    ]


def test_grant_impact_uses_equal_windows_around_first_grant_date(spark, tmp_path):
    granted_at = datetime(2023, 3, 10, 23)
    sessions = [
        session(1, session_start=datetime(2023, 3, n), trip_id="t" if n > 9 else None)
        for n in range(7, 13)
    ]
    data_dir = write_warehouse(
        tmp_path,
        sessions=sessions * 2,
        perks=[{"id": 5}],
        perk_grants=[
            {"user_id": 1, "perk_id": 5, "granted_at": granted_at},
            {"user_id": 1, "perk_id": 5, "granted_at": granted_at + timedelta(days=1)},
            {"user_id": 2, "perk_id": 5, "granted_at": granted_at},
            {"user_id": 1, "perk_id": 99, "granted_at": granted_at},
        ],
    )
    assert rows(engagement.perk_grant_impact(spark, data_dir, days=2)) == [
        (5, True, 2, 2, 0, 2, 2, 0, 1)
    ]


def test_grant_with_incomplete_observation_window_is_reported_separately(
    spark, tmp_path
):
    days = [datetime(2023, 1, 1) + timedelta(days=offset) for offset in range(60)]
    data_dir = write_warehouse(
        tmp_path,
        sessions=[
            session(user_id, session_start=day) for user_id in (1, 2) for day in days
        ],
        perks=[{"id": 5}],
        perk_grants=[
            {"user_id": n, "perk_id": 5, "granted_at": day}
            for n, day in ((1, days[30]), (2, days[-5]))
        ],
    )
    assert rows(engagement.perk_grant_impact(spark, data_dir)) == [
        (5, False, 1, 30, 0, 5, 0, 0, 0),
        (5, True, 1, 30, 0, 30, 0, 0, 0),
    ]
