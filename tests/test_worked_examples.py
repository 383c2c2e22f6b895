"""Edge cases (ties, nulls, boundaries) for validation, reporting, perk and streaming jobs, with hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.comparing import rows
from tests.warehouses import (
    RECENT_TIMESTAMP,
    make_active_user_sessions,
    session,
    write_warehouse,
)
from wayfolk.jobs import JOBS

TODAY = date(2023, 9, 1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
CUTOFF = datetime(2023, 1, 4)
KM_PER_DEGREE_OF_EQUATOR = 6378.137 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: rows(
        JOBS[job](spark, write_warehouse(tmp_path / job, **tables))
    )


def approx_rows(*expected):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


def make_users(*user_ids):
    return [{"user_id": user_id} for user_id in user_ids]


def labels(*clusters):
    """Build label rows that assign the given clusters to user IDs starting at 1."""
    return [
        {"user_id": user_id, "cluster": cluster}
        for user_id, cluster in enumerate(clusters, start=1)
    ]


def flight(trip_id, lat, lon):
    return {
        "trip_id": trip_id,
        "destination_airport_lat": lat,
        "destination_airport_lon": lon,
    }


def make_flight_customers(*fares):
    """Build tables for active users with one flight each, with user IDs starting at 1."""
    user_ids = range(1, len(fares) + 1)
    return {
        "users": make_users(*user_ids),
        "sessions": [
            row
            for n in user_ids
            for row in [*make_active_user_sessions(n, 7), session(n, trip_id=str(n))]
        ],
        "flights": [
            {"trip_id": str(n), "base_fare_usd": fare}
            for n, fare in zip(user_ids, fares)
        ],
    }


def make_hotel_bargain_hunters(*prices):
    """Build tables for active users with one hotel stay each and a 50% hotel discount in every session."""
    offer = {
        "hotel_discount": True,
        "flight_discount": False,
        "hotel_discount_amount": "0.50",
        "page_clicks": 3,
    }
    user_ids = range(1, len(prices) + 1)
    return {
        "users": make_users(*user_ids),
        "sessions": [
            row
            for n in user_ids
            for row in make_active_user_sessions(n, trip_id=str(n), **offer)
        ],
        "hotels": [
            {"trip_id": str(n), "hotel_per_room_usd": price, "rooms": 1}
            for n, price in zip(user_ids, prices)
        ],
    }


def test_threshold_sweep_counts_duplicates_and_all_sessions_of_retained_users(run):
    on_cutoff = session(1, session_start=CUTOFF)
    not_recent = [
        session(1, session_start=CUTOFF - TICK, trip_id="t"),
        session(1, session_start=None),
    ]
    sessions = [
        on_cutoff,
        on_cutoff,
        *not_recent,
        session(2),
        *make_active_user_sessions(9),
    ]
    result = run("activity_threshold_sweep", users=make_users(1, 2), sessions=sessions)
    assert result == [
        (0, 2, 5, 1),
        (1, 1, 4, 1),
        *((threshold, 0, 0, 0) for threshold in range(2, 21)),
    ]


def test_trip_ledger_uses_min_user_id_and_earliest_timestamps(run):
    assert run(
        "trip_ledger",
        sessions=[
            session(5, trip_id="a", session_start=None),
            session(None, trip_id="a", cancellation=False),
            session(
                3, trip_id="a", cancellation=True, session_start=RECENT_TIMESTAMP - DAY
            ),
            session(None, trip_id="b", cancellation=True, session_start=None),
            session(1),
        ],
        flights=[{"trip_id": "a", "base_fare_usd": "10.50"}],
        hotels=[
            {"trip_id": "a", "hotel_per_room_usd": "7"},
            {"trip_id": "b", "hotel_per_room_usd": "7", "rooms": 3},
        ],
    ) == [
        ("a", 3, RECENT_TIMESTAMP, RECENT_TIMESTAMP - DAY, True, 10.5, None),
        ("b", None, None, None, True, None, 21),
    ]


def test_key_violations_are_reported_with_row_counts(run):
    duplicate = session(
        None,
        session_id=-1,
        trip_id="t",
        flight_booked=True,
        hotel_booked=True,
        cancellation=True,
    )
    unknown_user_rows = [
        session(9, trip_id="u", cancellation=True),
        session(9, trip_id="u"),
    ]
    tables = {
        "users": make_users(1),
        "flights": [{"trip_id": "T"}],
        "hotels": [{"trip_id": "t"}, {"trip_id": "v"}],
    }
    assert run(
        "source_key_violations",
        sessions=[duplicate, duplicate, *unknown_user_rows, session(1)],
        **tables
    ) == [
        ("cancelled_without_booking", "t", 2),
        ("missing_flight", "t", 2),
        ("missing_user", "-1", 2),
        ("orphan_flight", "T", 1),
        ("orphan_hotel", "v", 1),
        ("repeated_session", "-1", 2),
        ("unknown_user", "9", 2),
    ]


def test_value_checks_accept_boundary_values_and_flag_out_of_range_values(run):
    invalid = session(
        1,
        session_id=-1,
        session_end=RECENT_TIMESTAMP - TICK,
        page_clicks=-1,
        hotel_discount_amount="1.01",
    )
    assert run(
        "source_value_violations",
        users=[
            {
                "user_id": 1,
                "birthdate": TODAY,
                "home_airport_lat": 90.0,
                "home_airport_lon": -180.0,
            },
            {"user_id": 2, "birthdate": TODAY + DAY, "home_airport_lon": math.nan},
        ],
        sessions=[
            invalid,
            invalid,
            session(
                1,
                session_end=RECENT_TIMESTAMP,
                page_clicks=0,
                flight_discount_amount="1.00",
            ),
        ],
        flights=[
            flight("a", -90.1, None) | {"base_fare_usd": "0"},
            {"trip_id": "b", "base_fare_usd": "-0.01"},
        ],
        hotels=[
            {"trip_id": "a", "rooms": 1},
            {"trip_id": "b", "rooms": 0},
            {"trip_id": "c"},
        ],
    ) == [
        ("flights", "a", "bad_coordinates"),
        ("flights", "b", "negative_price"),
        ("hotels", "b", "no_rooms"),
        *(
            ("sessions", "-1", rule)
            for rule in ("bad_discount", "negative_clicks", "negative_duration")
        ),
        *(("users", "2", rule) for rule in ("bad_coordinates", "future_birthdate")),
    ]


def test_sphere_distance_error_on_equator_matches_radius_difference(run):
    longitudes = {"home": 0.0, "a": 1.0, "b": 1.0, "c": 8.0, "d": 9.0}
    error_per_degree = 7.137 * math.pi / 180
    assert run(
        "sphere_distance_error",
        users=[{"user_id": 1, "home_airport_lat": 0.0, "home_airport_lon": 0.0}],
        sessions=[session(1, trip_id=trip_id) for trip_id in [*longitudes, "a"]],
        flights=[flight(trip_id, 0.0, lon) for trip_id, lon in longitudes.items()],
    ) == approx_rows(
        (0, 2, 3, 4.5 * error_per_degree, 8 * error_per_degree, 7.137 / 6378.137),
        (1000, 1, 1, 9 * error_per_degree, 9 * error_per_degree, 7.137 / 6378.137),
    )


def test_geofences_cross_antimeridian_and_respect_radius(run):
    sites = [
        (1, -179.5, 111.32),
        (2, -179.5, 111.31),
        (3, 179.5, 0.0),
        (4, 179.5, None),
        (5, None, 9000.0),
    ]
    trips = [(1, "a"), (1, "a"), (None, "a"), (2, "cancelled"), (3, "lost")]
    assert run(
        "geofenced_offers",
        sessions=[session(n, trip_id=trip) for n, trip in trips]
        + [session(9, trip_id="cancelled", cancellation=True)],
        flights=[
            flight("a", 0.0, 179.5),
            flight("cancelled", 0.0, 179.5),
            flight("lost", 91.0, 179.5),
        ],
        partner_sites=[
            {"site_id": n, "site_lat": 0.0, "site_lon": lon, "radius_km": km}
            for n, lon, km in sites
        ],
    ) == approx_rows((1, "a", 1, KM_PER_DEGREE_OF_EQUATOR), (1, "a", 3, 0))


def test_bargain_hunter_ranking_breaks_ties_by_id_and_requires_positive_index(run):
    ranked = run(
        "top_bargain_hunters", **make_hotel_bargain_hunters("100", "300", "200", "300")
    )
    assert ranked == approx_rows(
        ("hotel", 1, 2, 0.5), ("hotel", 2, 4, 0.5), ("hotel", 3, 3, 0.25)
    )


def test_extra_metrics_are_unweighted_means_per_cluster(run):
    assert run(
        "tribe_extra_metrics",
        **make_hotel_bargain_hunters("100", "300", "200", "300"),
        tribe_labels=labels(0, 0, 7)
    ) == approx_rows((0, 2, 0, 0, 0.25, 3, 8, 212), (7, 1, 0, 0, 0.25, 3, 8, 212))


def test_silhouette_scores_for_collinear_points(run):
    """Points lie at 0, 1 and 3. The first has a = 1 and b = 9, the second a = 1 and b = 4; the third is a singleton."""
    scores = run(
        "tribe_silhouette",
        **make_flight_customers("0", "1", "3"),
        tribe_labels=labels(0, 0, 1)
    )
    assert scores == approx_rows((0, 2, (8 / 9 + 3 / 4) / 2), (1, 1, 0))


def test_perk_affinity_ranks_by_only_varying_feature_and_breaks_ties_by_cluster(run):
    ranked = sorted(
        run("user_perk_affinity", **make_flight_customers("0", "2")),
        key=lambda row: (row[0], row[3]),
    )
    tied = [
        "Exclusive Discounts",
        "Free Checked Bag",
        "1 Night Free Hotel With Flight",
        "Free Hotel Meal",
    ]
    assert [row[1] for row in ranked] == [
        *tied,
        "No Cancellation Fees",
        "No Cancellation Fees",
        *tied,
    ]
    assert [row[2] for row in ranked] == pytest.approx(
        [0, 0, 0, 0, -1 / 3, 1 / 3, 0, 0, 0, 0]
    )


def test_demographics_treat_null_as_empty_string_and_preserve_case(run):
    users = [
        {"user_id": 1, "gender": "F", "married": True, "home_country": ""},
        {"user_id": 2, "gender": "f"},
    ]
    sessions = (
        make_active_user_sessions(1)
        + make_active_user_sessions(2)
        + make_active_user_sessions(3, 7)
    )
    assert run(
        "tribe_demographics",
        users=users + make_users(3),
        sessions=sessions,
        tribe_labels=labels(4, 4, 4),
    ) == [
        (4, "gender", "F", 1, 0.5),
        (4, "gender", "f", 1, 0.5),
        (4, "has_children", "", 2, 1),
        (4, "home_country", "", 2, 1),
        (4, "married", "", 1, 0.5),
        (4, "married", "true", 1, 0.5),
    ]


def test_monthly_review_deduplicates_sessions_and_compares_calendar_months(run):
    booking = session(1, trip_id="t", session_start=datetime(2023, 2, 1) - TICK)
    other_sessions = [
        session(1, trip_id="t", cancellation=True),
        session(2),
        session(2, session_start=datetime(2023, 4, 1)),
    ]
    assert run(
        "tribe_monthly_review",
        sessions=[
            booking,
            booking,
            *other_sessions,
            session(1, session_start=None),
            session(9),
        ],
        flights=[{"trip_id": "t", "base_fare_usd": "100"}],
        hotels=[{"trip_id": "t", "hotel_per_room_usd": "50"}],
        tribe_labels=labels(0, 0),
    ) == [
        (0, date(2023, 1, 1), 1, 1, 1, 0, 1, 100, None),
        (0, date(2023, 2, 1), 2, 2, 0, 1, 0, 0, 100),
        (0, date(2023, 4, 1), 1, 1, 0, 0, 0, 0, None),
    ]


def test_discount_requires_both_flag_and_amount(run):
    offer = {
        "flight_discount": True,
        "flight_discount_amount": "0.15",
        "flight_booked": True,
    }
    converted = session(1, trip_id="t", **offer)
    incomplete_offer = session(1, hotel_discount_amount="0.30", flight_discount=True)
    sessions = [
        converted,
        converted,
        session(1, **offer),
        incomplete_offer,
        session(1, cancellation=True, **offer),
    ]
    assert run(
        "discount_conversion_curve", sessions=sessions, tribe_labels=labels(2)
    ) == [
        (2, "flight", 0, 1, 0, 0),
        (2, "flight", 15, 2, 1, 0.5),
        (2, "hotel", 0, 3, 0, 0),
    ]


def test_retention_uses_calendar_months_and_includes_users_without_sessions(run):
    users = [
        {"user_id": user_id, "sign_up_date": date(2022, 12, 31)}
        for user_id in (1, 2, 3, 4)
    ] + make_users(5)
    starts = [
        (1, datetime(2022, 11, 30)),
        (1, datetime(2022, 12, 1)),
        (1, CUTOFF),
        (1, CUTOFF),
        (2, CUTOFF),
        (3, None),
    ]
    sessions = [session(user_id, session_start=start) for user_id, start in starts] + [
        session(5),
        session(9),
    ]
    assert run("signup_cohort_retention", users=users, sessions=sessions) == [
        (date(2022, 12, 1), 0, 4, 1, 0.25),
        (date(2022, 12, 1), 1, 4, 2, 0.5),
    ]


def test_promoter_score_uses_latest_valid_response_per_trip(run):
    responses = [
        ("a", RECENT_TIMESTAMP, 9),
        ("a", None, 0),
        ("a", RECENT_TIMESTAMP + DAY, 99),
        ("b", RECENT_TIMESTAMP, 0),
        ("b", RECENT_TIMESTAMP, 10),
    ]
    responses += [
        ("c", None, 6),
        ("d", None, 7),
        ("e", None, 8),
        ("f", None, -1),
        (None, RECENT_TIMESTAMP, 0),
    ]
    columns = ("survey_id", "user_id", "trip_id", "answered_at", "score")
    surveys = [
        dict(zip(columns, (survey_id, 1, *response)))
        for survey_id, response in enumerate(responses)
    ]
    assert run(
        "tribe_promoter_score", trip_surveys=surveys, tribe_labels=labels(3)
    ) == [(3, 5, 2, 1, 20)]


def test_first_failing_rule_determines_eligibility_status(run):
    terms = [
        {"status": "active", "expiration_date": TODAY - DAY},
        {"availability_dates": TODAY + DAY, "min_requirements": "Ask us"},
        {"min_requirements": "Minimum spend of $100\n"},
        {
            "min_requirements": "Minimum spend of $100",
            "availability_dates": TODAY,
            "expiration_date": TODAY,
        },
    ]
    perks = [
        {"id": perk_id, "cluster": 0, "status": "Active"} | overrides
        for perk_id, overrides in enumerate(terms)
    ]
    result = run(
        "perk_eligibility",
        **make_flight_customers("99.99", "100.00"),
        tribe_labels=labels(0, 0),
        perks=perks
    )
    ineligible = [(None, "inactive"), (None, "out_of_dates"), (None, "needs_review")]
    assert [row[3:] for row in result] == [
        *ineligible,
        (100, "below_minimum"),
        *ineligible,
        (100, "eligible"),
    ]


def test_stock_is_allocated_by_highest_spend_then_lowest_user_id(run):
    quantities = enumerate([2, None, 0, -1])
    perks = [
        {"id": n, "cluster": 0, "status": "Active", "quantity_available": quantity}
        for n, quantity in quantities
    ]
    allocations = run(
        "perk_stock_allocation",
        **make_flight_customers("5", "5", "5.01"),
        tribe_labels=labels(0, 0, 0),
        perks=perks
    )
    assert allocations == [
        (0, 1, 2, 5),
        (0, 3, 1, 5.01),
        (1, 1, 2, 5),
        (1, 2, 3, 5),
        (1, 3, 1, 5.01),
    ]


def test_perk_budget_counts_spend_once_per_user(run):
    perks = [
        {"id": n, "cluster": 0, "cost_to_agency": cost}
        for n, cost in enumerate(["1.50", "2.50", None])
    ]
    budget = run(
        "perk_cost_by_tribe",
        **make_flight_customers("10", "30", "0"),
        tribe_labels=labels(0, 0, 1),
        perks=perks
    )
    assert budget == [(0, 2, 6, 2, 8, 40, 0.2), (1, 1, 0, 0, 0, 0, None)]


def test_perk_counts_as_redeemed_by_user_if_any_grant_is_redeemed(run):
    outcomes = [
        (1, True),
        (1, False),
        (2, False),
        (3, None),
        (4, None),
        (9, True),
        (None, True),
    ]
    assert run(
        "perk_redemption_review",
        users=make_users(1, 2, 3, 4),
        tribe_labels=labels(0, 0, 0),
        perks=[{"id": 5, "cluster": 0, "cost_to_agency": "2.50"}],
        perk_grants=[
            {"user_id": n, "perk_id": perk_id, "redeemed": redeemed}
            for n, redeemed in outcomes
            for perk_id in (5, 99)
        ],
    ) == [
        (5, None, False, 1, 0, 0, None, 2.5, None),
        (5, 0, True, 3, 2, 1, 0.5, 7.5, 7.5),
    ]


def test_trial_outcomes_start_at_midnight_on_enrolment_date_and_count_trip_cost_once(
    run,
):
    at_enrolment = session(1, trip_id="a", session_start=CUTOFF)
    after_enrolment = [
        session(1, trip_id="a"),
        *(session(1, trip_id=trip_id, cancellation=True) for trip_id in "ab"),
    ]
    assert run(
        "trial_user_outcomes",
        sessions=[
            at_enrolment,
            at_enrolment,
            *after_enrolment,
            session(1, trip_id="b", session_start=CUTOFF - TICK),
        ],
        flights=[{"trip_id": trip_id, "base_fare_usd": "100"} for trip_id in "ab"],
        hotels=[{"trip_id": "a", "hotel_per_room_usd": "20", "rooms": 2}],
        trial_members=[
            {"user_id": n, "arm": "control", "enrolled_on": CUTOFF.date()}
            for n in (1, 2, 3)
        ],
        tribe_labels=labels(0, 1),
    ) == [(1, 0, "control", 4, 1, 0.25, 140), (2, 1, "control", 0, 0, 0, 0)]


def test_trial_balance_uses_only_pre_enrolment_sessions(run):
    """Control users have 0 and 2 prior sessions and treatment users have 4 and 6, so both variances are 2."""
    arms = {1: "control", 2: "control", 3: "treatment", 4: "treatment"}
    enrolment = datetime(2023, 4, 1)
    _, session_balance, spend_balance = run(
        "trial_balance",
        sessions=[row for n in arms for row in make_active_user_sessions(n, 2 * n - 2)]
        + make_active_user_sessions(1, session_start=enrolment),
        trial_members=[
            {"user_id": n, "arm": arm, "enrolled_on": enrolment.date()}
            for n, arm in arms.items()
        ],
        tribe_labels=labels(0, 0, 0, 0),
    )
    assert [session_balance] == approx_rows(
        (
            0,
            "session_count",
            2,
            2,
            1,
            5,
            4,
            math.sqrt(2),
            math.sqrt(8),
            math.sqrt(8),
            True,
        )
    )
    assert spend_balance == (0, "usd_spent", 2, 2, 0, 0, 0, 0, None, None, False)


def test_session_is_late_when_loaded_more_than_seven_days_after_start(run):
    on_time, late = (
        session(1, trip_id="t", load_date=RECENT_TIMESTAMP.date() + days * DAY)
        for days in (7, 8)
    )
    sessions = [
        on_time,
        on_time,
        late,
        session(1, cancellation=True),
        session(1, session_start=None),
        session(9),
    ]
    assert run("stream_tribe_daily", sessions=sessions, tribe_labels=labels(1)) == [
        (1, RECENT_TIMESTAMP.date(), 2, 1, 1, 1)
    ]


def test_user_becomes_eligible_at_start_of_eighth_recent_session(run):
    sessions = [session(1, session_start=CUTOFF)] * 7 + [
        session(1, session_start=RECENT_TIMESTAMP + DAY),
        session(1),
    ]
    sessions += [
        *make_active_user_sessions(2, 7),
        session(2, session_start=CUTOFF - TICK),
        *make_active_user_sessions(None),
    ]
    assert run("stream_eligible_users", sessions=sessions) == [(1, 9, RECENT_TIMESTAMP)]
