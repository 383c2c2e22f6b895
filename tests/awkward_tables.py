"""A small warehouse of edge-case data that satisfies only the tables' key constraints.

All data, including the malformed export lines, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")
CRAWLER, PLACEHOLDER_TRIP = 7, "t0"

TEXTS = [
    None,
    "",
    " ",
    " Oslo ",
    "oslo",
    "a,b",
    'say "hi"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
    "mac\rline",
    "tab\tbed",
    "NaN",
    "null",
    "#1",
    "e\u0301",
    "é",
    "星🌴",
    "long " * 700,
]
BOOLEAN_VALUES = [True, True, False, False, None]
DISCOUNTS = [
    None,
    None,
    "0.00",
    "0.05",
    "0.15",
    "0.29",
    "1.00",
    "1.50",
    "-0.10",
    "99.99",
]
PRICES = [
    None,
    "0.00",
    "-20.00",
    "0.10",
    "0.20",
    "99.99",
    "350.00",
    "1234.56",
    "4000.01",
]
COORDINATES = [
    (0.0, 0.0),
    (0.0, 179.9),
    (0.0, 90.0),
    (0.5, 179.7),
    (90.0, 10.0),
    (90.0, -70.0),
    (-90.0, 0.0),
    (89.9, 100.0),
    (40.0, -75.0),
    (-40.0, 105.0),
    (-40.1, 104.8),
    (40.01, 285.0),
    (-17.0, 180.0),
    (-17.0, -180.0),
    (-17.05, -179.95),
    (51.5, -0.1),
    (95.0, 20.0),
    (None, 3.0),
    (3.0, None),
    (NAN, 1.0),
    (1.0, INF),
]
TIMESTAMPS = [
    None,
    datetime(2023, 1, 4),
    datetime(2023, 1, 3, 23, 59, 59, 999999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 30),
    datetime(2023, 5, 31, 23, 59, 59, 999999),
    datetime(2023, 6, 1),
    datetime(2023, 7, 1),
    datetime(2023, 7, 1, 0, 0, 0, 1),
    datetime(2023, 9, 20, 1, 2, 3, 450000),
]
BIRTHDATES = [
    None,
    date(1901, 1, 1),
    date(2031, 5, 17),
    date(2023, 9, 1),
    date(1983, 9, 1),
    date(1990, 9, 2),
]
REQUIREMENTS = [
    None,
    None,
    "Minimum spend of $350",
    "Minimum spend of $0",
    "Minimum spend of $0009000",
    "Minimum spend of $1234567890",
    "Minimum spend of $350\n",
    "minimum spend of $350",
    "",
]
FEED_FIELDS = [
    (
        ["1", "2", "3", "900", "901", "902", '"903"', "-5", "0004"],
        ["", "NaN", "+1", " 1", "9223372036854775808"],
    ),
    (["1", "2", "", "NaN", '""', "-9223372036854775808"], ["1.0", "one", "١"]),
    (
        ["t1", "", " ", '"t 2"', "nan", "line\nbreak"],
        ['"open', 'in"side', '"', '""t""'],
    ),
    (
        ["2023-08-01 10:00:00", "2023-03-12 02:30:00.5", ""],
        ["2023-02-30 10:00:00", "2023-08-01", "0000-01-01 00:00:00"],
    ),
    (
        ["2024-02-29 23:59:59.999999", "NaN"],
        ["2023-08-01 24:00:00", "2023-08-01 23:59:60", "2023-08-01T10:00:00"],
    ),
    (["true", "FALSE", "tRuE", ""], ["t", "1", "yes", "true\n"]),
    (["false", '"True"'], ["falſe"]),
    (["0.15", "", "-1", "99.99", "07.5"], ["0.155", "100", ".5", "1.", "1e0"]),
    (["0.2", "NaN", "-0"], ["nan"]),
    (["true", "false"], ["no"]),
    (["true", "false"], [" true"]),
    (["3", "-2147483648", ""], ["2147483648", "3\n"]),
    (["true", "false", ""], ["false\r"]),
]


def build(seed=1):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    user_ids = [-3, *range(1, 70), 2**62]
    trip_ids = ["", " t1", "T1", *(f"t{i}" for i in range(300))]
    return {
        "users": [_make_user(rng, user_id) for user_id in user_ids],
        "sessions": _make_sessions(rng, user_ids, trip_ids),
        "flights": [
            _make_flight(rng, trip_id)
            for trip_id in trip_ids
            if trip_id == PLACEHOLDER_TRIP or rng.random() < 0.8
        ],
        "hotels": [
            _make_hotel(rng, trip_id) for trip_id in trip_ids if rng.random() < 0.8
        ],
        "session_feed": _make_feed_lines(rng),
        "tribe_labels": _make_labels(rng, user_ids),
        "perks": [
            _make_perk(rng, perk_id) for perk_id in [-200, *range(1, 40), 2**63 - 1]
        ],
        "perk_grants": [_make_grant(rng, user_ids) for _ in range(900)],
        "trial_members": [
            _make_enrolment(rng, user_id) for user_id in [*user_ids[3:], 999]
        ],
        "trip_surveys": [
            _make_survey(rng, survey_id, user_ids)
            for survey_id in rng.sample(range(1000), 400)
        ],
        "partner_sites": [_make_site(rng, site_id) for site_id in range(90)],
    }


def _random_timestamp(rng):
    if rng.random() < 0.25:
        return rng.choice(TIMESTAMPS)
    return datetime(2022, 11, 1) + timedelta(days=280 * rng.random())


def _make_user(rng, user_id):
    lat, lon = rng.choice(COORDINATES)
    return {
        "user_id": user_id,
        "birthdate": rng.choice(BIRTHDATES),
        "gender": rng.choice([None, "", "F", "f", "M"]),
        "married": rng.choice(BOOLEAN_VALUES),
        "has_children": rng.choice(BOOLEAN_VALUES),
        "home_country": rng.choice(TEXTS),
        "home_city": rng.choice(TEXTS),
        "home_airport_lat": lat,
        "home_airport_lon": lon,
        "sign_up_date": rng.choice(
            [
                None,
                date(2021, 1, 31),
                date(2022, 12, 31),
                date(2023, 3, 15),
                date(2024, 1, 1),
            ]
        ),
    }


def _make_sessions(rng, user_ids, trip_ids):
    session_user_ids = [
        user_id
        for user_id in [*user_ids, None, 999]
        for _ in range(rng.choice([0, 6, 10, 14, 20, 25]))
    ]
    rows = []
    for session_id, user_id in enumerate(
        [*session_user_ids, *[CRAWLER] * 900, *[None, 999] * 12], start=1
    ):
        start = _random_timestamp(rng)
        never_books = user_id is not None and user_id % 9 == 0
        row = {
            "session_id": session_id,
            "user_id": user_id,
            "trip_id": (
                None
                if never_books
                else rng.choice([None, PLACEHOLDER_TRIP, rng.choice(trip_ids)])
            ),
            "session_start": start,
            "session_end": None if user_id == 18 else _random_timestamp(rng),
            "flight_discount": rng.choice(BOOLEAN_VALUES),
            "hotel_discount": rng.choice(BOOLEAN_VALUES),
            "flight_discount_amount": rng.choice(DISCOUNTS),
            "hotel_discount_amount": rng.choice(DISCOUNTS),
            "flight_booked": rng.choice(BOOLEAN_VALUES),
            "hotel_booked": rng.choice(BOOLEAN_VALUES),
            "page_clicks": (
                None if never_books else rng.choice([None, 0, -4, 4, 17, 2**31 - 1])
            ),
            "cancellation": rng.choice([True, None, False, False, False]),
            "load_date": (start or datetime(2023, 7, 9)).date()
            + timedelta(days=rng.choice([-1, 0, 1, 2, 7, 8, 28])),
        }
        rows += [row] * rng.choice([1] * 12 + [2, 3])
    rows += [rows[40]] * 900
    rng.shuffle(rows)
    return rows


def _make_flight(rng, trip_id):
    lat, lon = rng.choice(COORDINATES)
    return {
        "trip_id": trip_id,
        "destination": rng.choice(TEXTS),
        "return_flight_booked": rng.choice(BOOLEAN_VALUES),
        "departure_time": _random_timestamp(rng),
        "return_time": _random_timestamp(rng),
        "checked_bags": rng.choice([None, -1, 0, 1, 2]),
        "destination_airport_lat": lat,
        "destination_airport_lon": lon,
        "base_fare_usd": rng.choice(PRICES),
    }


def _make_hotel(rng, trip_id):
    return {
        "trip_id": trip_id,
        "hotel_name": rng.choice(TEXTS),
        "rooms": rng.choice([None, -1, 0, 1, 1, 3]),
        "check_in_time": _random_timestamp(rng),
        "check_out_time": _random_timestamp(rng),
        "hotel_per_room_usd": rng.choice(PRICES),
    }


def _make_feed_lines(rng):
    lines = [
        "",
        ",",
        "," * 12,
        "session_id",
        '"session_id",user_id',
        "session_id ,x",
        "junk " * 2000,
    ]
    for _ in range(500):
        fields = [
            rng.choice(invalid if rng.random() < 0.05 else valid)
            for valid, invalid in FEED_FIELDS
        ]
        lines.append(",".join(fields) + rng.choice([""] * 30 + [",extra"]))
    line_ids = rng.sample(range(10_000), len(lines))
    return [
        {"line_id": line_id, "file_name": rng.choice(TEXTS[1:]), "raw_line": line}
        for line_id, line in zip(line_ids, lines)
    ]


def _make_labels(rng, user_ids):
    sampled_user_ids = [
        user_id
        for user_id in [*user_ids, 999]
        if user_id != CRAWLER and rng.random() < 0.85
    ]
    labels = [
        {"user_id": user_id, "cluster": rng.choice([0, 0, 1, 1, 2, 4, -1])}
        for user_id in sampled_user_ids
    ]
    return [*labels, {"user_id": CRAWLER, "cluster": 17}]


def _make_perk(rng, perk_id):
    dates = [None, None, date(2023, 8, 31), date(2023, 9, 1), date(2023, 9, 2)]
    return {
        "id": perk_id,
        "cluster": rng.choice([None, 0, 0, 1, 1, 3, 4, 17]),
        "name": rng.choice([*TEXTS, "🌴" * 255, "🌴" * 256]),
        "perk_code": rng.choice(
            [None] * 8 + ["", "A", "a", f"C{perk_id}", "x" * 50, "x" * 51]
        ),
        "category": rng.choice(
            [
                None,
                "Luxury",
                "Budget",
                "Refund",
                "Family",
                "Special",
                "luxury",
                "Budget ",
            ]
        ),
        **{
            flag: rng.choice(BOOLEAN_VALUES)
            for flag in ("flights", "hotels", "rentals", "extra_promotional")
        },
        "availability_dates": rng.choice(dates),
        "expiration_date": rng.choice(dates),
        "status": rng.choice(["Active"] * 10 + ["Inactive", "active", None]),
        "cost_to_agency": rng.choice(PRICES),
        "min_requirements": rng.choice(REQUIREMENTS),
        "quantity_available": rng.choice([None, -1, 0, 1, 3, 1000]),
    }


def _make_grant(rng, user_ids):
    return {
        "user_id": rng.choice([None, 999, *[CRAWLER] * 30, *user_ids]),
        "perk_id": rng.choice([None, 777, *[1] * 15, *range(1, 30)]),
        "granted_at": _random_timestamp(rng),
        "redeemed": rng.choice(BOOLEAN_VALUES),
    }


def _make_enrolment(rng, user_id):
    return {
        "user_id": user_id,
        "arm": rng.choice(["control", "treatment"] * 4 + ["Control"]),
        "enrolled_on": rng.choice(
            [date(2023, 1, 4), date(2023, 6, 1), date(2023, 6, 1), date(2030, 1, 1)]
        ),
    }


def _make_survey(rng, survey_id, user_ids):
    return {
        "survey_id": survey_id,
        "user_id": rng.choice([None, *user_ids[:25]]),
        "trip_id": rng.choice([None, "t1", "T1", ""]),
        "answered_at": rng.choice(TIMESTAMPS[:3]),
        "score": rng.choice([None, -1, 0, 6, 7, 8, 9, 10, 11, 99]),
        "remark": rng.choice(TEXTS),
    }


def _make_site(rng, site_id):
    lat, lon = rng.choice(COORDINATES)
    radius = rng.choice(
        [None, NAN, INF, -1.0, 0.0, 0.0, 1.2, 8.0, 12.0, 600.0, 9000.0, 19990.0, 1e300]
    )
    return {
        "site_id": site_id,
        "site_name": rng.choice(TEXTS),
        "site_lat": lat,
        "site_lon": lon,
        "radius_km": radius,
    }
