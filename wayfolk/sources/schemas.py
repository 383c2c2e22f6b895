"""Explicit schemas for the warehouse tables. Reads never rely on schema inference."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

USERS_SCHEMA = {
    "user_id": "bigint",
    "birthdate": "date",
    "gender": "string",
    "married": "boolean",
    "has_children": "boolean",
    "home_country": "string",
    "home_city": "string",
    "home_airport_lat": "double",
    "home_airport_lon": "double",
    "sign_up_date": "date",
}

# Session fields sent by the booking site. The warehouse adds the load date on ingestion.
SESSION_FIELDS = {
    "session_id": "bigint",
    "user_id": "bigint",
    "trip_id": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "flight_discount": "boolean",
    "hotel_discount": "boolean",
    "flight_discount_amount": "decimal(4,2)",
    "hotel_discount_amount": "decimal(4,2)",
    "flight_booked": "boolean",
    "hotel_booked": "boolean",
    "page_clicks": "int",
    "cancellation": "boolean",
}
SESSIONS_SCHEMA = SESSION_FIELDS | {"load_date": "date"}

FLIGHTS = {
    "trip_id": "string",
    "destination": "string",
    "return_flight_booked": "boolean",
    "departure_time": "timestamp_ntz",
    "return_time": "timestamp_ntz",
    "checked_bags": "int",
    "destination_airport_lat": "double",
    "destination_airport_lon": "double",
    "base_fare_usd": "decimal(12,2)",
}

HOTELS = {
    "trip_id": "string",
    "hotel_name": "string",
    "rooms": "int",
    "check_in_time": "timestamp_ntz",
    "check_out_time": "timestamp_ntz",
    "hotel_per_room_usd": "decimal(12,2)",
}

SESSION_FEED_SCHEMA = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}

TRIBE_LABELS_SCHEMA = {"user_id": "bigint", "cluster": "int"}

PERKS_SCHEMA = {
    "id": "bigint",
    "cluster": "int",
    "name": "string",
    "perk_code": "string",
    "category": "string",
    "description": "string",
    "flights": "boolean",
    "hotels": "boolean",
    "rentals": "boolean",
    "extra_promotional": "boolean",
    "availability_dates": "date",
    "expiration_date": "date",
    "status": "string",
    "cost_to_agency": "decimal(10,2)",
    "min_requirements": "string",
    "quantity_available": "int",
    "geographic_scope": "string",
    "image_url": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

PERK_GRANTS_SCHEMA = {
    "user_id": "bigint",
    "perk_id": "bigint",
    "granted_at": "timestamp_ntz",
    "redeemed": "boolean",
}

TRIAL_MEMBERS_SCHEMA = {"user_id": "bigint", "arm": "string", "enrolled_on": "date"}

TRIP_SURVEYS_SCHEMA = {
    "survey_id": "bigint",
    "user_id": "bigint",
    "trip_id": "string",
    "answered_at": "timestamp_ntz",
    "score": "int",
    "remark": "string",
}

PARTNER_SITES_SCHEMA = {
    "site_id": "bigint",
    "site_name": "string",
    "site_lat": "double",
    "site_lon": "double",
    "radius_km": "double",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "users": USERS_SCHEMA,
    "sessions": SESSIONS_SCHEMA,
    "flights": FLIGHTS,
    "hotels": HOTELS,
    "session_feed": SESSION_FEED_SCHEMA,
    "tribe_labels": TRIBE_LABELS_SCHEMA,
    "perks": PERKS_SCHEMA,
    "perk_grants": PERK_GRANTS_SCHEMA,
    "trial_members": TRIAL_MEMBERS_SCHEMA,
    "trip_surveys": TRIP_SURVEYS_SCHEMA,
    "partner_sites": PARTNER_SITES_SCHEMA,
}

BOOKING_TABLES = ("users", "sessions", "flights", "hotels")

# (latitude, longitude) column pairs for the users, flights and partner_sites tables.
HOME_COORD_COLUMNS = ("home_airport_lat", "home_airport_lon")
DESTINATION_COORD_COLUMNS = ("destination_airport_lat", "destination_airport_lon")
SITE_COORD_COLUMNS = ("site_lat", "site_lon")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
