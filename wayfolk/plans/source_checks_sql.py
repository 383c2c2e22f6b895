"""DuckDB SQL equivalents of the data quality checks on the booking tables, using the default settings."""

from wayfolk.sources.schemas import BOOKING_TABLES, TABLE_SCHEMAS


def _key_violation_sql(
    rule_name: str, key_column: str, from_clause: str, having: str = "true"
) -> str:
    return f"""
SELECT '{rule_name}' AS rule_name, {key_column}::VARCHAR AS key_value, count(*) AS row_count
FROM (FROM {from_clause}) WHERE {key_column} IS NOT NULL GROUP BY {key_column} HAVING {having}
"""


def _value_violation_sql(table: str, rule_name: str, condition: str) -> str:
    key_column = next(iter(TABLE_SCHEMAS[table]))
    return f"""
SELECT '{table}' AS table_name, {key_column}::VARCHAR AS row_key, '{rule_name}' AS rule_name FROM {table} WHERE {condition}
"""


SOURCE_KEY_VIOLATIONS = "UNION ALL".join(
    [
        _key_violation_sql(
            "repeated_session", "session_id", "sessions", having="count(*) > 1"
        ),
        _key_violation_sql(
            "missing_user", "session_id", "sessions WHERE user_id IS NULL"
        ),
        _key_violation_sql(
            "unknown_user", "user_id", "sessions ANTI JOIN users USING (user_id)"
        ),
        _key_violation_sql(
            "missing_flight",
            "trip_id",
            "sessions ANTI JOIN flights USING (trip_id) WHERE flight_booked",
        ),
        _key_violation_sql(
            "missing_hotel",
            "trip_id",
            "sessions ANTI JOIN hotels USING (trip_id) WHERE hotel_booked",
        ),
        _key_violation_sql(
            "orphan_flight", "trip_id", "flights ANTI JOIN sessions USING (trip_id)"
        ),
        _key_violation_sql(
            "orphan_hotel", "trip_id", "hotels ANTI JOIN sessions USING (trip_id)"
        ),
        _key_violation_sql(
            "cancelled_without_booking",
            "trip_id",
            "sessions",
            having="bool_and(cancellation IS TRUE)",
        ),
    ]
)

SOURCE_VALUE_VIOLATIONS = "UNION".join(
    [
        _value_violation_sql(
            "users", "future_birthdate", "birthdate > DATE '2023-09-01'"
        ),
        _value_violation_sql(
            "users",
            "bad_coordinates",
            "home_airport_lat NOT BETWEEN -90 AND 90 OR home_airport_lon NOT BETWEEN -180 AND 180",
        ),
        _value_violation_sql(
            "sessions", "negative_duration", "session_start > session_end"
        ),
        _value_violation_sql("sessions", "negative_clicks", "page_clicks < 0"),
        _value_violation_sql(
            "sessions",
            "bad_discount",
            "least(flight_discount_amount, hotel_discount_amount) < 0",
        ),
        _value_violation_sql(
            "sessions",
            "bad_discount",
            "greatest(flight_discount_amount, hotel_discount_amount) > 1",
        ),
        _value_violation_sql(
            "flights",
            "bad_coordinates",
            "destination_airport_lat NOT BETWEEN -90 AND 90 OR destination_airport_lon NOT BETWEEN -180 AND 180",
        ),
        _value_violation_sql(
            "flights", "negative_duration", "departure_time > return_time"
        ),
        _value_violation_sql("flights", "negative_price", "base_fare_usd < 0"),
        _value_violation_sql(
            "hotels", "negative_duration", "check_in_time > check_out_time"
        ),
        _value_violation_sql("hotels", "negative_price", "hotel_per_room_usd < 0"),
        _value_violation_sql("hotels", "no_rooms", "rooms < 1"),
    ]
)

SOURCE_COLUMN_SUMMARY = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(*) FILTER ({column}::VARCHAR = '') AS empty_count,
       count(DISTINCT {column}) AS distinct_count
FROM {table}
""" for table in BOOKING_TABLES for column in TABLE_SCHEMAS[table])
