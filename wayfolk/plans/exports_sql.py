"""DuckDB SQL equivalents of the export jobs, using the default settings."""

from wayfolk.plans.features_sql import ENRICHED_PROFILE, FEATURES_ZSCORE
from wayfolk.plans.user_metrics_sql import ACTIVE_SESSIONS, USER_PROFILE_SQL

USER_PROFILE_EXPORT = USER_PROFILE_SQL

FLIGHT_HUNTER_EXPORT = ENRICHED_PROFILE

SESSION_EXTRACT_EXPORT = f"""
SELECT user_id, ifnull(trip_id, '') AS trip_id, birthdate, ifnull(gender, '') AS gender, married, has_children,
       ifnull(home_country, '') AS home_country, ifnull(home_city, '') AS home_city, sign_up_date,
       flight_discount AS f_discount, hotel_discount AS h_discount,
       ifnull(flight_discount_amount, 0)::DOUBLE AS fd_amount, ifnull(hotel_discount_amount, 0)::DOUBLE AS hd_amount,
       flight_booked AS f_booked, hotel_booked AS h_booked, session_end AS s_timestamp, cancellation AS cancelled,
       ifnull(page_clicks, 0) AS page_clicks, ifnull(hotel_name, '') AS h_hotel, rooms AS h_rooms,
       date_sub('second', check_in_time, check_out_time) AS h_timespent,
       hotel_per_room_usd::DOUBLE AS hotel_per_room_usd,
       ifnull(destination, '') AS f_destination, return_flight_booked AS f_return_booked,
       date_sub('second', departure_time, return_time) AS f_timespent, checked_bags AS f_checked_bags,
       home_airport_lat, home_airport_lon, destination_airport_lat, destination_airport_lon,
       ifnull(base_fare_usd, 0)::DOUBLE AS base_fare_usd
FROM ({ACTIVE_SESSIONS})
"""

SESSION_EXTRACT_PAGES = f"""
SELECT row_number() OVER (ORDER BY user_id, session_id) AS row_no, (row_no + 24999) // 25000 AS page_no,
       user_id, session_id, ifnull(trip_id, '') AS trip_id,
       ifnull(hotel_name, '') AS h_hotel, ifnull(destination, '') AS f_destination
FROM ({ACTIVE_SESSIONS})
"""

STAGED_RUN = f"""
SELECT user_id, total_sessions, hotel_hunter_index, flight_hunter_index,
       hotel_hunter_index_zscaled, flight_hunter_index_zscaled, age_zscaled
FROM ({ENRICHED_PROFILE}) JOIN ({FEATURES_ZSCORE}) USING (user_id)
"""
