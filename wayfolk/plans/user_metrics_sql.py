"""DuckDB SQL queries for the user metrics, using the default settings."""

ELIGIBLE_USERS = """
SELECT user_id, count(*) AS recent_sessions
FROM sessions
WHERE user_id IS NOT NULL AND session_start >= TIMESTAMP '2023-01-04'
GROUP BY ALL
HAVING recent_sessions > 7
"""

ACTIVE_USERS = f"SELECT * FROM users SEMI JOIN ({ELIGIBLE_USERS}) USING (user_id)"

TRIBE_MEMBERS = f"SELECT * FROM ({ACTIVE_USERS}) JOIN tribe_labels USING (user_id)"

ACTIVE_SESSIONS = f"""
SELECT *, hotel_per_room_usd::DECIMAL(28, 2) * rooms AS hotel_cost
FROM sessions
JOIN ({ACTIVE_USERS}) USING (user_id)
LEFT JOIN (SELECT *, true AS flight_found FROM flights) USING (trip_id)
LEFT JOIN (SELECT *, true AS hotel_found FROM hotels) USING (trip_id)
"""

TRIP_PRICES = """
SELECT trip_id, coalesce(base_fare_usd, 0) + coalesce(hotel_per_room_usd::DECIMAL(28, 2) * rooms, 0) AS price
FROM flights FULL JOIN hotels USING (trip_id)
"""

UNCANCELLED_TRIPS = """
SELECT trip_id, min(user_id) AS user_id
FROM sessions
WHERE trip_id IS NOT NULL
GROUP BY trip_id
HAVING count(*) FILTER (cancellation) = 0
"""

ACTIVITY_THRESHOLD_SWEEP = """
WITH counted AS (
    SELECT count(*) FILTER (session_start >= TIMESTAMP '2023-01-04') AS recent,
           count(*) AS visits,
           count(trip_id) AS trip_visits
    FROM sessions SEMI JOIN users USING (user_id)
    GROUP BY user_id
)
SELECT threshold::INT AS threshold,
       count(recent) AS kept_users,
       coalesce(sum(visits), 0)::BIGINT AS session_rows,
       coalesce(sum(trip_visits), 0)::BIGINT AS trip_rows
FROM range(21) AS thresholds(threshold) LEFT JOIN counted ON recent > threshold
GROUP BY ALL
"""

WIDE_SESSIONS = f"""
SELECT user_id, session_id, trip_id, session_start, cancellation, home_country,
       flight_found IS NOT NULL AS has_flight, destination, checked_bags, base_fare_usd::DOUBLE AS base_fare_usd,
       hotel_found IS NOT NULL AS has_hotel, hotel_name, rooms, hotel_per_room_usd::DOUBLE AS hotel_per_room_usd
FROM ({ACTIVE_SESSIONS})
"""

USER_VOLUME = f"""
SELECT user_id, count(*) AS total_sessions, count(trip_id) AS total_trips,
       sum(page_clicks)::BIGINT AS total_clicks, avg(page_clicks) AS average_clicks
FROM ({ACTIVE_SESSIONS})
GROUP BY ALL
"""

USER_BOOKINGS = f"""
SELECT user_id,
       count(trip_id) FILTER (flight_booked AND NOT hotel_booked) AS total_only_flights,
       count(trip_id) FILTER (hotel_booked AND NOT flight_booked) AS total_only_hotels,
       count(trip_id) FILTER (flight_booked AND hotel_booked) AS total_together,
       count(DISTINCT trip_id) FILTER (cancellation) AS total_cancellations,
       ifnull(avg(checked_bags), 0) AS average_checked_bags
FROM ({ACTIVE_SESSIONS})
GROUP BY ALL
"""

USER_DISCOUNTS = f"""
SELECT user_id,
       ifnull(avg(flight_discount_amount), 0) AS average_flight_discount,
       ifnull(avg(hotel_discount_amount), 0) AS average_hotel_discount,
       count(*) FILTER (flight_offer AND NOT hotel_discount) / count(*) AS flight_discount_proportion,
       count(*) FILTER (hotel_offer AND NOT flight_discount) / count(*) AS hotel_discount_proportion,
       count(*) FILTER (flight_offer AND hotel_offer) / count(*) AS both_discount_proportion
FROM (
    SELECT *,
           flight_discount AND flight_discount_amount > 0 AS flight_offer,
           hotel_discount AND hotel_discount_amount > 0 AS hotel_offer
    FROM ({ACTIVE_SESSIONS})
)
GROUP BY ALL
"""

USER_SPEND = f"""
SELECT user_id,
       avg(hotel_discount_amount * hotel_cost) AS ads_hotel,
       ifnull(sum(hotel_cost), 0)::DOUBLE AS total_hotel_usd_spent,
       ifnull(sum(base_fare_usd), 0)::DOUBLE AS total_flight_usd_spent,
       ifnull(sum(hotel_cost + base_fare_usd), 0)::DOUBLE AS total_usd_spent_both
FROM ({ACTIVE_SESSIONS})
GROUP BY ALL
"""

USER_BEHAVIOUR = f"""
SELECT user_id,
       ifnull(total_cancellations / trips, 0) AS total_cancellation_rate,
       ifnull(average_clicks * total_trips / nullif(total_clicks, 0), 0) AS engagement_index,
       total_trips / total_sessions AS conversion_rate,
       ifnull(total_only_flights / trips, 0) AS prefers_flights,
       ifnull(total_only_hotels / trips, 0) AS prefers_hotels,
       ifnull(total_together / trips, 0) AS prefers_both,
       ifnull(list_dot_product(
           [flight_discount_proportion, hotel_discount_proportion, both_discount_proportion],
           [total_only_flights, total_only_hotels, total_together]) / trips, 0) AS discount_responsiveness,
       ifnull(total_clicks / trips, 0) AS click_efficiency
FROM (SELECT *, nullif(total_trips, 0) AS trips FROM ({USER_VOLUME}))
JOIN ({USER_BOOKINGS}) USING (user_id)
JOIN ({USER_DISCOUNTS}) USING (user_id)
"""

USER_HOTEL_HUNTER = f"""
SELECT user_id, ads_hotel,
       ifnull((ads_hotel - lowest) / nullif(highest - lowest, 0), 0) AS scaled_hotel_ads,
       scaled_hotel_ads * hotel_discount_proportion * average_hotel_discount AS hotel_hunter_index
FROM (SELECT *, min(ads_hotel) OVER () AS lowest, max(ads_hotel) OVER () AS highest FROM ({USER_SPEND}))
JOIN ({USER_DISCOUNTS}) USING (user_id)
"""

USER_AGE_RECENCY_SQL = f"""
SELECT user_id,
       floor((DATE '2023-09-01' - any_value(birthdate)) / 365.25)::INT AS age,
       max(session_end)::DATE AS latest_session,
       (DATE '2023-09-01' - latest_session)::INT AS days_since_last_session
FROM ({ACTIVE_SESSIONS})
GROUP BY user_id
"""

ACTIVE_MEAN_AGE_SQL = f"""
SELECT count(*) AS active_users, count(age) AS users_with_age, avg(age) AS mean_age FROM ({USER_AGE_RECENCY_SQL})
"""

USER_PROFILE_SQL = f"""
SELECT user_id, birthdate, ifnull(gender, '') AS gender, married, has_children,
       ifnull(home_country, '') AS home_country, ifnull(home_city, '') AS home_city,
       latest_session, total_trips, total_cancellations, total_sessions, total_cancellation_rate,
       average_checked_bags, prefers_flights, prefers_hotels, prefers_both, conversion_rate,
       average_clicks, total_clicks, click_efficiency, average_hotel_discount, average_flight_discount,
       flight_discount_proportion, hotel_discount_proportion, both_discount_proportion, discount_responsiveness,
       total_hotel_usd_spent, total_flight_usd_spent,
       total_hotel_usd_spent + total_flight_usd_spent AS total_usd_spent, hotel_hunter_index
FROM users
JOIN ({USER_AGE_RECENCY_SQL}) USING (user_id)
JOIN ({USER_VOLUME}) USING (user_id)
JOIN ({USER_BOOKINGS}) USING (user_id)
JOIN ({USER_DISCOUNTS}) USING (user_id)
JOIN ({USER_SPEND}) USING (user_id)
JOIN ({USER_BEHAVIOUR}) USING (user_id)
JOIN ({USER_HOTEL_HUNTER}) USING (user_id)
"""

USER_NET_SPEND_SQL = f"""
WITH user_trips AS (
    SELECT user_id, trip_id, count(*) AS mentions, ifnull(bool_or(cancellation), false) AS cancelled
    FROM ({ACTIVE_SESSIONS})
    GROUP BY ALL
)
SELECT user_id,
       ifnull(sum(price * mentions), 0)::DOUBLE AS reported_usd,
       ifnull(sum(price), 0)::DOUBLE AS booked_usd,
       ifnull(sum(price) FILTER (cancelled), 0)::DOUBLE AS cancelled_usd,
       ifnull(sum(price) FILTER (NOT cancelled), 0)::DOUBLE AS net_usd
FROM user_trips LEFT JOIN ({TRIP_PRICES}) USING (trip_id)
GROUP BY ALL
"""

TRIP_LEDGER_SQL = """
SELECT trip_id,
       min(user_id) AS user_id,
       min(session_start) FILTER (cancellation IS NOT TRUE) AS booked_at,
       min(session_start) FILTER (cancellation) AS cancelled_at,
       count(*) FILTER (cancellation) > 0 AS cancelled,
       any_value(base_fare_usd)::DOUBLE AS flight_usd,
       any_value(hotel_per_room_usd::DOUBLE * rooms) AS hotel_usd
FROM sessions LEFT JOIN flights USING (trip_id) LEFT JOIN hotels USING (trip_id)
WHERE trip_id IS NOT NULL
GROUP BY trip_id
"""
