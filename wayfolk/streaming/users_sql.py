"""DuckDB reference queries for the user streams' output after all input is processed, using default settings."""

from wayfolk.plans.perks_sql import USER_PERK_ASSIGNMENT

STREAM_ELIGIBLE_USERS_SQL = """
SELECT user_id, count(*) AS recent_sessions, list(session_start ORDER BY session_start)[8] AS eligible_since
FROM sessions
WHERE user_id IS NOT NULL AND session_start >= TIMESTAMP '2023-01-04'
GROUP BY ALL
HAVING recent_sessions > 7
"""

STREAM_USER_TOTALS_SQL = """
SELECT user_id, count(*) AS total_sessions, count(trip_id) AS total_trips,
       count(DISTINCT trip_id) FILTER (cancellation) AS total_cancellations,
       sum(page_clicks)::BIGINT AS total_clicks,
       ifnull(sum(base_fare_usd), 0)::DOUBLE AS total_flight_usd_spent,
       ifnull(sum(hotel_per_room_usd::DECIMAL(28, 2) * rooms), 0)::DOUBLE AS total_hotel_usd_spent,
       max(session_end)::DATE AS latest_session
FROM sessions LEFT JOIN flights USING (trip_id) LEFT JOIN hotels USING (trip_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
"""

STREAM_PERK_AWARDS_SQL = f"""
SELECT user_id, perk_id, cluster FROM ({USER_PERK_ASSIGNMENT}) ANTI JOIN perk_grants USING (user_id, perk_id)
"""
