"""DuckDB reference queries for the session streams' output after all input is processed."""

from wayfolk.plans.engagement_sql import LABELLED_SESSIONS
from wayfolk.plans.loading_sql import DISTINCT_SESSIONS, LATEST_FEED_LINES

STREAM_SESSION_INGEST_SQL = DISTINCT_SESSIONS

STREAM_FEED_UPSERT_SQL = LATEST_FEED_LINES

STREAM_TRIBE_DAILY_SQL = f"""
SELECT cluster, session_date,
       count(*) FILTER (on_time) AS session_count,
       count(*) FILTER (on_time AND booking) AS bookings,
       count(*) FILTER (on_time AND cancellation) AS cancellations,
       count(*) FILTER (NOT on_time) AS late_sessions
FROM (SELECT *, session_start::DATE AS session_date, load_date - session_date <= 7 AS on_time FROM ({LABELLED_SESSIONS}))
WHERE session_start IS NOT NULL
GROUP BY ALL
"""

STREAM_TRIP_CANCELLATIONS_SQL = """
SELECT DISTINCT booking.session_id AS booking_session_id, cancelling.session_id AS cancel_session_id, trip_id,
       booking.user_id, date_sub('second', booking.session_start, cancelling.session_start) AS seconds_to_cancel
FROM sessions booking JOIN sessions cancelling USING (trip_id)
WHERE booking.cancellation IS NOT TRUE AND cancelling.cancellation
  AND cancelling.session_start BETWEEN booking.session_start AND booking.session_start + INTERVAL 720 HOUR
"""
