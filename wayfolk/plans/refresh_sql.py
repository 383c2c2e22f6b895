"""DuckDB SQL equivalent of the profile refresh as a full recompute, using the default settings."""

from wayfolk.plans.user_metrics_sql import USER_PROFILE_SQL

USER_PROFILE_REFRESH = f"""
WITH loads AS (
    SELECT user_id,
           count(*) FILTER (load_date < DATE '2023-07-01' AND session_start >= DATE '2023-01-04') > 7 AS was_active,
           max(load_date) >= DATE '2023-07-01' AS touched
    FROM sessions
    GROUP BY ALL
)
SELECT user_id, latest_session, total_sessions, total_trips, total_cancellations, conversion_rate,
       total_usd_spent, hotel_hunter_index,
       CASE WHEN NOT was_active THEN 'inserted' WHEN touched THEN 'updated' ELSE 'kept' END AS refresh_action
FROM ({USER_PROFILE_SQL}) JOIN loads USING (user_id)
"""
