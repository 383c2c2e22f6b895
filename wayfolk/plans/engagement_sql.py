"""DuckDB reference queries for the engagement reporting jobs."""

from wayfolk.plans.user_metrics_sql import UNCANCELLED_TRIPS, TRIP_PRICES

LABELLED_SESSIONS = """
SELECT DISTINCT *, trip_id IS NOT NULL AND cancellation IS NOT TRUE AS booking
FROM sessions JOIN tribe_labels USING (user_id)
"""

TRIBE_MONTHLY_REVIEW = f"""
WITH monthly AS (
    SELECT cluster, date_trunc('month', session_start)::DATE AS session_month,
           count(DISTINCT user_id) AS visitors, count(*) AS session_count,
           count(*) FILTER (booking) AS bookings, count(*) FILTER (cancellation) AS cancellations,
           bookings / session_count AS booking_rate, ifnull(sum(price) FILTER (booking), 0)::DOUBLE AS booked_usd
    FROM ({LABELLED_SESSIONS}) LEFT JOIN ({TRIP_PRICES}) USING (trip_id)
    WHERE session_start IS NOT NULL
    GROUP BY 1, 2
)
SELECT monthly.*, earlier.booked_usd AS previous_booked_usd
FROM monthly
LEFT JOIN monthly earlier
    ON earlier.cluster = monthly.cluster AND earlier.session_month + INTERVAL 1 MONTH = monthly.session_month
"""

DISCOUNT_CONVERSION_CURVE = "UNION ALL".join(f"""
SELECT cluster, '{product}' AS product,
       if({product}_discount AND {product}_discount_amount > 0, {product}_discount_amount * 100, 0)::INT
           AS discount_percent,
       count(*) AS session_count, count(trip_id) FILTER ({product}_booked) AS bookings,
       bookings / session_count AS booking_rate
FROM ({LABELLED_SESSIONS})
WHERE cancellation IS NOT TRUE
GROUP BY 1, 2, 3
""" for product in ("flight", "hotel"))

SIGNUP_COHORT_RETENTION = """
WITH cohorts AS (
    SELECT user_id, date_trunc('month', sign_up_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM users
)
SELECT cohort_month, date_diff('month', cohort_month, session_start::DATE)::INT AS months_since, cohort_users,
       count(DISTINCT user_id) AS returning_users, returning_users / cohort_users AS retention
FROM sessions JOIN cohorts USING (user_id)
WHERE session_start >= cohort_month
GROUP BY 1, 2, 3
"""

TRIBE_PROMOTER_SCORE = """
WITH counted AS (
    SELECT cluster, score
    FROM trip_surveys JOIN tribe_labels USING (user_id)
    WHERE score BETWEEN 0 AND 10 AND trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, trip_id ORDER BY answered_at DESC NULLS LAST, survey_id DESC) = 1
)
SELECT cluster, count(*) AS answers,
       count(*) FILTER (score > 8) AS promoters, count(*) FILTER (score < 7) AS detractors,
       100 * (promoters - detractors) / answers AS promoter_score
FROM counted
GROUP BY cluster
"""

TRIBE_PEAK_SEASONS = f"""
WITH beginnings AS (
    SELECT trip_id, date_trunc('month', min(moment))::DATE AS travel_month
    FROM (SELECT trip_id, departure_time AS moment FROM flights UNION ALL SELECT trip_id, check_in_time FROM hotels)
    WHERE moment IS NOT NULL
    GROUP BY trip_id
),
monthly AS (
    SELECT cluster, travel_month, count(*) AS trips, sum(price)::DOUBLE AS booked_usd
    FROM ({UNCANCELLED_TRIPS})
    JOIN beginnings USING (trip_id) JOIN ({TRIP_PRICES}) USING (trip_id) JOIN tribe_labels USING (user_id)
    GROUP BY ALL
)
SELECT *, trips / avg(trips) OVER (PARTITION BY cluster) AS season_index,
       rank() OVER (PARTITION BY cluster ORDER BY trips DESC, travel_month) <= 3 AS is_peak
FROM monthly
"""

PERK_GRANT_IMPACT = """
WITH firsts AS (
    SELECT user_id, perk_id, min(granted_at)::DATE AS granted_on
    FROM perk_grants
    WHERE user_id IS NOT NULL AND granted_at IS NOT NULL AND perk_id IN (SELECT id FROM perks)
    GROUP BY ALL
),
logged AS (SELECT session_start::DATE AS day FROM sessions WHERE user_id IS NOT NULL),
paired AS (
    SELECT user_id, perk_id, session_start::DATE - granted_on AS gap,
           (granted_on - 30 >= (SELECT min(day) FROM logged) AND granted_on + 29 <= (SELECT max(day) FROM logged))
               IS TRUE AS periods_complete,
           trip_id IS NOT NULL AND cancellation IS NOT TRUE AS booking
    FROM firsts LEFT JOIN (SELECT DISTINCT * FROM sessions) USING (user_id)
)
SELECT perk_id, periods_complete, count(DISTINCT user_id) AS holders,
       count(*) FILTER (gap BETWEEN -30 AND -1) AS sessions_before,
       count(*) FILTER (gap BETWEEN -30 AND -1 AND booking) AS bookings_before,
       count(*) FILTER (gap BETWEEN 0 AND 29) AS sessions_after,
       count(*) FILTER (gap BETWEEN 0 AND 29 AND booking) AS bookings_after,
       bookings_before / nullif(sessions_before, 0) AS booking_rate_before,
       bookings_after / nullif(sessions_after, 0) AS booking_rate_after
FROM paired
GROUP BY perk_id, periods_complete
"""
