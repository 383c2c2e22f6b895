"""DuckDB SQL queries for A/B test evaluation."""

from wayfolk.plans.user_metrics_sql import TRIBE_MEMBERS, TRIP_PRICES


def _activity_sql(period_filter: str) -> str:
    return f"""
WITH visits AS (SELECT DISTINCT * FROM sessions JOIN trial_members USING (user_id) WHERE {period_filter}),
visited AS (SELECT user_id, count(*) AS visit_count FROM visits GROUP BY ALL),
booked AS (
    SELECT user_id, count(trip_id) AS trip_count, sum(price) AS spent
    FROM (SELECT DISTINCT user_id, trip_id FROM visits WHERE cancellation IS NOT TRUE)
    LEFT JOIN ({TRIP_PRICES}) USING (trip_id)
    GROUP BY ALL
)
SELECT user_id, cluster, arm, ifnull(visit_count, 0) AS session_count, ifnull(trip_count, 0) AS trips,
       ifnull(trip_count / visit_count, 0) AS conversion_rate, ifnull(spent, 0)::DOUBLE AS usd_spent
FROM trial_members JOIN tribe_labels USING (user_id) LEFT JOIN visited USING (user_id) LEFT JOIN booked USING (user_id)
"""


def _arm_comparison_sql(outcomes_sql: str) -> str:
    return f"""
WITH measures AS (
    SELECT cluster, arm = 'treatment' AS treated, unnest(['session_count', 'conversion_rate', 'usd_spent']) AS metric,
           unnest([session_count, conversion_rate, usd_spent]) AS value
    FROM ({outcomes_sql})
    WHERE arm IN ('control', 'treatment')
),
arms AS (
    SELECT cluster, metric,
           count(*) FILTER (NOT treated) AS n0, count(*) FILTER (treated) AS n1,
           avg(value) FILTER (NOT treated) AS m0, avg(value) FILTER (treated) AS m1,
           var_samp(value) FILTER (NOT treated) AS v0, var_samp(value) FILTER (treated) AS v1
    FROM measures
    GROUP BY ALL
)
SELECT cluster, metric, n0 AS control_users, n1 AS treatment_users, m0 AS control_mean, m1 AS treatment_mean,
       m1 - m0 AS difference, sqrt(v0 / n0 + v1 / n1) AS standard_error,
       difference / nullif(standard_error, 0) AS t_value,
       difference / nullif(sqrt(((n0 - 1) * v0 + (n1 - 1) * v1) / (n0 + n1 - 2)), 0) AS effect_size,
       ifnull(abs(t_value) > 1.96, false) AS significant
FROM arms
"""


TRIAL_USER_OUTCOMES = _activity_sql("session_start >= enrolled_on")

TRIAL_EFFECTS = _arm_comparison_sql(TRIAL_USER_OUTCOMES)

TRIAL_BALANCE = _arm_comparison_sql(_activity_sql("session_start < enrolled_on"))

# Sample sizes to detect a 5% lift. 0.8416 is the z-score for 80% power.
TRIAL_SAMPLE_SIZES = f"""
WITH control AS (
    SELECT cluster, metric, avg(value) AS control_mean, stddev_samp(value) AS control_std
    FROM (UNPIVOT ({TRIAL_USER_OUTCOMES}) ON session_count, conversion_rate, usd_spent INTO NAME metric VALUE value)
    WHERE arm = 'control'
    GROUP BY ALL
),
planned AS (
    SELECT *, (SELECT count(*) FROM ({TRIBE_MEMBERS}) present WHERE present.cluster = control.cluster) AS members,
           2 * ((1.96 + 0.8416212335729143) * control_std / nullif(control_mean, 0)) ** 2 AS users_to_show_doubling
    FROM control
)
SELECT * EXCLUDE (users_to_show_doubling), ceil(users_to_show_doubling / 0.05 ** 2)::BIGINT AS users_per_arm,
       sqrt(users_to_show_doubling / nullif(members / 2, 0)) AS detectable_lift
FROM planned
"""
