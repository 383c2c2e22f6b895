"""DuckDB SQL equivalents of the non-iterative scoring jobs, using the default settings."""

from wayfolk.operators.features import FEATURES
from wayfolk.plans.features_sql import (
    FEATURE_SCALER_FIT,
    FEATURE_TABLE,
    unpivot_features,
)
from wayfolk.plans.loading_sql import SESSION_UPSERT
from wayfolk.plans.perks_sql import PERK_ELIGIBILITY
from wayfolk.plans.scoring import SNAPSHOT_DATES
from wayfolk.plans.user_metrics_sql import USER_PROFILE_SQL

_Z_SCORE = (
    "ifnull((value - mean_value) / if(min_value < max_value, std_value, NULL), 0)"
)

_MODEL = f"""
scaling AS MATERIALIZED ({FEATURE_SCALER_FIT}),
centres AS MATERIALIZED (
    SELECT cluster, feature, avg({_Z_SCORE}) AS coordinate
    FROM ({unpivot_features(FEATURE_TABLE)}) JOIN scaling USING (feature) JOIN tribe_labels USING (user_id)
    GROUP BY ALL
)
"""


def _nearest_tribes_sql(features_query: str) -> str:
    return f"""
    SELECT user_id, cluster, sum(({_Z_SCORE} - coordinate) ** 2 ORDER BY feature) AS squared_distance
    FROM ({unpivot_features(features_query)}) JOIN scaling USING (feature) JOIN centres USING (feature)
    GROUP BY user_id, cluster
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY squared_distance, cluster) = 1
    """


_SNAPSHOTS = " UNION ALL ".join(f"""(
    WITH sessions AS (FROM main.sessions WHERE load_date < DATE '{snapshot_date}')
    SELECT *, DATE '{snapshot_date}' AS day FROM ({_nearest_tribes_sql(FEATURE_TABLE.replace("2023-09-01", str(snapshot_date)))})
    )""" for snapshot_date in SNAPSHOT_DATES)

TRIBE_HISTORY_BACKFILL = f"""
WITH {_MODEL},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day)
              - row_number() OVER (PARTITION BY user_id, cluster ORDER BY day) AS run
    FROM ({_SNAPSHOTS})
)
SELECT user_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY user_id ORDER BY min(day)) AS valid_to,
       cluster, avg(squared_distance) AS mean_squared_distance
FROM placed
GROUP BY user_id, cluster, run
"""

FEED_TO_PERKS = f"""
WITH {_MODEL},
merged AS MATERIALIZED ({SESSION_UPSERT}),
members AS MATERIALIZED (
    WITH sessions AS (FROM merged)
    SELECT user_id, total_sessions, total_clicks, latest_session, total_usd_spent,
           tribe_labels.cluster IS NOT NULL AS is_labelled, ifnull(tribe_labels.cluster, nearest.cluster) AS cluster
    FROM ({USER_PROFILE_SQL})
    LEFT JOIN tribe_labels USING (user_id)
    LEFT JOIN ({_nearest_tribes_sql(FEATURE_TABLE)}) AS nearest USING (user_id)
),
due AS (
    WITH sessions AS (FROM merged), tribe_labels AS (SELECT user_id, cluster FROM members)
    SELECT user_id, list(perk_id ORDER BY perk_id) AS perk_ids
    FROM ({PERK_ELIGIBILITY}) ANTI JOIN perk_grants USING (user_id, perk_id)
    WHERE verdict = 'eligible'
    GROUP BY user_id
)
SELECT members.*, ifnull(perk_ids, []) AS new_perk_ids FROM members LEFT JOIN due USING (user_id)
"""
