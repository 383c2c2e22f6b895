"""DuckDB SQL queries for the tribe reports, using the default settings."""

from wayfolk.operators.tribes import TRIBES
from wayfolk.plans.features_sql import (
    ENRICHED_PROFILE,
    FEATURE_NAMES,
    FEATURES_ZSCORE,
    min_max,
    unpivot_features,
)
from wayfolk.plans.user_metrics_sql import (
    ACTIVE_USERS,
    TRIBE_MEMBERS,
    USER_AGE_RECENCY_SQL,
    USER_PROFILE_SQL,
)

_TRIBE_NAMES = f"""
FROM (VALUES {", ".join(str((cluster, tribe.name, tribe.main_perk)) for cluster, tribe in TRIBES.items())})
    AS tribe_names(cluster, tribe, main_perk)
"""

TRIBE_ASSIGNMENT = f"""
SELECT user_id, cluster, tribe, main_perk
FROM ({ACTIVE_USERS}) LEFT JOIN tribe_labels USING (user_id) LEFT JOIN ({_TRIBE_NAMES}) USING (cluster)
"""

TRIBE_REPORT_PACK = f"""
SELECT cluster, tribe,
       sum(prefers_flights) AS sum_prefers_flights,
       sum(prefers_hotels) AS sum_prefers_hotels,
       sum(prefers_both) AS sum_prefers_both,
       sum(total_trips)::BIGINT AS sum_total_trips,
       sum(total_cancellations)::BIGINT AS sum_total_cancellations,
       sum(conversion_rate) AS sum_conversion_rate,
       sum(total_hotel_usd_spent) AS sum_total_hotel_usd_spent,
       sum(total_flight_usd_spent) AS sum_total_flight_usd_spent,
       sum(total_usd_spent) AS sum_total_usd_spent,
       sum(discount_responsiveness) AS sum_discount_responsiveness,
       sum(average_flight_discount) AS sum_average_flight_discount,
       sum(average_hotel_discount) AS sum_average_hotel_discount,
       count(age) AS users_with_age,
       avg(age) AS mean_age,
       avg(average_clicks) AS mean_average_clicks
FROM ({USER_PROFILE_SQL})
JOIN ({USER_AGE_RECENCY_SQL}) USING (user_id)
JOIN tribe_labels USING (user_id)
LEFT JOIN ({_TRIBE_NAMES}) USING (cluster)
GROUP BY ALL
"""

TRIBE_FEATURE_MEANS = f"""
SELECT cluster, feature, count(value) AS value_count, avg(value) AS mean_zscore
FROM ({unpivot_features(FEATURES_ZSCORE, "_zscaled")}) JOIN tribe_labels USING (user_id)
GROUP BY ALL
"""

TRIBE_HEATMAP_TABLE = f"""
SELECT feature || '_zscaled' AS feature,
       max(mean_zscore) FILTER (cluster = 0) AS discount_enthusiasts,
       max(mean_zscore) FILTER (cluster = 1) AS balanced_travellers,
       max(mean_zscore) FILTER (cluster = 2) AS hotel_discount_lovers,
       max(mean_zscore) FILTER (cluster = 3) AS jet_set_indecisive,
       max(mean_zscore) FILTER (cluster = 4) AS hotel_loyalists
FROM ({FEATURE_NAMES}) LEFT JOIN ({TRIBE_FEATURE_MEANS}) USING (feature)
GROUP BY 1
"""

TRIBE_AUTO_LABELS = f"""
WITH scaled AS (
    SELECT user_id, {min_max("total_sessions")} AS visits, {min_max("average_checked_bags")} AS bags,
           {min_max("conversion_rate")} AS converted, {min_max("total_hotel_usd_spent")} AS hotel_spend
    FROM ({USER_PROFILE_SQL})
)
SELECT cluster, avg(visits) AS mean_sessions, avg(bags) AS mean_bags,
       avg(converted) AS mean_conversion, avg(hotel_spend) AS mean_hotel_spend,
       trim('Cluster Type: ' || concat_ws(', ',
           if(mean_sessions > 0.7, 'High Activity', NULL), if(mean_bags > 0.5, 'Luggage Preferring', NULL),
           if(mean_conversion > 0.5, 'High Conversion', NULL), if(mean_hotel_spend > 0.7, 'Hotel Lover', NULL)
       )) AS cluster_label
FROM scaled JOIN tribe_labels USING (user_id)
GROUP BY cluster
"""

TRIBE_EXTRA_METRICS = f"""
SELECT cluster, count(*) AS members,
       avg(average_checked_bags) AS mean_average_checked_bags,
       avg(flight_hunter_index) AS mean_flight_hunter_index,
       avg(hotel_hunter_index) AS mean_hotel_hunter_index,
       avg(click_efficiency) AS mean_click_efficiency,
       avg(total_sessions) AS mean_total_sessions,
       avg(days_since_last_session) AS mean_days_since_last_session
FROM ({ENRICHED_PROFILE}) JOIN ({USER_AGE_RECENCY_SQL}) USING (user_id) JOIN tribe_labels USING (user_id)
GROUP BY ALL
"""

TRIBE_DEMOGRAPHICS = f"""
SELECT cluster, trait, ifnull(value, '') AS trait_value, count(*) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster, trait) AS share
FROM (
    SELECT cluster, unnest(['gender', 'married', 'has_children', 'home_country']) AS trait,
           unnest([gender, married::VARCHAR, has_children::VARCHAR, home_country]) AS value
    FROM ({TRIBE_MEMBERS})
)
GROUP BY 1, 2, 3
"""

_SIGNATURES = ", ".join(
    str((cluster, *term))
    for cluster, tribe in TRIBES.items()
    for term in tribe.signature.items()
)

USER_PERK_AFFINITY = f"""
SELECT user_id, main_perk, avg(weight * ifnull(value, 0)) AS affinity,
       row_number() OVER (PARTITION BY user_id ORDER BY round(affinity, 9) DESC, cluster)::INT AS affinity_rank
FROM ({unpivot_features(FEATURES_ZSCORE, "_zscaled")})
JOIN (VALUES {_SIGNATURES}) AS signatures(cluster, feature, weight) USING (feature)
JOIN ({_TRIBE_NAMES}) USING (cluster)
GROUP BY user_id, cluster, main_perk
"""
