"""DuckDB SQL equivalents of the feature jobs, using the default settings."""

from wayfolk.operators.features import FEATURES
from wayfolk.plans.geography_sql import USER_ADS_PER_KM
from wayfolk.plans.user_metrics_sql import USER_AGE_RECENCY_SQL, USER_PROFILE_SQL

FEATURE_NAMES = f"SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS place"


def min_max(column: str) -> str:
    """Return a SQL expression that min-max scales a column to [0, 1] over all rows."""
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    return f"if({min_expr} = {max_expr}, {column} * 0, ({column} - {min_expr}) / ({max_expr} - {min_expr}))"


def z_score(column: str) -> str:
    """Return a SQL expression that standardises a column over all rows."""
    z_score_expr = f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
    return f"if(min({column}) OVER () = max({column}) OVER (), {column} * 0, {z_score_expr})"


def unpivot_features(query: str, suffix: str = "") -> str:
    """Unpivot a query's feature columns into rows of ``feature``, ``place``, ``value`` and ``user_id``."""
    value_exprs = ", ".join(f"{feature}{suffix}::DOUBLE" for feature in FEATURES)
    return f"{FEATURE_NAMES}, unnest([{value_exprs}]) AS value, user_id FROM ({query})"


ENRICHED_PROFILE = f"""
SELECT *, scaled_ads_per_km * flight_discount_proportion * average_flight_discount AS flight_hunter_index
FROM ({USER_PROFILE_SQL}) JOIN (SELECT user_id, scaled_ads_per_km FROM ({USER_ADS_PER_KM})) USING (user_id)
"""

FEATURE_TABLE = f"""
SELECT user_id, {", ".join(FEATURES)} FROM ({ENRICHED_PROFILE}) JOIN ({USER_AGE_RECENCY_SQL}) USING (user_id)
"""

FEATURE_SCALER_FIT = f"""
SELECT feature, count(value) AS value_count, count(user_id) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM ({FEATURE_NAMES}) LEFT JOIN ({unpivot_features(FEATURE_TABLE)}) USING (feature)
GROUP BY ALL
"""

FEATURES_MINMAX = f"""
SELECT user_id, {", ".join(f"{min_max(feature)} AS scaled_{feature}" for feature in FEATURES)} FROM ({FEATURE_TABLE})
"""

FEATURES_ZSCORE = f"""
SELECT user_id, {", ".join(f"{z_score(feature)} AS {feature}_zscaled" for feature in FEATURES)} FROM ({FEATURE_TABLE})
"""

_CORRELATIONS = f"""
WITH behaviours AS (SELECT * FROM ({FEATURE_NAMES}) WHERE feature != 'age'),
cells AS ({unpivot_features(FEATURE_TABLE)}),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS r
    FROM cells a JOIN cells b USING (user_id)
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.place AS place_a, b.place AS place_b,
       (SELECT r FROM measured WHERE measured.feature_a = a.feature AND measured.feature_b = b.feature) AS r
FROM behaviours a, behaviours b
"""

FEATURE_CORRELATION = f"SELECT feature_a, feature_b, r FROM ({_CORRELATIONS})"

HIGH_CORRELATION_PAIRS = f"""
SELECT feature_a, feature_b, abs(r) AS abs_r,
       row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature_a, feature_b)::INT AS pair_rank
FROM ({_CORRELATIONS})
WHERE place_a < place_b AND abs(r) > 0.8
"""

FEATURE_PRUNING = f"""
WITH RECURSIVE strong AS MATERIALIZED (SELECT * FROM ({_CORRELATIONS}) WHERE place_a < place_b AND abs(r) > 0.8),
walk(next_place, kept_places) AS (
    SELECT 0, []::INT[]
    UNION ALL
    SELECT next_place + 1,
           if(EXISTS (FROM strong WHERE place_b = next_place AND list_contains(kept_places, place_a)),
              kept_places, list_append(kept_places, next_place))
    FROM walk
    WHERE next_place < {len(FEATURES)}
),
dropped AS (
    SELECT feature_b AS feature, arg_min(feature_a, place_a) AS dropped_for, arg_min(abs(r), place_a) AS abs_r
    FROM strong
    WHERE place_a IN (SELECT unnest(kept_places) FROM walk)
    GROUP BY ALL
)
SELECT feature, dropped_for IS NULL AS kept, dropped_for, abs_r FROM ({FEATURE_NAMES}) LEFT JOIN dropped USING (feature)
"""

TOP_BARGAIN_HUNTERS = f"""
SELECT product,
       row_number() OVER (PARTITION BY product ORDER BY round(hunter_index, 9) DESC, user_id)::INT AS hunter_rank,
       user_id, hunter_index
FROM (
    SELECT user_id, unnest(['flight', 'hotel']) AS product,
           unnest([flight_hunter_index, hotel_hunter_index]) AS hunter_index
    FROM ({ENRICHED_PROFILE})
)
WHERE hunter_index > 0
QUALIFY hunter_rank <= 100
"""
