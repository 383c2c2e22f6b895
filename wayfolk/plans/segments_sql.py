"""DuckDB SQL equivalents of the non-iterative segment jobs, using the default settings."""

from wayfolk.operators.features import FEATURES
from wayfolk.plans.features_sql import FEATURES_ZSCORE

_POINTS = f"""
SELECT user_id, cluster, [{", ".join(f"ifnull({feature}_zscaled, 0)" for feature in FEATURES)}] AS point
FROM ({FEATURES_ZSCORE}) LEFT JOIN tribe_labels USING (user_id)
"""

NEAREST_TRIBE_SCORING = f"""
WITH points AS ({_POINTS}),
centres AS (
    SELECT cluster, [{", ".join(f"avg(point[{axis + 1}])" for axis in range(len(FEATURES)))}] AS centre
    FROM points
    WHERE cluster IS NOT NULL
    GROUP BY cluster
)
SELECT user_id, points.cluster AS known_cluster, centres.cluster AS nearest_cluster,
       list_distance(point, centre) ** 2 AS squared_distance
FROM points, centres
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY squared_distance, nearest_cluster) = 1
"""

# Compute the silhouette score directly from its definition, using all pairwise squared distances between members.
TRIBE_SILHOUETTE = f"""
WITH points AS (SELECT * FROM ({_POINTS}) WHERE cluster IS NOT NULL),
to_clusters AS (
    SELECT one.user_id, one.cluster = other.cluster AS own, avg(list_distance(one.point, other.point) ** 2) AS mean
    FROM points one JOIN points other ON one.user_id != other.user_id
    GROUP BY one.user_id, one.cluster, other.cluster
),
compared AS (SELECT user_id, min(mean) FILTER (own) AS a, min(mean) FILTER (NOT own) AS b FROM to_clusters GROUP BY ALL)
SELECT cluster, count(*) AS members, avg(ifnull((b - a) / nullif(greatest(a, b), 0), 0)) AS mean_silhouette
FROM points LEFT JOIN compared USING (user_id)
GROUP BY ALL
"""
