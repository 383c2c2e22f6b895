"""DuckDB SQL equivalents of the geospatial jobs, using the default settings."""

from wayfolk.plans.user_metrics_sql import ACTIVE_SESSIONS, UNCANCELLED_TRIPS


def with_distance(query: str, lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Add the geodesic ``distance_km`` to a query, using bisection on the azimuth with Vincenty's (1975) series."""
    return f"""
WITH RECURSIVE to_measure AS (SELECT *, {lat1} AS lat1, {lon1} AS lon1, {lat2} AS lat2, {lon2} AS lon2 FROM ({query})),
ends AS (
    SELECT row_number() OVER (ORDER BY lat1, lon1, lat2, lon2) AS route, *,
           1 / 298.257223563 AS f,
           atan((1 - f) * tan(radians(greatest(abs(lat1), abs(lat2))))) AS b1,
           atan((1 - f) * tan(radians(least(abs(lat1), abs(lat2))))) * if(lat1 * lat2 > 0, -1, 1) AS b2,
           radians(least(abs(lon1 - lon2) % 360, 360 - abs(lon1 - lon2) % 360)) AS target
    FROM (SELECT DISTINCT lat1, lon1, lat2, lon2 FROM to_measure)
    WHERE abs(lat1) <= 90 AND abs(lat2) <= 90 AND isfinite(lon1) AND isfinite(lon2)
),
halving(route, step, low, high, km) AS (
    SELECT route, 0, 0::DOUBLE, pi(), 0::DOUBLE FROM ends
    UNION ALL
    SELECT route, step + 1, if(reached < target, azimuth, low), if(reached < target, high, azimuth), length_km
    FROM (
        SELECT *,
               turn - (1 - c) * f * p * (arc + c * sin(arc) * (m + c * cos(arc) * (2 * m * m - 1))) AS reached,
               6378.137 * (1 - f) * a * (arc - b * sin(arc) * (m + b / 4 * (cos(arc) * (2 * m * m - 1)
                   - b / 6 * m * (4 * sin(arc) ** 2 - 3) * (4 * m * m - 3)))) AS length_km
        FROM (
            SELECT *,
                   atan2(sin(b1), n1) + atan2(sin(b2), n2) AS arc,
                   cos(atan2(sin(b1), n1) - atan2(sin(b2), n2)) AS m,
                   atan2(p * sin(b1), n1) + atan2(p * sin(b2), n2) AS turn,
                   1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))) AS a,
                   u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b,
                   f / 16 * (1 - p * p) * (4 + f * (1 + 3 * p * p)) AS c
            FROM (
                SELECT *, (low + high) / 2 AS azimuth, cos(b1) * sin(azimuth) AS p, cos(b1) * cos(azimuth) AS n1,
                       sqrt(n1 * n1 + abs(sin(b1 - b2) * sin(b1 + b2))) AS n2,
                       (1 - p * p) * (1 / (1 - f) ** 2 - 1) AS u
                FROM halving JOIN ends USING (route)
                WHERE step < 54
            )
        )
    )
),
lengths AS (
    SELECT lat1, lon1, lat2, lon2,
           CASE WHEN lat1 = lat2 AND (target = 0 OR abs(lat1) = 90) THEN 0
                WHEN b1 = 0 AND target <= (1 - f) * pi() THEN 6378.137 * target
                ELSE km END AS distance_km
    FROM halving JOIN ends USING (route)
    WHERE step = 54
)
SELECT * EXCLUDE (lat1, lon1, lat2, lon2) FROM to_measure LEFT JOIN lengths USING (lat1, lon1, lat2, lon2)
"""


_ROUTE = (
    "home_airport_lat",
    "home_airport_lon",
    "destination_airport_lat",
    "destination_airport_lon",
)

_ROUTE_TRIPS = f"""
SELECT {", ".join(_ROUTE)}, count(DISTINCT trip_id) AS trips
FROM sessions JOIN users USING (user_id) JOIN flights USING (trip_id)
GROUP BY ALL
"""

ROUTE_DISTANCES = f"SELECT * FROM ({with_distance(_ROUTE_TRIPS, *_ROUTE)}) WHERE distance_km IS NOT NULL"

SESSION_DISTANCES = f"SELECT user_id, session_id, trip_id, distance_km FROM ({with_distance(ACTIVE_SESSIONS, *_ROUTE)})"

USER_ADS_PER_KM = f"""
SELECT *, ifnull((ads_per_km - min(ads_per_km) OVER ())
                 / nullif(max(ads_per_km) OVER () - min(ads_per_km) OVER (), 0), 0) AS scaled_ads_per_km
FROM (
    SELECT user_id,
           ifnull(sum(flight_discount_amount * base_fare_usd), 0)::DOUBLE AS total_discount_usd,
           ifnull(sum(distance_km), 0) AS total_km,
           if(total_km = 0, 0, total_discount_usd / total_km) AS ads_per_km
    FROM ({with_distance(ACTIVE_SESSIONS, *_ROUTE)})
    GROUP BY user_id
)
"""

SPHERE_DISTANCE_ERROR = f"""
WITH on_sphere AS (
    SELECT distance_km, trips,
           radians(home_airport_lat) AS lat1, radians(destination_airport_lat) AS lat2,
           radians(destination_airport_lon - home_airport_lon) AS turn,
           sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin(turn / 2) ** 2 AS near,
           sin((lat2 + lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * cos(turn / 2) ** 2 AS far,
           abs(distance_km - 2 * 6371 * atan2(sqrt(near), sqrt(far))) AS error_km
    FROM ({ROUTE_DISTANCES})
    WHERE distance_km > 0
)
SELECT (floor(distance_km / 1000) * 1000)::INT AS band_km, count(*) AS routes, sum(trips)::BIGINT AS trips,
       avg(error_km) AS mean_error_km, max(error_km) AS max_error_km,
       max(error_km / distance_km) AS max_relative_error
FROM on_sphere
GROUP BY 1
"""

# Prefilter on latitude: one degree spans more than 110 km, so sites outside this bound cannot match.
_CANDIDATE_SITES = """
SELECT *
FROM (SELECT DISTINCT destination_airport_lat, destination_airport_lon FROM flights)
JOIN partner_sites ON abs(destination_airport_lat - site_lat) * 110 <= radius_km
WHERE isfinite(radius_km)
"""

GEOFENCED_OFFERS = f"""
SELECT DISTINCT user_id, trip_id, site_id, distance_km
FROM sessions
JOIN flights USING (trip_id)
JOIN ({with_distance(_CANDIDATE_SITES, *_ROUTE[2:], "site_lat", "site_lon")})
    USING (destination_airport_lat, destination_airport_lon)
ANTI JOIN (SELECT trip_id FROM sessions WHERE cancellation) USING (trip_id)
WHERE user_id IS NOT NULL AND distance_km <= radius_km
"""

_VALID_DESTINATIONS = """
SELECT trip_id, destination_airport_lat AS airport_lat, destination_airport_lon AS airport_lon
FROM flights
WHERE abs(airport_lat) <= 90 AND isfinite(airport_lon)
"""

HOTEL_LOCATIONS = f"""
SELECT hotel_name, airport_lat, airport_lon,
       sum(count(*)) OVER (PARTITION BY hotel_name)::BIGINT AS stays, count(*) / stays AS airport_share
FROM hotels JOIN ({_VALID_DESTINATIONS}) USING (trip_id)
WHERE hotel_name != ''
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY hotel_name ORDER BY count(*) DESC, airport_lat DESC, airport_lon DESC) = 1
"""

HOTEL_RECOMMENDATIONS = f"""
WITH flown AS (FROM ({UNCANCELLED_TRIPS}) JOIN ({_VALID_DESTINATIONS}) USING (trip_id) LEFT JOIN tribe_labels USING (user_id)),
stays AS (FROM flown JOIN hotels USING (trip_id) WHERE hotel_name != ''),
votes AS (
    SELECT flown.user_id, flown.trip_id, flown.cluster, hotel_name, (flown.cluster = stays.cluster) IS TRUE AS own
    FROM flown JOIN stays USING (airport_lat, airport_lon)
    WHERE flown.user_id IS NOT NULL AND flown.trip_id NOT IN (SELECT trip_id FROM hotels)
    QUALIFY own = max(own) OVER (PARTITION BY flown.trip_id)
)
SELECT user_id, trip_id, cluster,
       rank() OVER (PARTITION BY trip_id ORDER BY count(*) DESC, hotel_name)::INT AS hotel_rank,
       hotel_name, count(*) AS stays, own AS from_own_tribe
FROM votes
GROUP BY user_id, trip_id, cluster, hotel_name, own
QUALIFY hotel_rank <= 3
"""
