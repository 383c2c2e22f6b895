"""DuckDB SQL equivalents of the perk jobs, using the default settings."""

from wayfolk.operators.perk_sheet import APPLIES_TO, CATEGORIES, STANDARD_PERKS
from wayfolk.plans.user_metrics_sql import TRIBE_MEMBERS, TRIP_PRICES

PERK_CATALOGUE = f"""
SELECT id, cluster, name, ifnull(perk_code, 'PK' || (id::HUGEINT + 100)) AS perk_code, category,
       {", ".join(f"CASE WHEN {flag} THEN 'Yes' ELSE 'No' END AS {flag}" for flag in APPLIES_TO)}
FROM perks
"""

_PERK_VIOLATIONS = f"""
SELECT 'name_missing' AS rule_name, id FROM perks WHERE name IS NULL
UNION ALL SELECT 'name_too_long', id FROM perks WHERE length(name) > 255
UNION ALL SELECT 'code_too_long', id FROM perks WHERE length(perk_code) > 50
UNION ALL SELECT 'code_repeated', id FROM perks QUALIFY count(perk_code) OVER (PARTITION BY perk_code) > 1
UNION ALL SELECT 'bad_category', id FROM perks WHERE category NOT IN {CATEGORIES}
UNION ALL SELECT 'bad_status', id FROM perks WHERE status NOT IN ('Active', 'Inactive')
"""

PERK_INTEGRITY = f"""
WITH pairs AS (SELECT user_id, perk_id, count(*) AS row_count FROM perk_grants GROUP BY ALL)
SELECT rule_name, NULL::BIGINT AS user_id, id AS perk_id, 1::BIGINT AS row_count FROM ({_PERK_VIOLATIONS})
UNION ALL SELECT 'key_missing', * FROM pairs WHERE user_id IS NULL OR perk_id IS NULL
UNION ALL SELECT 'pair_repeated', * FROM pairs WHERE user_id IS NOT NULL AND perk_id IS NOT NULL AND row_count > 1
UNION ALL SELECT 'unknown_user', * FROM pairs ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL SELECT 'unknown_perk', * FROM pairs ANTI JOIN perks ON perk_id = id WHERE perk_id IS NOT NULL
"""

PERK_DATABASE_LOAD = f"""
SELECT user_id, perk_id, name AS perk_name, min(granted_at) AS granted_at, count(*) AS grant_rows
FROM perk_grants JOIN perks ON perk_id = id SEMI JOIN users USING (user_id) ANTI JOIN ({_PERK_VIOLATIONS}) USING (id)
GROUP BY 1, 2, 3
"""

USER_PERK_ASSIGNMENT = f"""
SELECT user_id, id AS perk_id, cluster, name AS perk_name FROM ({TRIBE_MEMBERS}) JOIN perks USING (cluster)
"""

_STANDARD_ROWS = ", ".join(
    str((perk_id, name, cluster, category, list(flags)))
    for perk_id, (name, cluster, category, flags) in enumerate(STANDARD_PERKS, start=1)
)

STANDARD_PERK_OFFERS = f"""
SELECT user_id, id::BIGINT AS perk_id, cluster, name AS perk_name, 'PK' || (100 + id) AS perk_code, category,
       {", ".join(f"if(list_contains(flags, '{flag}'), 'Yes', 'No') AS {flag}" for flag in APPLIES_TO)}
FROM ({TRIBE_MEMBERS}) JOIN (VALUES {_STANDARD_ROWS}) AS programme(id, name, cluster, category, flags) USING (cluster)
"""

USER_PERKS_MERGE = f"""
WITH held AS (
    SELECT user_id, perk_id, min(granted_at) AS first_grant, true AS is_held
    FROM perk_grants
    WHERE user_id IS NOT NULL AND perk_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_id, perk_id, if(is_held, first_grant, TIMESTAMP '2023-09-01') AS granted_at,
       CASE WHEN is_held IS NULL THEN 'inserted' WHEN cluster IS NULL THEN 'kept' ELSE 'confirmed' END AS merge_action
FROM held FULL JOIN ({USER_PERK_ASSIGNMENT}) USING (user_id, perk_id)
"""

_MEMBER_SPENDING = f"""
SELECT user_id, cluster, ifnull(sum(price), 0) AS spent
FROM ({TRIBE_MEMBERS}) JOIN sessions USING (user_id) LEFT JOIN ({TRIP_PRICES}) USING (trip_id)
GROUP BY ALL
"""

PERK_ELIGIBILITY = rf"""
SELECT user_id, id AS perk_id, spent::DOUBLE AS total_usd_spent,
       try_cast(regexp_extract(min_requirements, '^Minimum spend of \$(\d{{1,9}})$', 1) AS INT) AS minimum_usd,
       CASE WHEN status IS NULL OR status != 'Active' THEN 'inactive'
            WHEN availability_dates > DATE '2023-09-01' OR expiration_date < DATE '2023-09-01' THEN 'out_of_dates'
            WHEN minimum_usd IS NULL AND min_requirements IS NOT NULL THEN 'needs_review'
            WHEN spent < minimum_usd THEN 'below_minimum'
            ELSE 'eligible' END AS verdict
FROM ({_MEMBER_SPENDING}) JOIN perks USING (cluster)
"""

PERK_STOCK_ALLOCATION = f"""
SELECT perk_id, user_id, row_number() OVER (PARTITION BY perk_id ORDER BY total_usd_spent DESC, user_id) AS queue_no,
       total_usd_spent
FROM ({PERK_ELIGIBILITY}) JOIN perks ON perk_id = id
WHERE verdict = 'eligible'
QUALIFY queue_no <= ifnull(quantity_available, queue_no)
"""

PERK_COST_BY_TRIBE = f"""
WITH per_member AS (
    SELECT user_id, cluster, spent, count(id) AS perk_count, count(id) - count(cost_to_agency) AS unpriced,
           ifnull(sum(cost_to_agency), 0) AS perk_cost
    FROM ({_MEMBER_SPENDING}) LEFT JOIN perks USING (cluster)
    GROUP BY ALL
)
SELECT cluster, count(*) AS members, sum(perk_count)::BIGINT AS offers, sum(unpriced)::BIGINT AS unpriced_offers,
       sum(perk_cost)::DOUBLE AS cost_usd, sum(spent)::DOUBLE AS member_spend_usd,
       cost_usd / nullif(member_spend_usd, 0) AS cost_share
FROM per_member
GROUP BY cluster
"""

PERK_REDEMPTION_REVIEW = """
SELECT perk_id, tribe_labels.cluster, ifnull(tribe_labels.cluster = perks.cluster, false) AS own_tribe,
       count(DISTINCT user_id) AS holders,
       count(DISTINCT user_id) FILTER (redeemed IS NOT NULL) AS known_outcomes,
       count(DISTINCT user_id) FILTER (redeemed) AS redeemers,
       redeemers / nullif(known_outcomes, 0) AS redemption_rate,
       holders * cost_to_agency::DOUBLE AS cost_usd, cost_usd / nullif(redeemers, 0) AS cost_per_redeemer
FROM perk_grants JOIN users USING (user_id) LEFT JOIN tribe_labels USING (user_id) JOIN perks ON perk_id = id
GROUP BY 1, 2, 3, cost_to_agency
"""
