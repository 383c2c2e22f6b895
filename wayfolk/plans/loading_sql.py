"""The loading jobs in DuckDB SQL."""

from wayfolk.sources.schemas import SESSION_FIELDS

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_TYPES = {
    "bigint": ("BIGINT", r"-?\d+"),
    "int": ("INT", r"-?\d+"),
    "decimal(4,2)": ("DOUBLE", r"-?\d\d?(\.\d\d?)?"),
    "boolean": ("BOOLEAN", "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]"),
    "timestamp_ntz": (
        "TIMESTAMP",
        rf"([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d {_TIME_PATTERN}",
    ),
    "string": ("VARCHAR", '[^"]*'),
}
_FIELDS = [
    (f"texts[{place}]", name, *_TYPES[kind])
    for place, (name, kind) in enumerate(SESSION_FIELDS.items(), 1)
]
_CAST_EXPRS = ", ".join(
    f"try_cast({text} AS {kind}) AS {name}" for text, name, kind, _ in _FIELDS
)
_INVALID_FIELD_CASES = " ".join(
    f"WHEN {text} IS NOT NULL AND (try_cast({text} AS {kind}) IS NULL OR NOT regexp_full_match({text}, '{pattern}')) "
    f"THEN '{name}'"
    for text, name, kind, pattern in _FIELDS
)
SESSION_COLUMNS = ", ".join(SESSION_FIELDS)

_PARSED_LINES = rf"""
SELECT line_id, file_name, raw_line, {_CAST_EXPRS},
       CASE WHEN len(texts) != 13 THEN NULL {_INVALID_FIELD_CASES} END AS bad_column,
       CASE WHEN len(texts) != 13 THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
            WHEN texts[1] IS NULL THEN 'missing_id' END AS reason
FROM (
    SELECT *, [nullif(nullif(regexp_replace(field, '(?s)^"(.*)"$', '\1'), ''), 'NaN')
               FOR field IN string_split(raw_line, ',')] AS texts
    FROM session_feed
)
WHERE texts[1] IS DISTINCT FROM 'session_id'
"""

SESSION_FEED_LOAD = (
    f"SELECT line_id, {SESSION_COLUMNS} FROM ({_PARSED_LINES}) WHERE reason IS NULL"
)

SESSION_FEED_REJECTS = f"""
SELECT line_id, file_name, raw_line, reason, bad_column FROM ({_PARSED_LINES}) WHERE reason IS NOT NULL
"""

LATEST_FEED_LINES = f"""
SELECT {SESSION_COLUMNS}, line_id FROM ({SESSION_FEED_LOAD})
QUALIFY line_id = max(line_id) OVER (PARTITION BY session_id)
"""

DISTINCT_SESSIONS = """
SELECT DISTINCT * REPLACE (
    flight_discount_amount::DOUBLE AS flight_discount_amount, hotel_discount_amount::DOUBLE AS hotel_discount_amount)
FROM sessions
"""

SESSION_UPSERT = f"""
WITH held AS (SELECT * EXCLUDE (load_date) FROM ({DISTINCT_SESSIONS})),
changes AS (SELECT {SESSION_COLUMNS} FROM ({LATEST_FEED_LINES}) EXCEPT FROM held)
SELECT *, if(session_id IN (SELECT session_id FROM held), 'updated', 'inserted') AS merge_action FROM changes
UNION ALL
SELECT *, 'unchanged' FROM held ANTI JOIN changes USING (session_id)
"""

SESSION_ARCHIVE_LOAD = """
SELECT ifnull(strftime(session_start, '%Y-%m'), 'unknown') AS session_month,
       count(*) AS rows_read,
       count(DISTINCT session_id) AS sessions_kept,
       rows_read - sessions_kept AS repeats_dropped,
       count(DISTINCT session_id) FILTER (load_date - session_start::DATE > 1) AS late_sessions
FROM sessions
GROUP BY 1
"""
