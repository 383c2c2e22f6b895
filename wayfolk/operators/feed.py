"""Parse and validate the raw lines of CSV session exports.

The exports use a strict subset of CSV: every comma is a delimiter, and a field may be wrapped in
one pair of double quotes. Spark's CSV reader and casts are more permissive (padding, plus signs,
partial times) and would silently round amounts, so each field must first match its type's regex.
"""

from pyspark.sql import DataFrame

from wayfolk.functions.formulas import with_formulas, with_columns_no_pushdown
from wayfolk.operators.ordering import latest_per_key
from wayfolk.sources.schemas import SESSION_FEED_SCHEMA, SESSION_FIELDS

# The validation regex for each data type, and the two representations of null.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "decimal(4,2)": r"-?[0-9]{1,2}(\.[0-9]{1,2})?",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    "string": r'[^"]*',
}
NULL_VALUES = ("", "NaN")

# Strip enclosing quotes and replace NaN with an empty field. Most lines need neither and skip the regex.
_NORMALIZED_LINE_EXPR = r"""
    if(contains(raw_line, '"') OR contains(raw_line, 'NaN'),
       regexp_replace(raw_line, r'(?<![^,])(?:NaN|"NaN"|"([^,]*)")(?![^,])', '$1'),
       raw_line)
"""


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed columns. Invalid lines get a non-null ``reason`` instead of raising."""
    split_df = with_columns_no_pushdown(
        lines, {"_fields": f"split({_NORMALIZED_LINE_EXPR}, ',')"}
    )
    raw_field_exprs = {
        f"_{name}": f"nullif(get(_fields, {index}), '')"
        for index, name in enumerate(SESSION_FIELDS)
    }
    cast_exprs = {
        name: rf"if(_{name} RLIKE r'\A{TYPE_PATTERNS[data_type]}\z', try_cast(_{name} AS {data_type}), NULL)"
        for name, data_type in SESSION_FIELDS.items()
    }
    typed_df = with_columns_no_pushdown(
        with_formulas(split_df, raw_field_exprs).where(
            "_session_id IS DISTINCT FROM 'session_id'"
        ),
        cast_exprs,
    )

    has_wrong_field_count = f"size(_fields) != {len(SESSION_FIELDS)}"
    invalid_value_cases = " ".join(
        f"WHEN {name} IS NULL AND _{name} IS NOT NULL THEN '{name}'"
        for name in SESSION_FIELDS
    )
    validation_exprs = {
        "bad_column": f"CASE WHEN {has_wrong_field_count} THEN NULL {invalid_value_cases} END",
        "reason": f"""
            CASE WHEN {has_wrong_field_count} THEN 'field_count'
                 WHEN bad_column IS NOT NULL THEN 'bad_value'
                 WHEN session_id IS NULL THEN 'missing_id' END
        """,
    }
    return with_formulas(typed_df, validation_exprs).selectExpr(
        *SESSION_FEED_SCHEMA, *SESSION_FIELDS, *validation_exprs
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, with the column types of the sessions table."""
    return parsed_df.where("reason IS NULL").selectExpr("line_id", *SESSION_FIELDS)


def select_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected raw lines, with the rejection reason and the first invalid column."""
    return parsed_df.where("reason IS NOT NULL").selectExpr(
        *SESSION_FEED_SCHEMA, "reason", "bad_column"
    )


def get_latest_sessions(parsed_df: DataFrame) -> DataFrame:
    """Return the most recently delivered valid row for each session."""
    return latest_per_key(select_valid_rows(parsed_df), ["session_id"], "line_id")
