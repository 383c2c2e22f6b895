"""Data quality checks that report violations in the booking logs without modifying the data."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from wayfolk.functions.dates import day
from wayfolk.functions.formulas import matching_labels, to_named_columns
from wayfolk.functions.geodesy import LatLon
from wayfolk.operators.trips import IS_CANCELLING
from wayfolk.settings import Settings
from wayfolk.sources.literals import create_literal_df
from wayfolk.sources.schemas import DESTINATION_COORD_COLUMNS, HOME_COORD_COLUMNS

_MAX_ERROR_EXAMPLES = 5


class DuplicateKeyError(ValueError):
    """Raised when a unique key has duplicates, which would cause join fan-out."""


def require_unique(tables: Mapping[str, DataFrame], key: str) -> None:
    """Raise ``DuplicateKeyError`` if any table has duplicate non-null values of ``key``."""
    keys = reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS source", key) for name, df in tables.items()),
    )
    key_counts = keys.where(f"{key} IS NOT NULL").groupBy("source", key).count()
    if (
        duplicates := key_counts.where("count > 1")
        .orderBy(desc("count"))
        .take(_MAX_ERROR_EXAMPLES)
    ):
        examples = ", ".join(
            f"{value!r} ({count} times in {source})"
            for source, value, count in duplicates
        )
        raise DuplicateKeyError(f"{key} is not unique, for example {examples}")


def find_key_violations(
    users: DataFrame, sessions: DataFrame, flights: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Find duplicate sessions and referential integrity violations, counting affected rows per rule and key."""
    session_agg_exprs = {"copies": "count(*)", "anonymous": "count_if(user_id IS NULL)"}
    session_violations = _unpivot_violations(
        sessions.groupBy("session_id").agg(*to_named_columns(session_agg_exprs)),
        "session_id",
        {"repeated_session": "if(copies > 1, copies, 0)", "missing_user": "anonymous"},
    )

    sessions_per_user = (
        sessions.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(expr("count(*) AS visits"))
    )
    user_violations = _unpivot_violations(
        sessions_per_user.join(users, "user_id", "left_anti"),
        "user_id",
        {"unknown_user": "visits"},
    )

    # Union the three tables so that a single aggregation covers all five trip rules.
    trip_references = [
        sessions.where("trip_id IS NOT NULL").selectExpr(
            "trip_id",
            "true AS session",
            "flight_booked",
            "hotel_booked",
            f"{IS_CANCELLING} AS cancelling",
        ),
        flights.selectExpr("trip_id", "true AS flight"),
        hotels.selectExpr("trip_id", "true AS hotel"),
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        trip_references,
    )
    trip_violations = _unpivot_violations(
        union_df.groupBy("trip_id").agg(
            *to_named_columns(
                {f"{flag}_rows": f"count_if({flag})" for flag in union_df.columns[1:]}
            )
        ),
        "trip_id",
        {
            "missing_flight": "if(flight_rows = 0, flight_booked_rows, 0)",
            "missing_hotel": "if(hotel_rows = 0, hotel_booked_rows, 0)",
            "orphan_flight": "if(session_rows = 0, flight_rows, 0)",
            "orphan_hotel": "if(session_rows = 0, hotel_rows, 0)",
            "cancelled_without_booking": "if(cancelling_rows = session_rows, session_rows, 0)",
        },
    )
    return session_violations.union(user_violations).union(trip_violations)


def build_value_rules(settings: Settings) -> dict[str, dict[str, str]]:
    """Return the SQL predicates that flag invalid rows in each table. Null values are never flagged."""
    return {
        "users": {
            "future_birthdate": f"birthdate > {day(settings.as_of)}",
            "bad_coordinates": _has_invalid_coordinates(HOME_COORD_COLUMNS),
        },
        "sessions": {
            "negative_duration": "session_end < session_start",
            "negative_clicks": "page_clicks < 0",
            "bad_discount": "flight_discount_amount NOT BETWEEN 0 AND 1 OR hotel_discount_amount NOT BETWEEN 0 AND 1",
        },
        "flights": {
            "bad_coordinates": _has_invalid_coordinates(DESTINATION_COORD_COLUMNS),
            "negative_duration": "return_time < departure_time",
            "negative_price": "base_fare_usd < 0",
        },
        "hotels": {
            "negative_duration": "check_out_time < check_in_time",
            "negative_price": "hotel_per_room_usd < 0",
            "no_rooms": "rooms < 1",
        },
    }


def find_value_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per table, row key (the table's first column) and violated rule."""
    violations = [
        tables[name]
        .where(" OR ".join(table_rules.values()))
        .selectExpr(
            f"'{name}' AS table_name",
            f"string({tables[name].columns[0]}) AS row_key",
            f"explode({matching_labels(table_rules)}) AS rule_name",
        )
        for name, table_rules in rules.items()
    ]
    return reduce(DataFrame.union, violations).distinct()


def summarise_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty-string and exact distinct counts for every column.

    Columns are scanned separately, then unioned and aggregated by data type. A separate distinct count
    per column would shuffle every value padded to the full width of its table.
    """
    columns = [
        (name, column, data_type)
        for name, df in tables.items()
        for column, data_type in df.dtypes
    ]
    dfs_by_type = defaultdict(list)
    for index, (name, column, data_type) in enumerate(columns):
        dfs_by_type[data_type].append(
            tables[name].selectExpr(f"{index} AS place", f"{column} AS value")
        )
    frequencies = [
        reduce(DataFrame.union, column_dfs)
        .groupBy("place", "value")
        .count()
        .selectExpr(
            "place",
            "count",
            "value IS NULL",
            "value = ''" if data_type == "string" else "false",
        )
        for data_type, column_dfs in dfs_by_type.items()
    ]
    value_counts = reduce(DataFrame.union, frequencies).toDF(
        "place", "count", "is_null", "is_empty"
    )

    agg_exprs = {
        "row_count": "sum(count)",
        "null_count": "sum(count) FILTER (WHERE is_null)",
        "empty_count": "sum(count) FILTER (WHERE is_empty)",
        "distinct_count": "count_if(NOT is_null)",
    }
    lookup_rows = [
        (index, name, column) for index, (name, column, _) in enumerate(columns)
    ]
    column_lookup = create_literal_df(
        value_counts.sparkSession,
        lookup_rows,
        "place int, table_name string, column_name string",
    )
    summary = column_lookup.join(
        broadcast(value_counts.groupBy("place").agg(*to_named_columns(agg_exprs))),
        "place",
        "left",
    )
    return summary.selectExpr(
        "table_name",
        "column_name",
        *(f"coalesce({name}, 0) AS {name}" for name in agg_exprs),
    )


def _unpivot_violations(
    counts_df: DataFrame, key: str, violation_count_exprs: Mapping[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{rule}', {count_expr}" for rule, count_expr in violation_count_exprs.items()
    )
    unpivoted_df = counts_df.selectExpr(
        key,
        f"stack({len(violation_count_exprs)}, {stack_args}) AS (rule_name, row_count)",
    )
    return unpivoted_df.where("row_count > 0").selectExpr(
        "rule_name", f"string({key}) AS key_value", "row_count"
    )


def _has_invalid_coordinates(lat_lon: LatLon) -> str:
    # Spark treats NaN as greater than any number, so this also flags NaN.
    return f"abs({lat_lon[0]}) > 90 OR abs({lat_lon[1]}) > 180"
