"""Identify active users: known users whose recent session count exceeds a threshold.

Session rows are counted as logged, without deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from wayfolk.functions.dates import midnight_literal
from wayfolk.functions.formulas import to_named_columns
from wayfolk.settings import Settings
from wayfolk.sizing import get_window_group_limit_threshold


def is_recent(settings: Settings) -> str:
    """Return a SQL predicate for sessions that start on or after the activity cutoff."""
    return f"session_start >= {midnight_literal(settings.cutoff)}"


def is_eligible(settings: Settings) -> str:
    """Return a SQL predicate for users whose ``recent_sessions`` exceeds the session threshold."""
    return f"recent_sessions > {settings.session_threshold}"


def filter_recent_sessions(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Return the recent sessions that have a non-null ``user_id``."""
    return sessions.where(f"user_id IS NOT NULL AND {is_recent(settings)}")


def eligible_users(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Return the user ids, known or not, above the recent session threshold. Also supports streaming DataFrames."""
    session_counts = (
        filter_recent_sessions(sessions, settings)
        .groupBy("user_id")
        .agg(expr("count(*) AS recent_sessions"))
    )
    return session_counts.where(is_eligible(settings))


def compute_eligibility_progress(
    recent_sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return each user's recent session count and earliest start times, up to the number required to qualify.

    Spark pushes a small ``row_number`` limit below the shuffle, which avoids skew from users with many sessions.
    A limit too large for that pushdown is first applied per user and input partition.
    """
    required_sessions = settings.session_threshold + 1

    def take_earliest(df: DataFrame, partition_by: str) -> DataFrame:
        ranked_df = df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY session_start) AS place",
        )
        return ranked_df.where(f"place <= {required_sessions}").drop("place")

    candidates = recent_sessions
    if required_sessions > get_window_group_limit_threshold(
        recent_sessions.sparkSession
    ):
        candidates = take_earliest(
            recent_sessions.withColumn("origin", spark_partition_id()),
            "user_id, origin",
        )
    earliest_by_user = take_earliest(candidates, "user_id").groupBy("user_id")
    session_counts = recent_sessions.groupBy("user_id").agg(
        expr("count(*) AS recent_sessions")
    )
    return session_counts.join(
        earliest_by_user.agg(
            expr("sort_array(collect_list(session_start)) AS earliest_starts")
        ),
        "user_id",
    )


def active_users(
    users: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Filter ``users`` to those above the recent session threshold."""
    return users.join(eligible_users(sessions, settings), "user_id", "left_semi")


def tribe_members(
    labels: DataFrame, users: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return the tribe labels of active users."""
    return labels.join(active_users(users, sessions, settings), "user_id", "left_semi")


def sweep_thresholds(
    users: DataFrame, sessions: DataFrame, settings: Settings, max_threshold: int
) -> DataFrame:
    """Count the users, session rows and trip rows retained at each threshold from 0 to ``max_threshold``.

    Users are first binned by the highest threshold they exceed, so all thresholds are evaluated in a single pass.
    """
    count_exprs = {
        "recent": f"count_if({is_recent(settings)})",
        "session_rows": "count(*)",
        "trip_rows": "count(trip_id)",
    }
    user_counts = (
        sessions.groupBy("user_id")
        .agg(*to_named_columns(count_exprs))
        .where("recent > 0")
        .join(users, "user_id", "left_semi")
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("kept_users", "session_rows", "trip_rows")
    }
    bins = user_counts.groupBy(
        expr(f"least(recent - 1, {max_threshold}) AS cleared")
    ).agg(*to_named_columns(sum_exprs | {"kept_users": "count(*)"}))
    retained_counts = bins.selectExpr(
        "explode(sequence(0L, cleared)) AS id", *sum_exprs
    )
    zero_counts = users.sparkSession.range(
        0, max_threshold + 1, numPartitions=1
    ).selectExpr("id", "0L", "0L", "0L")
    return (
        retained_counts.union(zero_counts)
        .groupBy(expr("int(id) AS threshold"))
        .agg(*to_named_columns(sum_exprs))
    )
