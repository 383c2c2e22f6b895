"""Approximate aggregations using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, spark_partition_id

from wayfolk.functions.dates import month_label, month_start
from wayfolk.functions.formulas import double, to_named_columns
from wayfolk.operators.scaling import aggregate_per_feature
from wayfolk.sources.literals import create_literal_df

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Tracking this many users bounds each count's error at 0.03% of the total row count.
MAX_TRACKED_USERS = 10_000
# Partial sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 64


def monthly_summaries(sessions: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of users and trips for each month."""
    agg_exprs = {
        "session_rows": "count(*)",
        "visitor_sketch": f"hll_sketch_agg(user_id, {HLL_LOG_REGISTERS})",
        "trip_sketch": f"hll_sketch_agg(trip_id, {HLL_LOG_REGISTERS})",
    }
    dated_sessions = sessions.where("session_start IS NOT NULL").withColumn(
        "month", expr(month_start("session_start"))
    )
    partial_sketches = (
        _with_merge_group(dated_sessions)
        .groupBy("month", "merge_group")
        .agg(*to_named_columns(agg_exprs))
    )
    return partial_sketches.groupBy(expr(f"{month_label('month')} AS period")).agg(
        *_summary_merge_exprs()
    )


def merge_monthly_summaries(summaries: DataFrame, period: str) -> DataFrame:
    """Merge monthly summaries into one. A user or trip that appears in several months counts once."""
    return summaries.agg(lit(period).alias("period"), *_summary_merge_exprs())


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate the number of distinct users and trips in each summary.

    A sketch's estimate depends on insertion order until it has been through a union, so each
    sketch is unioned with itself.
    """
    return summaries.selectExpr(
        "period",
        "session_rows",
        "hll_sketch_estimate(hll_union(visitor_sketch, visitor_sketch)) AS visitors",
        "hll_sketch_estimate(hll_union(trip_sketch, trip_sketch)) AS trips",
    )


def estimate_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per feature and percentile. Each estimate is an observed value, or null if there are none."""
    fractions = ", ".join(double(percentile / 100) for percentile in percentiles)
    agg_exprs = {
        "estimates": f"percentile_approx(value, array({fractions}), {QUANTILE_ACCURACY})"
    }
    rows = [
        (feature, percentile, index)
        for feature in features
        for index, percentile in enumerate(percentiles)
    ]
    requested_quantiles = create_literal_df(
        df.sparkSession, rows, "feature string, percent int, place int"
    )
    return requested_quantiles.join(
        broadcast(aggregate_per_feature(df, features, agg_exprs)), "feature", "left"
    ).selectExpr("feature", "percent", "estimates[place] AS quantile_value")


def find_heavy_users(sessions: DataFrame, min_share: float) -> DataFrame:
    """Return every user with at least ``min_share`` of the session rows, and none with less than half of that.

    Uses a frequent-items sketch to find these heavy hitters in one scan, without shuffling by user.
    """
    if min_share * MAX_TRACKED_USERS < 10:
        raise ValueError(
            f"A share under {10 / MAX_TRACKED_USERS} is within the error of the sketch"
        )
    # The sketch overestimates by less than min_share / 2 and never underestimates.
    top_k = round(2 / min_share)
    agg_exprs = {
        "sketch": f"approx_top_k_accumulate(user_id, {MAX_TRACKED_USERS})",
        "part_rows": "count(*)",
    }
    partial_sketches = (
        _with_merge_group(sessions.where("user_id IS NOT NULL"))
        .groupBy("merge_group")
        .agg(*to_named_columns(agg_exprs))
    )
    merge_exprs = {
        "sketch": f"approx_top_k_combine(sketch, {MAX_TRACKED_USERS})",
        "total_rows": "sum(part_rows)",
    }
    # Group by a constant so that empty input yields no rows instead of an unusable sketch.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        *to_named_columns(merge_exprs)
    )
    top_users = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (user_id, session_rows)",
        "total_rows",
    )
    return top_users.where(f"session_rows / total_rows >= {double(min_share)}")


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)


def _summary_merge_exprs():
    return to_named_columns(
        {
            "session_rows": "coalesce(sum(session_rows), 0)",
            "visitor_sketch": "hll_union_agg(visitor_sketch)",
            "trip_sketch": "hll_union_agg(trip_sketch)",
        }
    )
