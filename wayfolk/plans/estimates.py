"""Approximate aggregation jobs that accept a bounded error to run in a single pass with minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wayfolk.operators import sketches
from wayfolk.operators.features import FEATURES
from wayfolk.plans.stages import StagedPipeline
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs, Warehouse


def approx_monthly_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct visitor and trip counts per month and overall.

    The monthly sketches are persisted, so any set of months can be merged later without rescanning the sessions.
    """
    summaries = sketches.monthly_summaries(Warehouse(spark, data_dir).sessions)
    stored_df = Outputs(spark, output_dir).table("monthly_summaries").replace(summaries)
    return sketches.estimate_distinct_counts(
        stored_df.unionByName(sketches.merge_monthly_summaries(stored_df, "all"))
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate feature quantiles to detect outliers that would distort scaling."""
    return sketches.estimate_quantiles(
        StagedPipeline(spark, data_dir, output_dir, settings).features,
        FEATURES,
        percents,
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: accounts, such as crawlers, with a disproportionate share of all sessions."""
    return sketches.find_heavy_users(Warehouse(spark, data_dir).sessions, share)
