"""Engagement reporting jobs for periodic perk reviews. They include both active and inactive users."""

from pyspark.sql import DataFrame, SparkSession

from wayfolk.operators import engagement
from wayfolk.sources import Warehouse


def tribe_monthly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly visitors, conversion and revenue for each tribe."""
    warehouse = Warehouse(spark, data_dir)
    return engagement.compute_monthly_metrics(
        warehouse.sessions, warehouse.flights, warehouse.hotels, warehouse.tribe_labels
    )


def discount_conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tribe's booking rate by flight or hotel discount level."""
    warehouse = Warehouse(spark, data_dir)
    return engagement.compute_discount_conversion(
        warehouse.sessions, warehouse.tribe_labels
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, which the perks aim to improve, by monthly sign-up cohort."""
    warehouse = Warehouse(spark, data_dir)
    return engagement.compute_cohort_retention(warehouse.users, warehouse.sessions)


def tribe_promoter_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tribe's net promoter score (NPS) from post-trip surveys."""
    warehouse = Warehouse(spark, data_dir)
    return engagement.promoter_score(warehouse.trip_surveys, warehouse.tribe_labels)


def tribe_peak_seasons(
    spark: SparkSession, data_dir: str, peak_months: int = 3
) -> DataFrame:
    """Find each tribe's peak travel months, for scheduling seasonal perks and A/B tests."""
    warehouse = Warehouse(spark, data_dir)
    return engagement.compute_peak_seasons(
        warehouse.sessions,
        warehouse.flights,
        warehouse.hotels,
        warehouse.tribe_labels,
        peak_months,
    )


def perk_grant_impact(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compare recipients' sessions and bookings in the ``days`` days before and after each perk was granted.

    This is only a rough indicator between A/B tests: without a control group, seasonality confounds the results.
    """
    warehouse = Warehouse(spark, data_dir)
    return engagement.compute_grant_impact(
        warehouse.sessions, warehouse.perk_grants, warehouse.perks, days
    )
