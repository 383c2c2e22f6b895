"""Jobs that set up and evaluate A/B trials of the perks."""

from pyspark.sql import DataFrame, SparkSession

from wayfolk.operators import activity, trials
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs, Warehouse


def trial_sample_sizes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    lift: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the sample size needed per tribe to detect a given lift, alongside the number of available users."""
    tables = Warehouse(spark, data_dir)
    members = activity.tribe_members(
        tables.tribe_labels, tables.users, tables.sessions, settings
    )
    return trials.compute_sample_sizes(
        trial_user_outcomes(spark, data_dir), members, lift, power
    )


def trial_arm_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Randomly split each tribe's active users into equal control and treatment arms, and save the assignments."""
    tables = Warehouse(spark, data_dir)
    members = activity.tribe_members(
        tables.tribe_labels, tables.users, tables.sessions, settings
    )
    return (
        Outputs(spark, output_dir)
        .table("trial_arms")
        .replace(trials.assign_arms(members, settings.seed))
    )


def trial_user_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the activity, conversion and spending of every labelled trial member since their enrolment."""
    tables = Warehouse(spark, data_dir)
    return trials.compute_user_outcomes(
        tables.trial_members,
        tables.tribe_labels,
        tables.sessions,
        tables.flights,
        tables.hotels,
    )


def trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size and statistical significance of the perks' treatment effect within each tribe."""
    return trials.estimate_effects(trial_user_outcomes(spark, data_dir))


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check baseline balance between the arms. Pre-enrolment differences cannot be attributed to the perks."""
    tables = Warehouse(spark, data_dir)
    return trials.estimate_effects(
        trials.compute_user_baselines(
            tables.trial_members,
            tables.tribe_labels,
            tables.sessions,
            tables.flights,
            tables.hotels,
        )
    )


def trial_spend_intervals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    resamples: int = trials.BOOTSTRAP_RESAMPLES,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the effect on spending per tribe, since spending is highly non-normal."""
    return trials.bootstrap_spend_intervals(
        trial_user_outcomes(spark, data_dir), settings.seed, resamples
    )
