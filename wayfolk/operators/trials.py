"""A/B testing of perks: arm assignment, outcome metrics and treatment effect estimation."""

from functools import partial
from statistics import NormalDist

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayfolk.functions.draws import seeded_hash, uniform
from wayfolk.functions.formulas import (
    double,
    to_named_columns,
    divide_or_null,
    divide_or_zero,
    with_formulas,
)
from wayfolk.functions.money import total_dollars
from wayfolk.operators import bootstrap_tasks
from wayfolk.operators.hot_keys import Probe
from wayfolk.operators.joins import lookup_join, hint_unique_keys
from wayfolk.operators.ordering import with_row_number
from wayfolk.operators.scaling import aggregate_per_feature
from wayfolk.operators.trips import IS_BOOKING, join_trip_prices
from wayfolk.sources.scratch import checkpoint

# Pickle the task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(bootstrap_tasks)

ARMS = ("control", "treatment")
OUTCOME_METRICS = ("session_count", "conversion_rate", "usd_spent")
# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96
BOOTSTRAP_RESAMPLES = 1000


def assign_arms(members: DataFrame, seed: int) -> DataFrame:
    """Randomly assign members to arms, stratified by cluster. Arm sizes in a cluster differ by at most 1."""
    sort_keys = ["cluster", expr(uniform(seed, "'arm'", "user_id")), "user_id"]
    numbered_members = with_row_number(
        members.select("user_id", "cluster"), sort_keys, "turn"
    )
    return numbered_members.selectExpr(
        "user_id", "cluster", f"array{ARMS}[int(turn % {len(ARMS)})] AS arm"
    )


def compute_user_outcomes(
    enrolments: DataFrame,
    labels: DataFrame,
    sessions: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
) -> DataFrame:
    """Compute each labelled participant's sessions, trips, conversion rate and spend since enrolment."""
    return _aggregate_activity(
        enrolments,
        labels,
        sessions,
        flights,
        hotels,
        "date(session_start) >= enrolled_on",
    )


def compute_user_baselines(
    enrolments: DataFrame,
    labels: DataFrame,
    sessions: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
) -> DataFrame:
    """Compute the outcome metrics for the pre-enrolment period, when the arms should not yet differ."""
    return _aggregate_activity(
        enrolments,
        labels,
        sessions,
        flights,
        hotels,
        "date(session_start) < enrolled_on",
    )


def estimate_effects(outcomes: DataFrame) -> DataFrame:
    """Compute the difference in arm means, Welch's t and Cohen's d per cluster and metric."""
    agg_exprs = {}
    for arm in ARMS:
        arm_value = f"if(arm = '{arm}', value, NULL)"
        agg_exprs[f"{arm}_users"] = f"count({arm_value})"
        agg_exprs[f"{arm}_mean"] = f"avg({arm_value})"
        # Force the variance of constant values to exactly 0, or floating-point error would look like a huge effect.
        agg_exprs[f"{arm}_variance"] = (
            f"var_samp({arm_value}) * int(min({arm_value}) < max({arm_value}))"
        )
    arm_stats = aggregate_per_feature(
        outcomes.where(f"arm IN {ARMS}"),
        OUTCOME_METRICS,
        agg_exprs,
        by=["cluster"],
        name="metric",
    )

    pooled_variance = divide_or_null(
        "(control_users - 1) * control_variance + (treatment_users - 1) * treatment_variance",
        "control_users + treatment_users - 2",
    )
    effect_exprs = {
        "difference": "treatment_mean - control_mean",
        "standard_error": "sqrt(control_variance / control_users + treatment_variance / treatment_users)",
        "t_value": divide_or_null("difference", "standard_error"),
        "effect_size": divide_or_null("difference", f"sqrt({pooled_variance})"),
        "significant": f"(abs(t_value) > {double(CRITICAL_VALUE)}) IS TRUE",
    }
    return with_formulas(arm_stats, effect_exprs).select(
        "cluster",
        "metric",
        "control_users",
        "treatment_users",
        "control_mean",
        "treatment_mean",
        *effect_exprs,
    )


def compute_sample_sizes(
    outcomes: DataFrame, members: DataFrame, lift: float, power: float
) -> DataFrame:
    """Compute the sample size needed to detect a relative ``lift`` at the given ``power``, per cluster and metric.

    Variability is estimated from the control arm of ``outcomes``. ``detectable_lift`` is the minimum
    detectable lift at the same power if the cluster's current ``members`` are split into two equal arms.
    """
    if not (lift > 0 and 0.5 <= power < 1):
        raise ValueError("lift must be positive, and power at least 0.5 and under 1")
    # Force the standard deviation of constant values to exactly 0, as in ``estimate_effects``.
    agg_exprs = {
        "control_mean": "avg(value)",
        "control_std": "stddev_samp(value) * int(min(value) < max(value))",
    }
    control_stats = aggregate_per_feature(
        outcomes.where("arm = 'control'"),
        OUTCOME_METRICS,
        agg_exprs,
        by=["cluster"],
        name="metric",
    )
    cluster_sizes = members.groupBy("cluster").agg(expr("count(*) AS members"))
    # Required difference in means, in standard errors. With n users per arm, the standard error is std * sqrt(2 / n).
    required_z = double(CRITICAL_VALUE + NormalDist().inv_cdf(power))
    coef_of_variation = divide_or_null("control_std", "abs(control_mean)")
    sample_size_exprs = {
        "users_per_arm": f"ceil(2 * pow({required_z} * {coef_of_variation} / {double(lift)}, 2))",
        "detectable_lift": divide_or_null(
            f"2 * {required_z} * {coef_of_variation}", "sqrt(members)"
        ),
    }
    return with_formulas(
        control_stats.join(cluster_sizes, "cluster", "left").fillna({"members": 0}),
        sample_size_exprs,
    )


def bootstrap_spend_intervals(
    outcomes: DataFrame, seed: int, resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Estimate the treatment effect on spend per cluster, with a 95% bootstrap percentile interval.

    Uses the Poisson bootstrap: each user gets a hash-derived Poisson(1) weight in each resample.
    Partitions can therefore be resampled independently, and only partial sums are shuffled.
    """
    columns = (
        "cluster",
        "int(arm = 'treatment') AS treated",
        "usd_spent",
        f"{seeded_hash(seed, 'user_id')} AS key",
    )
    user_spend = checkpoint(outcomes.where(f"arm IN {ARMS}").selectExpr(*columns))
    mean_exprs = [
        divide_or_null(f"sum(usd * {indicator})", f"sum(users * {indicator})")
        for indicator in ("treated", "(1 - treated)")
    ]
    effect_exprs = {"difference": " - ".join(mean_exprs)}

    grouped_spend = user_spend.selectExpr(
        "cluster", "treated", "1 AS users", "usd_spent AS usd"
    ).groupBy("cluster")
    observed_effects = grouped_spend.agg(
        *to_named_columns(
            effect_exprs | {"smaller_arm": "least(sum(treated), sum(1 - treated))"}
        )
    )
    resample_partition = partial(bootstrap_tasks.resampled_sums, resamples=resamples)
    partial_sums = user_spend.mapInArrow(
        resample_partition, bootstrap_tasks.SUMS_SCHEMA
    )
    resampled_effects = partial_sums.groupBy("cluster", "resample").agg(
        *to_named_columns(effect_exprs)
    )
    bounds = resampled_effects.groupBy("cluster").agg(
        expr("percentile(difference, array(0.025, 0.975)) AS ends")
    )
    intervals = observed_effects.where("smaller_arm >= 2").join(bounds, "cluster")
    return intervals.selectExpr(
        "cluster", "difference", "ends[0] AS lower_usd", "ends[1] AS upper_usd"
    )


def _aggregate_activity(
    enrolments: DataFrame,
    labels: DataFrame,
    sessions: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    period_filter: str,
) -> DataFrame:
    session_facts = sessions.select(
        "session_id", "user_id", "trip_id", "session_start", "cancellation"
    )
    enrolment_dates = hint_unique_keys(enrolments.select("user_id", "enrolled_on"))
    probe = Probe(sessions.select("session_id", "user_id", "trip_id"), shared=True)
    period_sessions = lookup_join(
        session_facts,
        enrolment_dates,
        "user_id",
        spread_by="session_id",
        keys_from=probe,
    ).where(period_filter)
    session_counts = period_sessions.groupBy("user_id").agg(
        expr("count(DISTINCT session_id) AS visits")
    )

    bookings = period_sessions.where(IS_BOOKING).select(
        "session_id", "user_id", "trip_id"
    )
    trips = (
        join_trip_prices(bookings, flights, hotels, keys_from=probe)
        .drop("session_id")
        .distinct()
    )
    user_spend = trips.groupBy("user_id").agg(
        *to_named_columns({"booked": "count(*)", "spent": "sum(trip_cents)"})
    )
    outcome_exprs = {
        "session_count": "coalesce(visits, 0)",
        "trips": "coalesce(booked, 0)",
        "conversion_rate": divide_or_zero("booked", "visits"),
        "usd_spent": total_dollars("spent"),
    }
    participants = (
        enrolments.join(labels, "user_id")
        .join(session_counts, "user_id", "left")
        .join(user_spend, "user_id", "left")
    )
    return participants.select(
        "user_id", "cluster", "arm", *to_named_columns(outcome_exprs)
    )
