"""Cluster profile reports. Inputs need a ``cluster`` column, from either a fitted model or stored labels."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from wayfolk.functions.formulas import to_named_columns
from wayfolk.operators.joins import lookup_join
from wayfolk.operators.scaling import Scaler, aggregate_per_feature, z_score_name
from wayfolk.operators.tribes import TRIBES, Tribe, with_tribe
from wayfolk.sources.literals import create_literal_df
from wayfolk.sources.scratch import materialize


def _sum_exprs(*columns: str) -> dict[str, str]:
    return {f"sum_{column}": f"sum({column})" for column in columns}


def _mean_exprs(*columns: str) -> dict[str, str]:
    return {f"mean_{column}": f"avg({column})" for column in columns}


# The six standard reports. Rates are summed like counts, so their totals also reflect tribe size.
REPORTS = {
    "preferences": _sum_exprs("prefers_flights", "prefers_hotels", "prefers_both"),
    "behaviour": _sum_exprs("total_trips", "total_cancellations", "conversion_rate"),
    "spending": _sum_exprs(
        "total_hotel_usd_spent", "total_flight_usd_spent", "total_usd_spent"
    ),
    "discounts": _sum_exprs(
        "discount_responsiveness", "average_flight_discount", "average_hotel_discount"
    ),
    "size_and_age": {"users_with_age": "count(age)"} | _mean_exprs("age"),
    "engagement": _sum_exprs("conversion_rate") | _mean_exprs("average_clicks"),
}

EXTRA_METRICS = (
    "average_checked_bags",
    "flight_hunter_index",
    "hotel_hunter_index",
    "click_efficiency",
    "total_sessions",
    "days_since_last_session",
)
DEMOGRAPHIC_COLUMNS = ("gender", "married", "has_children", "home_country")


def compute_report_metrics(
    members: DataFrame, tribes: Mapping[int, Tribe] = TRIBES
) -> DataFrame:
    """Compute the per-cluster metrics for all six reports in a single aggregation."""
    agg_exprs = {
        name: sql for report in REPORTS.values() for name, sql in report.items()
    }
    return with_tribe(
        members.groupBy("cluster").agg(*to_named_columns(agg_exprs)), tribes
    ).select("cluster", "tribe", *agg_exprs)


def compute_extra_metrics(members: DataFrame) -> DataFrame:
    """Compute each cluster's size and the means of the metrics not covered by the standard reports."""
    return members.groupBy("cluster").agg(
        *to_named_columns({"members": "count(*)"} | _mean_exprs(*EXTRA_METRICS))
    )


def compute_feature_means(members: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the count and mean of non-null z-scores per cluster and feature."""
    agg_exprs = {"value_count": "count(value)", "mean_zscore": "avg(value)"}
    return aggregate_per_feature(
        _select_z_scores(members, scaler), scaler.features, agg_exprs, by=["cluster"]
    )


def build_heatmap(
    members: DataFrame, scaler: Scaler, tribes: Mapping[int, Tribe] = TRIBES
) -> DataFrame:
    """Pivot mean z-scores to one row per feature and one column per tribe, including empty tribes."""
    feature_names = [(feature, z_score_name(feature)) for feature in scaler.features]
    feature_lookup = create_literal_df(
        members.sparkSession, feature_names, "name string, feature string"
    )
    if not tribes:
        return feature_lookup.drop("name")
    mean_exprs = {
        re.sub(
            r"\W+", "_", tribe.name.lower()
        ): f"avg(value) FILTER (WHERE cluster = {cluster})"
        for cluster, tribe in tribes.items()
    }
    tribe_means = aggregate_per_feature(
        _select_z_scores(members, scaler), scaler.features, mean_exprs, name="name"
    )
    return feature_lookup.join(broadcast(tribe_means), "name", "left").drop("name")


def compute_demographics(members: DataFrame) -> DataFrame:
    """Compute the count and share of each cluster's members per demographic value. Nulls are reported as ''."""
    stack_args = ", ".join(
        f"'{column}', coalesce(string({column}), '')" for column in DEMOGRAPHIC_COLUMNS
    )
    unpivoted = members.selectExpr(
        "cluster",
        f"stack({len(DEMOGRAPHIC_COLUMNS)}, {stack_args}) AS (trait, trait_value)",
    )
    counts = materialize(
        unpivoted.groupBy("cluster", "trait", "trait_value").agg(
            expr("count(*) AS members")
        )
    )
    cluster_sizes = (
        counts.where(col("trait") == DEMOGRAPHIC_COLUMNS[0])
        .groupBy("cluster")
        .agg(expr("sum(members) AS size"))
    )
    counts_with_size = lookup_join(
        counts, cluster_sizes, "cluster", spread_by="trait_value"
    )
    return counts_with_size.selectExpr(*counts.columns, "members / size AS share")


def _select_z_scores(members: DataFrame, scaler: Scaler) -> DataFrame:
    return members.selectExpr(
        "cluster", *(f"{scaler.z_score(name)} AS {name}" for name in scaler.features)
    )
