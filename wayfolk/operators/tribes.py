"""Traveller tribe definitions and functions for matching clusters to tribes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, lit, nullif, when

from wayfolk.functions.formulas import double, to_named_columns
from wayfolk.operators.points import Centres
from wayfolk.operators.scaling import Scaler
from wayfolk.sources.literals import create_literal_df


@dataclass(frozen=True)
class Tribe:
    """A traveller persona. ``signature`` holds the features in which it is above (+1) or below (-1) average."""

    name: str
    main_perk: str
    signature: Mapping[str, float] = field(default_factory=dict)


# The five tribes and their main perks, keyed by the cluster ID that marketing uses.
TRIBES: Mapping[int, Tribe] = {
    0: Tribe(
        "Discount Enthusiasts",
        "Exclusive Discounts",
        {
            "discount_responsiveness": 1,
            "both_discount_proportion": 1,
            "flight_hunter_index": 1,
        },
    ),
    1: Tribe(
        "Balanced Travellers",
        "Free Checked Bag",
        {"prefers_both": 1, "average_checked_bags": 1, "total_cancellation_rate": -1},
    ),
    2: Tribe(
        "Hotel Discount Lovers",
        "1 Night Free Hotel With Flight",
        {
            "hotel_hunter_index": 1,
            "hotel_discount_proportion": 1,
            "average_hotel_discount": 1,
        },
    ),
    3: Tribe(
        "Jet-Set & Indecisive",
        "No Cancellation Fees",
        {
            "total_cancellation_rate": 1,
            "total_flight_usd_spent": 1,
            "prefers_flights": 1,
        },
    ),
    4: Tribe(
        "Hotel Loyalists",
        "Free Hotel Meal",
        {
            "prefers_hotels": 1,
            "total_hotel_usd_spent": 1,
            "discount_responsiveness": -1,
        },
    ),
}


@dataclass(frozen=True)
class LabelRule:
    """Tag a cluster whose mean min-max scaled ``metric`` exceeds ``threshold``; report the mean as ``column``."""

    tag: str
    metric: str
    threshold: float
    column: str


# Default tags and thresholds, in the order the tags appear in a label.
LABEL_RULES = (
    LabelRule("High Activity", "total_sessions", 0.7, "mean_sessions"),
    LabelRule("Luggage Preferring", "average_checked_bags", 0.5, "mean_bags"),
    LabelRule("High Conversion", "conversion_rate", 0.5, "mean_conversion"),
    LabelRule("Hotel Lover", "total_hotel_usd_spent", 0.7, "mean_hotel_spend"),
)
LABEL_PREFIX = "Cluster Type:"


def with_tribe(df: DataFrame, tribes: Mapping[int, Tribe] = TRIBES) -> DataFrame:
    """Add the ``tribe`` and ``main_perk`` of each row's cluster. Both are null for clusters not in ``tribes``."""
    rows = [(cluster, tribe.name, tribe.main_perk) for cluster, tribe in tribes.items()]
    tribe_lookup = create_literal_df(
        df.sparkSession, rows, "cluster int, tribe string, main_perk string"
    )
    return df.join(broadcast(tribe_lookup), "cluster", "left")


def compute_perk_affinities(
    users: DataFrame, scaler: Scaler, tribes: Mapping[int, Tribe] = TRIBES
) -> DataFrame:
    """Return one row per user and main perk, scored and ranked by how well the user matches its tribe's signature."""
    affinity_structs = []
    for cluster, tribe in tribes.items():
        terms = [
            f"{double(weight)} * coalesce({scaler.z_score(name)}, 0D)"
            for name, weight in tribe.signature.items()
        ]
        affinity = f"({' + '.join(['0D', *terms])}) / {max(len(terms), 1)}"
        # Round the sort key so floating-point error doesn't break ties between perks.
        affinity_structs.append(
            f"struct(0D - round({affinity}, 9) AS distaste, {cluster} AS cluster, {affinity} AS affinity)"
        )
    ranked = users.selectExpr(
        "user_id",
        f"posexplode(sort_array(array({', '.join(affinity_structs)}))) AS (place, choice)",
    )
    affinities = ranked.selectExpr(
        "user_id", "choice.cluster", "choice.affinity", "place + 1 AS affinity_rank"
    )
    return with_tribe(affinities, tribes).select(
        "user_id", "main_perk", "affinity", "affinity_rank"
    )


def generate_cluster_labels(
    user_metrics: DataFrame,
    labels: DataFrame | None,
    rules: Sequence[LabelRule] = LABEL_RULES,
) -> DataFrame:
    """Label each cluster with the tags of the rules that its mean scaled metrics satisfy.

    The scaler is fitted on all of ``user_metrics``, which must have a ``cluster`` column if ``labels`` is None.
    """
    members = user_metrics if labels is None else user_metrics.join(labels, "user_id")
    scaler = Scaler.fit(
        user_metrics, list(dict.fromkeys(rule.metric for rule in rules))
    )
    mean_exprs = {rule.column: f"avg({scaler.min_max(rule.metric)})" for rule in rules}
    tags = concat_ws(
        ", ", *(when(col(rule.column) > rule.threshold, rule.tag) for rule in rules)
    )
    label = concat_ws(" ", lit(LABEL_PREFIX), nullif(tags, lit("")))
    return (
        members.groupBy("cluster")
        .agg(*to_named_columns(mean_exprs))
        .withColumn("cluster_label", label)
    )


def match_by_labels(
    segmented_users: DataFrame,
    labels: DataFrame,
    num_segments: int,
    tribe_ids: Sequence[int],
) -> dict[int, int]:
    """Match segments to tribes, maximising the number of users who keep their stored label."""
    tribe_labels = labels.where(col("cluster").isin(*tribe_ids))
    overlap = (
        segmented_users.select("user_id", "segment")
        .join(tribe_labels, "user_id")
        .groupBy("segment", "cluster")
        .count()
    )
    scores = {
        (segment, cluster): user_count
        for segment, cluster, user_count in overlap.collect()
    }
    return solve_assignment(range(num_segments), tribe_ids, scores)


def match_by_profile(
    centres: Centres, features: Sequence[str], tribes: Mapping[int, Tribe] = TRIBES
) -> dict[int, int]:
    """Match segments to tribes, maximising the agreement between segment centres and tribe signatures."""
    scores = {
        (segment, cluster): score_signature(
            dict(zip(features, centre)), tribe.signature
        )
        for segment, centre in centres.items()
        for cluster, tribe in tribes.items()
    }
    return solve_assignment(sorted(centres), sorted(tribes), scores)


def score_signature(
    z_scores: Mapping[str, float], signature: Mapping[str, float]
) -> float:
    """Return the mean of z-score times signed weight over the signature's features."""
    return sum(
        z_scores[feature] * weight for feature, weight in signature.items()
    ) / max(len(signature), 1)


def solve_assignment(
    segment_ids: Sequence[int],
    tribe_ids: Sequence[int],
    scores: Mapping[tuple[int, int], float],
) -> dict[int, int]:
    """Return the one-to-one matching with the most pairs, breaking ties by highest total score.

    Solved exactly by dynamic programming over subsets of tribes, so only suitable for a small number of tribes.
    """
    best_by_subset: dict[frozenset, tuple[float, dict[int, int]]] = {
        frozenset(): (0.0, {})
    }
    for segment_id in segment_ids:
        for subset, (score, matching) in list(best_by_subset.items()):
            for tribe_id in sorted(set(tribe_ids) - subset):
                new_subset = subset | {tribe_id}
                new_score = score + scores.get((segment_id, tribe_id), 0.0)
                if (
                    new_subset not in best_by_subset
                    or new_score > best_by_subset[new_subset][0]
                ):
                    best_by_subset[new_subset] = (
                        new_score,
                        matching | {segment_id: tribe_id},
                    )
    return max(
        best_by_subset.values(), key=lambda candidate: (len(candidate[1]), candidate[0])
    )[1]
