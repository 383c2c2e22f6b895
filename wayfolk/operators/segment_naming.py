"""Assign a tribe name and main perk to newly fitted segments using only their cluster centres."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wayfolk.functions.formulas import divide_or_zero
from wayfolk.operators.kmeans import Clustering
from wayfolk.operators.ordering import latest_per_key
from wayfolk.operators.tribes import TRIBES, Tribe, match_by_profile, score_signature
from wayfolk.sources.literals import create_literal_df

# Benefit type -> (SQL predicate on the perk sheet, feature weights that measure user affinity for it).
PERK_AFFINITY_WEIGHTS = {
    "flying": (
        "flights",
        {"prefers_flights": 1, "total_flight_usd_spent": 1, "average_checked_bags": 1},
    ),
    "staying": (
        "hotels",
        {"prefers_hotels": 1, "total_hotel_usd_spent": 1, "hotel_hunter_index": 1},
    ),
    "packages": ("flights AND hotels", {"prefers_both": 1}),
    "saving": (
        "extra_promotional OR category = 'Budget'",
        {"discount_responsiveness": 1, "both_discount_proportion": 1},
    ),
    "flexibility": ("category = 'Refund'", {"total_cancellation_rate": 1}),
    "luxury": (
        "category = 'Luxury'",
        {"total_hotel_usd_spent": 1, "total_flight_usd_spent": 1},
    ),
}
MAX_TRAITS = 3

_SEGMENT_SCHEMA = (
    "segment int, members bigint, traits string, "
    "cluster int, tribe string, tribe_fit double, main_perk string, appeals array<double>"
)


def name_segments(
    result: Clustering | None,
    features: Sequence[str],
    perks: DataFrame,
    tribes: Mapping[int, Tribe] = TRIBES,
) -> DataFrame:
    """Return one row per segment with its matched tribe, top traits and the tribe's best-fitting perk.

    Perk fit is the segment's mean z-score over the features the perk targets. The perk is null if ``perks``
    has none for the segment's tribe, and the tribe is null if all tribes are already assigned.
    """
    means = dict(enumerate(result.means.tolist())) if result else {}
    segment_to_cluster = match_by_profile(means, features, tribes)
    rows = []
    for segment, centre in means.items():
        z_scores, cluster = dict(zip(features, centre)), segment_to_cluster.get(segment)
        tribe = tribes.get(cluster)
        tribe_fields = (
            (tribe.name, score_signature(z_scores, tribe.signature), tribe.main_perk)
            if tribe
            else (None,) * 3
        )
        affinities = [
            score_signature(z_scores, weights)
            for _, weights in PERK_AFFINITY_WEIGHTS.values()
        ]
        rows.append(
            (
                segment,
                int(result.members[segment]),
                _describe_top_traits(z_scores),
                cluster,
                *tribe_fields,
                affinities,
            )
        )
    segments = create_literal_df(perks.sparkSession, rows, _SEGMENT_SCHEMA)

    benefit_flags = [
        f"int(({predicate}) IS TRUE)" for predicate, _ in PERK_AFFINITY_WEIGHTS.values()
    ]
    fit_expr = divide_or_zero(
        " + ".join(
            f"{flag} * appeals[{index}]" for index, flag in enumerate(benefit_flags)
        ),
        " + ".join(benefit_flags),
    )
    candidates = perks.join(broadcast(segments), "cluster").selectExpr(
        "segment", "id AS perk_id", "name AS perk_name", f"{fit_expr} AS perk_fit"
    )
    best_perks = latest_per_key(candidates, ["segment"], "struct(perk_fit, ~perk_id)")
    return segments.drop("appeals").join(broadcast(best_perks), "segment", "left")


def _describe_top_traits(z_scores: Mapping[str, float]) -> str:
    top_features = sorted(z_scores, key=lambda feature: -abs(z_scores[feature]))[
        :MAX_TRAITS
    ]
    return ", ".join(
        f"{'high' if z_scores[feature] >= 0 else 'low'} {feature}"
        for feature in top_features
    )
