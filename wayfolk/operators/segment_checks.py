"""Evaluate a segmentation: choose the number of clusters and measure stability across k-means restarts."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wayfolk.operators.kmeans import Clustering, PointSet, select_best_result
from wayfolk.operators.points import coordinate_columns, with_coordinates
from wayfolk.operators.scaling import Scaler
from wayfolk.settings import Settings
from wayfolk.sources.literals import create_literal_df

# Minimum Jaccard similarity for a segment to count as recovered by a restart's cluster (Hennig, 2008).
RECOVERY_THRESHOLD = 0.75


def fit_best_per_k(
    features: DataFrame, scaler: Scaler, settings: Settings, max_k: int
) -> dict[int, Clustering | None]:
    """Return the best restart for each k from 1 to ``max_k``. Values are None if there are no users."""
    with PointSet(
        with_coordinates(features, scaler), coordinate_columns(scaler)
    ) as points:
        results = points.fit(range(1, max_k + 1), settings.starts, settings.seed)
    return {k: select_best_result(restarts) for k, restarts in results.items()}


def build_elbow_curve(
    spark: SparkSession, fits: Mapping[int, Clustering | None]
) -> DataFrame:
    """Return the inertia for each number of clusters."""
    rows = [(k, fit.inertia if fit else 0.0) for k, fit in fits.items()]
    return create_literal_df(spark, rows, "k int, inertia double")


def score_cluster_counts(
    spark: SparkSession, fits: Mapping[int, Clustering | None]
) -> DataFrame:
    """Compute model selection metrics for each number of clusters.

    Reports the explained variance ratio, the Calinski-Harabasz index and the share of users in the smallest
    cluster. The elbow is the k where the inertia curve lies farthest below the line between its endpoints.
    """
    rows = []
    if fits.get(1):
        inertias = np.array([fit.inertia for fit in fits.values()])
        num_users = int(fits[1].members.sum())
        elbow_k = 1 + np.argmax(
            np.linspace(inertias[0], inertias[-1], len(inertias)) - inertias
        )
        for k, fit in fits.items():
            between_ss = fits[1].inertia - fit.inertia
            explained_share = between_ss / fits[1].inertia if fits[1].inertia else None
            calinski_harabasz = (
                between_ss / (k - 1) * (num_users - k) / fit.inertia
                if k > 1 and fit.inertia
                else None
            )
            rows.append(
                (
                    k,
                    explained_share,
                    calinski_harabasz,
                    int(fit.members.min()) / num_users,
                    bool(k == elbow_k),
                )
            )
    schema = "k int, explained_share double, calinski_harabasz double, smallest_share double, is_elbow boolean"
    return create_literal_df(spark, rows, schema)


def summarise_restarts(spark: SparkSession, results: Sequence[Clustering]) -> DataFrame:
    """Return one row per restart and non-empty cluster, flagging the best restart."""
    best = select_best_result(results)
    rows = [
        (
            start_no,
            cluster,
            centre.tolist(),
            int(size),
            float(within_ss),
            result.inertia,
            result is best,
        )
        for start_no, result in enumerate(results, start=1)
        for cluster, (centre, size, within_ss) in enumerate(
            zip(result.centres, result.members, result.within_ss)
        )
        if size
    ]
    schema = (
        "start_no int, cluster int, centre array<double>, members bigint, "
        "within_ss double, inertia double, is_best boolean"
    )
    return create_literal_df(spark, rows, schema)


def compute_stability(
    features: DataFrame, scaler: Scaler, settings: Settings
) -> DataFrame:
    """Compute the Jaccard stability of each segment in the best restart.

    Each segment is matched to the most similar cluster in every other restart. Overlaps are counted in one pass.
    """
    if settings.starts < 2:
        raise ValueError("Stability needs at least two starts")
    rows = []
    with PointSet(
        with_coordinates(features, scaler), coordinate_columns(scaler)
    ) as points:
        results = points.fit([settings.clusters], settings.starts, settings.seed)[
            settings.clusters
        ]
        if best := select_best_result(results):
            overlaps = points.overlaps(
                [other.centres for other in results if other is not best], best.centres
            )
            for segment, scores in enumerate(
                np.transpose([_best_jaccard(contingency) for contingency in overlaps])
            ):
                recovered_share = float((scores >= RECOVERY_THRESHOLD).mean())
                rows.append(
                    (
                        segment,
                        int(best.members[segment]),
                        float(scores.mean()),
                        float(scores.min()),
                        recovered_share,
                    )
                )
    schema = "segment int, members bigint, mean_jaccard double, least_jaccard double, recovered_share double"
    return create_literal_df(features.sparkSession, rows, schema)


def _best_jaccard(contingency: np.ndarray) -> np.ndarray:
    union_sizes = (
        contingency.sum(axis=0) + contingency.sum(axis=1, keepdims=True) - contingency
    )
    return (contingency / np.maximum(union_sizes, 1)).max(axis=0)
