"""K-means segmentation of users on their z-scores, and the model that assigns clusters to new users."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayfolk.operators.features import FEATURES
from wayfolk.operators.kmeans import Clustering, PointSet, select_best_result
from wayfolk.operators.points import (
    Centres,
    coordinate_columns,
    cluster_means,
    with_distance_to_assigned_centre,
    with_nearest_cluster,
    with_coordinates,
)
from wayfolk.operators.scaling import SCALER_SCHEMA, Scaler, FeatureStats
from wayfolk.settings import Settings
from wayfolk.sources.literals import create_literal_df


class InvalidModelError(ValueError):
    """Raised when a stored model is incomplete or was fitted on different features."""


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and cluster centres for assigning users to clusters without refitting."""

    scaler: Scaler
    centres: Centres

    @classmethod
    def of(cls, scaler: Scaler, result: Clustering | None) -> "SegmentModel":
        """Build a model from a k-means result."""
        return cls(scaler, dict(enumerate(result.centres.tolist())) if result else {})

    @classmethod
    def from_labels(
        cls, features: DataFrame, scaler: Scaler, labels: DataFrame
    ) -> "SegmentModel":
        """Build a model whose centres are the mean coordinates of each cluster's labelled users."""
        return cls(
            scaler,
            cluster_means(
                with_coordinates(features, scaler).join(labels, "user_id"),
                coordinate_columns(scaler),
            ),
        )

    @classmethod
    def from_frame(
        cls, model_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "SegmentModel":
        """Load a model serialised by ``to_frame``. Its feature set must match ``features`` exactly."""
        feature_stats, centres = {}, {}
        for _, feature, *stats, clusters, coordinates in sorted(model_df.collect()):
            feature_stats[feature] = FeatureStats(*stats)
            for cluster, coordinate in zip(clusters, coordinates):
                centres.setdefault(cluster, []).append(coordinate)
        if sorted(feature_stats) != sorted(features):
            raise InvalidModelError(
                f"The model and the users differ in {', '.join(sorted({*feature_stats} ^ {*features}))}"
            )
        if any(len(centre) != len(features) for centre in centres.values()):
            raise InvalidModelError("A centre of the model lacks a coordinate")
        return cls(Scaler(feature_stats), centres)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per feature, with its scaling parameters and each centre's coordinate."""
        rows = [
            (
                axis,
                feature,
                *astuple(stats),
                list(self.centres),
                [centre[axis] for centre in self.centres.values()],
            )
            for axis, (feature, stats) in enumerate(self.scaler.spreads.items())
        ]
        return create_literal_df(
            spark,
            rows,
            f"axis int, {SCALER_SCHEMA}, clusters array<int>, coordinates array<double>",
        )

    def place(self, features: DataFrame, output_col: str = "cluster") -> DataFrame:
        """Add each user's coordinates, nearest cluster and ``squared_distance`` to that cluster's centre."""
        return with_nearest_cluster(
            with_coordinates(features, self.scaler),
            coordinate_columns(self.scaler),
            self.centres,
            output_col,
        )


def fit_restarts(
    features: DataFrame, scaler: Scaler, settings: Settings
) -> list[Clustering]:
    """Run k-means on the scaler's features and return the result of each restart."""
    with PointSet(
        with_coordinates(features, scaler), coordinate_columns(scaler)
    ) as points:
        return points.fit([settings.clusters], settings.starts, settings.seed)[
            settings.clusters
        ]


def segment(features: DataFrame, scaler: Scaler, settings: Settings) -> DataFrame:
    """Add the ``cluster`` from the best k-means restart and the ``squared_distance`` to that cluster's mean."""
    return assign(
        features, scaler, select_best_result(fit_restarts(features, scaler, settings))
    )


def assign(
    features: DataFrame,
    scaler: Scaler,
    result: Clustering | None,
    cluster_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Add the cluster and squared distance to its mean for the users that ``result`` was fitted on."""
    if result is None:
        return SegmentModel(scaler, {}).place(features)
    cluster_ids = cluster_ids or range(len(result.centres))
    assignments = SegmentModel(scaler, dict(zip(cluster_ids, result.centres))).place(
        features
    )
    return with_distance_to_assigned_centre(
        assignments, coordinate_columns(scaler), dict(zip(cluster_ids, result.means))
    )


def fit_warm_start(features: DataFrame, scaler: Scaler, labels: DataFrame) -> DataFrame:
    """Segment all users, initialising k-means from the labelled users' means to keep cluster IDs stable."""
    centres = SegmentModel.from_labels(features, scaler, labels).centres
    if not centres:
        return assign(features, scaler, None)
    cluster_ids = sorted(centres)
    with PointSet(
        with_coordinates(features, scaler), coordinate_columns(scaler)
    ) as points:
        result = points.refit(
            np.array([centres[cluster_id] for cluster_id in cluster_ids])
        )
    return assign(features, scaler, result, cluster_ids)


def compute_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the users in each cluster-to-cluster transition and their share of the source cluster."""
    transitions = before.selectExpr("user_id", "cluster AS from_cluster").join(
        after.selectExpr("user_id", "cluster AS to_cluster"), "user_id"
    )
    counts = transitions.groupBy("from_cluster", "to_cluster").agg(
        expr("count(*) AS members")
    )
    return counts.selectExpr(
        "*", "members / sum(members) OVER (PARTITION BY from_cluster) AS share"
    )
