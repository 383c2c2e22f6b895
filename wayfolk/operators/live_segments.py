"""Incremental user segmentation using sequential k-means with retraction.

Once enough users are active, k-means is fitted once and the scaler is frozen. Each later batch updates
only the users with a session in it: their previous points are retracted from their clusters and their new
points are assigned to the nearest centres, so every centre remains the exact mean of its members' points.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wayfolk.functions.formulas import to_named_columns
from wayfolk.operators import metrics, profiles
from wayfolk.operators.features import (
    FEATURE_METRICS,
    FEATURES,
    BARGAIN_HUNTER_INDICES,
    build_feature_inputs,
)
from wayfolk.operators.incremental import RunningTotals, upsert_aggregates
from wayfolk.operators.kmeans import select_best_result
from wayfolk.operators.points import (
    Centres,
    coordinate_columns,
    with_distance_to_assigned_centre,
)
from wayfolk.operators.scaling import Scaler
from wayfolk.operators.segments import SegmentModel, fit_restarts
from wayfolk.settings import Settings
from wayfolk.sources import BookingLogs, Outputs
from wayfolk.sources.scratch import materialize

_SCALED_FEATURES = (*FEATURES, *(index.savings for index in BARGAIN_HUNTER_INDICES))


class IncrementalSegments:
    """Persisted segmentation state: running totals, the frozen scaler, cluster assignments and per-cluster sums."""

    def __init__(self, outputs: Outputs, settings: Settings):
        self.placements = outputs.keyed("placements", "user_id")
        self._cluster_sums = outputs.keyed("cluster_sums", "cluster")
        self._scaling = outputs.keyed("scaling", "feature")
        self._totals = RunningTotals(outputs, FEATURE_METRICS, settings)
        self._settings = settings

    def add(self, batch: BookingLogs, batch_number: int) -> None:
        """Update the segments with one batch of sessions."""
        if self._cluster_sums.holds(batch_number):
            return
        updated_totals_df = self._totals.add(batch, batch_number)
        centres = self.centres(before=batch_number)
        if len(centres) == self._settings.clusters:
            scaler = Scaler.from_frame(
                self._scaling.read(before=batch_number), _SCALED_FEATURES
            )
            features_df = profiles.with_hunter_indices(
                self._inputs(updated_totals_df, batch.users),
                scaler,
                *BARGAIN_HUNTER_INDICES,
            )
            model = SegmentModel(scaler.only(FEATURES), centres)
        else:
            features_df, model = self._fit(batch.users, batch_number)
        self._move(
            model.place(features_df), coordinate_columns(model.scaler), batch_number
        )

    def centres(self, before: int | None = None) -> Centres:
        """Return the centroid of each non-empty cluster."""
        if not self._cluster_sums.exists(before):
            return {}
        cluster_sums = self._cluster_sums.read(before).where("members > 0").collect()
        return {
            cluster: [total / member_count for total in totals]
            for cluster, member_count, *totals in cluster_sums
        }

    def current(self) -> DataFrame:
        """Return each assigned user's current and first cluster, and squared distance to the current centre."""
        assignments_df = self.placements.read()
        distances_df = with_distance_to_assigned_centre(
            assignments_df, assignments_df.columns[-len(FEATURES) :], self.centres()
        )
        return distances_df.select(
            "user_id", "cluster", "first_cluster", "squared_distance", "last_batch"
        )

    def _inputs(self, totals_df: DataFrame, users_df: DataFrame) -> DataFrame:
        return build_feature_inputs(
            metrics.derive_metrics(
                totals_df, users_df, FEATURE_METRICS, self._settings
            ),
            self._settings,
        )

    def _fit(
        self, users_df: DataFrame, batch_number: int
    ) -> tuple[DataFrame, SegmentModel]:
        """Fit the scaler and model on all active users. This is repeated only while a cluster is empty."""
        inputs_df = materialize(
            self._inputs(self._totals.table.read(before=batch_number + 1), users_df)
        )
        savings_scaler = profiles.fit_savings_scaler(inputs_df, *BARGAIN_HUNTER_INDICES)
        features_df = profiles.with_hunter_indices(
            inputs_df, savings_scaler, *BARGAIN_HUNTER_INDICES
        )
        scaler = Scaler.fit(features_df, FEATURES)
        self._scaling.upsert(
            Scaler({**scaler.spreads, **savings_scaler.spreads}).to_frame(
                users_df.sparkSession
            ),
            batch_number,
        )
        return features_df, SegmentModel.of(
            scaler,
            select_best_result(fit_restarts(features_df, scaler, self._settings)),
        )

    def _move(
        self, assignments_df: DataFrame, columns: list[str], batch_number: int
    ) -> None:
        updates_df = assignments_df.selectExpr(
            "user_id",
            "cluster",
            "cluster AS first_cluster",
            f"{batch_number}L AS last_batch",
            *columns,
        )
        retractions_df = updates_df.where("false")
        if self.placements.exists(before=batch_number):
            updates_df = materialize(updates_df)
            retractions_df = self.placements.rows_for(updates_df, before=batch_number)
            first_clusters_df = retractions_df.selectExpr(
                "user_id", "first_cluster AS origin"
            )
            first_cluster = expr("coalesce(origin, cluster)")
            updates_df = (
                updates_df.join(first_clusters_df, "user_id", "left")
                .withColumn("first_cluster", first_cluster)
                .drop("origin")
            )
        additions_df = self.placements.upsert(updates_df, batch_number)

        deltas_df = additions_df.withColumn("sign", lit(1)).unionByName(
            retractions_df.withColumn("sign", lit(-1))
        )
        agg_exprs = {"members": "sum(sign)"} | {
            column: f"sum(sign * {column})" for column in columns
        }
        upsert_aggregates(
            self._cluster_sums,
            deltas_df.groupBy("cluster").agg(*to_named_columns(agg_exprs)),
            batch_number,
        )
