"""Staged pipeline from booking tables to segments, with persisted intermediate outputs.

    profile ─┐                     ┌─ z-scores
             ├─ enriched profile ──┤
    extract ─┘                     └─ segmented users

Each stage reads only the persisted outputs of its upstream stages. Its own output is tagged with a
fingerprint of the inputs and settings it depends on, so a later run in the same directory reuses
complete, up-to-date outputs and rebuilds the rest.

The feature table is a separate stage that feeds the models and checks. It is persisted in the same
way, so when those jobs share an output directory, only the first reads the booking tables.
"""

import hashlib
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from wayfolk.concurrency import memoize, run_concurrently
from wayfolk.operators import (
    extract,
    features,
    metrics,
    profiles,
    quality,
    segments,
    tribe_reports,
)
from wayfolk.operators.features import FEATURE_METRICS, FEATURES
from wayfolk.operators.ordering import sort_balanced
from wayfolk.operators.scaling import Scaler, min_max_name, z_score_name
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sizing import fits_broadcast
from wayfolk.sources import Outputs, Warehouse, files
from wayfolk.sources.csv_files import replace_nan_with_null
from wayfolk.sources.schemas import BOOKING_TABLES
from wayfolk.sources.scratch import checkpoint, materialize
from wayfolk.sources.tables import SnapshotTable

# Increment this when a stage's logic or schema changes, to invalidate previously persisted outputs.
DEFINITIONS_VERSION = 1

Z_SCORE_SCHEMA = {"user_id": "bigint"} | {
    z_score_name(feature): "double" for feature in FEATURES
}
SEGMENTED_SCHEMA = (
    profiles.ENRICHED_SCHEMA
    | {"age": "int", "days_since_last_session": "int"}
    | {min_max_name(feature): "double" for feature in FEATURES}
    | Z_SCORE_SCHEMA
    | {"cluster": "int", "squared_distance": "double"}
)


class StagedPipeline:
    """A single pipeline run. Accessing a stage's property builds that stage and its dependencies as needed."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.tables = Warehouse(spark, data_dir)
        self.outputs = Outputs(spark, output_dir)
        self.settings = settings
        self._has_own_folder = output_dir is not None
        # The input fingerprint is only needed with an explicit output directory, which later runs can reuse.
        self._input_state = (
            files.compute_listing_fingerprint(
                spark, *map(self.tables.path, BOOKING_TABLES)
            )
            if self._has_own_folder
            else None
        )

    @cached_property
    def features(self) -> DataFrame:
        """The unscaled features, persisted for reuse only when ``output_dir`` is set."""
        build = partial(features.feature_table, self.tables, self.settings)
        if not self._has_own_folder:
            return build()
        return self._stage(self.outputs.table("features"), build, self.settings.as_of)

    @cached_property
    def features_and_scaler(self) -> tuple[DataFrame, Scaler]:
        """The features and the scaler fitted on them."""
        return self.features, Scaler.fit(self.features, FEATURES)

    @cached_property
    def profile(self) -> DataFrame:
        """The user profile, with one row of metrics per active user."""
        return self._stage(
            self.outputs.csv("user_profile", profiles.PROFILE_SCHEMA),
            self._build_profile,
        )

    @cached_property
    def extract(self) -> DataFrame:
        """All sessions of active users, joined with user, flight and hotel details."""
        return self._stage(
            self.outputs.csv("session_extract", extract.EXTRACT_SCHEMA),
            self._build_extract,
        )

    @cached_property
    def enriched_profile(self) -> DataFrame:
        """The profile with the flight hunter index."""
        return self._stage(
            self.outputs.csv("enriched_profile", profiles.ENRICHED_SCHEMA),
            self._build_enriched_profile,
        )

    @cached_property
    def z_scores(self) -> DataFrame:
        """The standardised features."""
        return self._stage(
            self.outputs.csv("z_scores", Z_SCORE_SCHEMA),
            self._build_z_scores,
            self.settings.as_of,
        )

    @cached_property
    def segmented_users(self) -> DataFrame:
        """The enriched profile with age, recency, min-max scaled features, z-scores and each user's cluster."""
        return self._stage(
            self.outputs.csv("segmented_users", SEGMENTED_SCHEMA),
            self._build_segments,
            self.settings,
        )

    def _stage(
        self,
        table: SnapshotTable,
        build: Callable[[], DataFrame],
        *extra_dependencies: object
    ) -> DataFrame:
        inputs = (self.tables.folder, self._input_state)
        dependencies = (
            DEFINITIONS_VERSION,
            inputs,
            self.settings.activity,
            extra_dependencies,
        )
        fingerprint = hashlib.sha256(repr(dependencies).encode()).hexdigest()[:12]
        for version in table.live_versions():
            if version.tag == fingerprint:
                # Pin the read to this version, since another job sharing the directory may have written a newer one.
                return table.read(before=version.number + 1)
        return table.replace(build(), fingerprint)

    def _if_trips_are_unique(self, build: Callable[[], DataFrame]) -> DataFrame:
        trip_tables = {"flights": self.tables.flights, "hotels": self.tables.hotels}
        return run_concurrently(
            self.spark, lambda: quality.require_unique(trip_tables, "trip_id"), build
        )[1]

    def _build_profile(self) -> DataFrame:
        return self._if_trips_are_unique(
            partial(profiles.user_profile, self.tables, self.settings)
        ).orderBy("user_id")

    def _join_sessions(self) -> DataFrame:
        return extract.wide_sessions(
            *map(self.tables.read, BOOKING_TABLES), settings=self.settings
        )

    def _build_extract(self) -> DataFrame:
        return sort_balanced(
            extract.session_extract(self._join_sessions()), extract.EXTRACT_ORDER
        )

    def _build_enriched_profile(self) -> DataFrame:
        profile, sessions = run_concurrently(
            self.spark, lambda: self.profile, lambda: self.extract
        )
        return profiles.enrich_profile(
            replace_nan_with_null(profile), replace_nan_with_null(sessions)
        )

    def _build_z_scores(self) -> DataFrame:
        users, scaler = _prepare_users_and_scaler(self.enriched_profile, self.settings)
        return scaler.with_z_scores(users)

    def _build_segments(self) -> DataFrame:
        return segment_profile(self.enriched_profile, self.outputs, self.settings)


class FullPipeline(StagedPipeline):
    """A pipeline optimised for end-to-end runs. Joins the booking tables once and avoids parsing the CSV extract."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._joined = memoize(self._store_join)
        self._enriched = memoize(self._measure_everything)

    def run(self) -> DataFrame:
        """Bring the stage outputs up to date and return the segmented users."""
        return run_concurrently(
            self.spark,
            lambda: self.segmented_users,
            lambda: self.profile,
            lambda: self.extract,
        )[0]

    def _store_join(self) -> DataFrame:
        wide_sessions = super()._join_sessions()
        # Broadcast joins run in the scan stage, so recomputing them is cheaper than materializing the result.
        can_broadcast = all(
            map(
                fits_broadcast,
                (self.tables.users, self.tables.flights, self.tables.hotels),
            )
        )
        return self._if_trips_are_unique(
            lambda: wide_sessions if can_broadcast else materialize(wide_sessions)
        )

    def _measure_everything(self) -> DataFrame:
        return profiles.enriched_profile(
            metrics.compute_metrics_from_joined(
                self._joined(), self.tables.users, FEATURE_METRICS
            )
        )

    def _join_sessions(self) -> DataFrame:
        return self._joined()

    def _build_profile(self) -> DataFrame:
        return self._enriched().orderBy("user_id")

    def _build_enriched_profile(self) -> DataFrame:
        return self._enriched()


def segment_profile(
    enriched_profile: DataFrame, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Add age, recency, scaled features and the cluster; report the mean age and each cluster's mean z-scores."""
    users, scaler = _prepare_users_and_scaler(enriched_profile, settings)
    segmented = segments.segment(users, scaler, settings)
    cluster_means = tribe_reports.compute_feature_means(segmented, scaler).orderBy(
        "cluster", "feature"
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.report("mean_age", features.summarize_ages(users)),
        lambda: outputs.report("cluster_means", cluster_means),
    )
    return scaler.with_z_scores(scaler.with_min_max(segmented))


def _prepare_users_and_scaler(
    enriched_profile: DataFrame, settings: Settings
) -> tuple[DataFrame, Scaler]:
    users = checkpoint(
        features.with_age_and_recency(replace_nan_with_null(enriched_profile), settings)
    )
    return users, Scaler.fit(users, FEATURES)
