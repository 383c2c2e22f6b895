"""Map newly fitted segments to tribe labels and publish them for downstream jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wayfolk.operators import segments
from wayfolk.operators.tribes import TRIBES, Tribe, match_by_labels, with_tribe
from wayfolk.plans import trials
from wayfolk.plans.stages import StagedPipeline
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import DataDir, Outputs, Warehouse
from wayfolk.sources.literals import create_literal_df
from wayfolk.sources.scratch import checkpoint

_RELEASE = "published_labels"


def tribe_labels_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tribes: Mapping[int, Tribe] = TRIBES,
) -> DataFrame:
    """Publish newly fitted segments as a new tribe label table, and use it to assign trial arms.

    Active users get the tribe mapped to their segment; all others keep their label. The source labels are not
    modified: other jobs opt in to the new ones through ``with_published_labels`` or the ``--labels-from`` option.
    """
    if settings.clusters > len(tribes):
        raise ValueError(
            f"{settings.clusters} segments cannot each be given one of {len(tribes)} tribes"
        )
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    existing_labels = pipeline.tables.tribe_labels
    outputs = pipeline.outputs
    segmented_df = segments.segment(*pipeline.features_and_scaler, settings)
    with outputs.releasing(_RELEASE) as release:
        new_labels = match_tribes(
            segmented_df, existing_labels, release, settings, tribes
        ).select("user_id", "cluster")
        release.table("tribe_labels").publish(
            new_labels.union(existing_labels.join(new_labels, "user_id", "left_anti"))
        )

    relabelled_dir = with_published_labels(outputs, data_dir)
    arms = trials.trial_arm_assignment(
        spark, relabelled_dir, outputs.path("published_trial"), settings
    )
    return (
        Warehouse(spark, relabelled_dir)
        .tribe_labels.join(
            existing_labels.withColumnRenamed("cluster", "previous_cluster"),
            "user_id",
            "left",
        )
        .join(arms.select("user_id", "arm"), "user_id", "left")
        .selectExpr(
            "user_id",
            "arm IS NOT NULL AS is_active",
            "previous_cluster",
            "cluster",
            "arm",
        )
    )


def with_published_labels(outputs: Outputs, data_dir: str) -> DataDir:
    """Return a ``DataDir`` that overrides ``tribe_labels`` with the latest labels published in ``outputs``."""
    return DataDir(
        data_dir,
        tribe_labels=outputs.released(_RELEASE).table("tribe_labels").newest_folder(),
    )


def match_tribes(
    segmented_df: DataFrame,
    labels: DataFrame,
    outputs: Outputs,
    settings: Settings,
    tribes: Mapping[int, Tribe],
) -> DataFrame:
    """Return each user's fitted ``segment`` and matching tribe (``cluster``), and write the mapping as a report."""
    user_segments = checkpoint(segmented_df.selectExpr("user_id", "cluster AS segment"))
    segment_to_tribe = match_by_labels(
        user_segments, labels, settings.clusters, list(tribes)
    )
    mapping_df = create_literal_df(
        outputs.spark, sorted(segment_to_tribe.items()), "segment int, cluster int"
    )
    outputs.report("segment_tribes", with_tribe(mapping_df, tribes))
    return user_segments.join(broadcast(mapping_df), "segment")
