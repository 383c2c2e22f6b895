"""CSV export jobs and the end-to-end pipeline from raw logs to perks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wayfolk.operators import extract, perk_offers
from wayfolk.operators.tribes import TRIBES, Tribe
from wayfolk.plans.labels import match_tribes
from wayfolk.plans.stages import StagedPipeline, FullPipeline
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs, Warehouse

PAGE_SIZE = 25_000


def user_profile_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one row of metrics per active user to CSV, ordered by user, and return the written rows.

    Fails if a trip has multiple flights or hotels, since the join fan-out would inflate every count.
    """
    return StagedPipeline(spark, data_dir, output_dir, settings).profile


def session_extract_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write active users' sessions, joined with user, flight and hotel data, to CSV ordered by user."""
    return StagedPipeline(spark, data_dir, output_dir, settings).extract


def session_extract_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write the session extract in deterministic pages, one directory each, for consumers with a row limit.

    Returns an index that maps each session to its page.
    """
    tables = Warehouse(spark, data_dir)
    wide_df = extract.wide_sessions(
        tables.users, tables.sessions, tables.flights, tables.hotels, settings=settings
    )
    pages = extract.paginate(extract.session_extract(wide_df), page_size)
    schema = extract.EXTRACT_SCHEMA | {"page_no": "bigint"}
    target_table = Outputs(spark, output_dir).csv(
        "session_extract_pages", schema, split_by=["page_no"]
    )
    target_table.publish(pages.sortWithinPartitions("page_no", "row_no"))
    return pages.select(
        "row_no",
        "page_no",
        "user_id",
        "session_id",
        "trip_id",
        "h_hotel",
        "f_destination",
    )


def flight_hunter_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read the profile and extract files, add the flight bargain hunter index, and write the result."""
    return StagedPipeline(spark, data_dir, output_dir, settings).enriched_profile


def user_segmentation_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read the enriched profile, scale its features, cluster the users and write the final dataset.

    The mean age and each cluster's mean z-scores are written as reports.
    """
    segmented_df = StagedPipeline(spark, data_dir, output_dir, settings).segmented_users
    return segmented_df.select(
        "user_id", "age", "days_since_last_session", "cluster", "squared_distance"
    )


def raw_logs_to_perks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tribes: Mapping[int, Tribe] = TRIBES,
) -> DataFrame:
    """Run the full pipeline: build profiles, fit segments, map segments to tribes and assign perks to users.

    Segment IDs are arbitrary, so segments are mapped to tribes by their overlap with the existing
    user labels. The labels are used only for this mapping.
    """
    pipeline = FullPipeline(spark, data_dir, output_dir, settings)
    members = match_tribes(
        pipeline.run(), pipeline.tables.tribe_labels, pipeline.outputs, settings, tribes
    )
    offers = perk_offers.join_tribe_perks(members, pipeline.tables.perks)
    target_table = pipeline.outputs.within("segment_perks").table("user_perks")
    return target_table.replace(
        offers.select("user_id", "perk_id", "segment", "cluster", "perk_name")
    )


def staged_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the pipeline through the z-score stage, or resume a previous run in ``output_dir``.

    Completed stages are reused and partial output is never read. Returns each active user's raw and
    standardised bargain hunter indices from the stored outputs.
    """
    pipeline = StagedPipeline(spark, data_dir, output_dir, settings)
    indices = pipeline.enriched_profile.select(
        "user_id", "total_sessions", "hotel_hunter_index", "flight_hunter_index"
    )
    z_scores = pipeline.z_scores.select(
        "user_id",
        "hotel_hunter_index_zscaled",
        "flight_hunter_index_zscaled",
        "age_zscaled",
    )
    return indices.join(z_scores, "user_id")
