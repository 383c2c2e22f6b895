"""Segment users from CSV files exported by another system, without a warehouse.

Each path can be a file or a directory. Columns are resolved by each file's header, and unused columns are
ignored. Booleans may be written as t and f, and empty or NaN numeric values are read as null.
"""

from pyspark.sql import DataFrame, SparkSession

from wayfolk.operators.extract import EXTRACT_SCHEMA
from wayfolk.operators.profiles import ENRICHED_SCHEMA, PROFILE_SCHEMA, enrich_profile
from wayfolk.plans.stages import SEGMENTED_SCHEMA, segment_profile
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs
from wayfolk.sources.dumps import read_csv_by_header
from wayfolk.sources.schemas import DESTINATION_COORD_COLUMNS, HOME_COORD_COLUMNS

_REQUIRED_EXTRACT_COLUMNS = (
    "user_id",
    "fd_amount",
    "base_fare_usd",
    *HOME_COORD_COLUMNS,
    *DESTINATION_COORD_COLUMNS,
)


def segment_files(
    spark: SparkSession,
    profile_path: str,
    extract_path: str | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enrich a profile from a session extract, segment its users, and write both results as CSV.

    Without ``extract_path``, the profile must already be enriched. Returns the segmented users as written.
    """
    outputs = Outputs(spark, output_dir).within("brought_files")
    if extract_path:
        profile = read_csv_by_header(spark, profile_path, PROFILE_SCHEMA)
        extract = read_csv_by_header(
            spark,
            extract_path,
            {name: EXTRACT_SCHEMA[name] for name in _REQUIRED_EXTRACT_COLUMNS},
        )
        enriched = outputs.csv("enriched_profile", ENRICHED_SCHEMA).replace(
            enrich_profile(profile, extract)
        )
    else:
        enriched = read_csv_by_header(spark, profile_path, ENRICHED_SCHEMA)
    return outputs.csv("segmented_users", SEGMENTED_SCHEMA).replace(
        segment_profile(enriched, outputs, settings)
    )
