"""Data quality jobs that validate the booking tables before bad data reaches the metrics."""

from pyspark.sql import DataFrame, SparkSession

from wayfolk.operators import quality
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Warehouse
from wayfolk.sources.schemas import BOOKING_TABLES


def source_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sessions and referential integrity violations across sessions, users, flights and hotels."""
    tables = Warehouse(spark, data_dir)
    return quality.find_key_violations(
        tables.users, tables.sessions, tables.flights, tables.hotels
    )


def source_value_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find invalid values that would corrupt ages, distances, durations, discounts or spending."""
    tables = Warehouse(spark, data_dir)
    return quality.find_value_violations(
        {name: tables.read(name) for name in BOOKING_TABLES},
        quality.build_value_rules(settings),
    )


def source_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the booking tables' schemas and count missing values that downstream defaults would mask."""
    tables = Warehouse(spark, data_dir)
    tables.check_schemas(*BOOKING_TABLES)
    return quality.summarise_columns(
        {name: tables.read(name) for name in BOOKING_TABLES}
    )
