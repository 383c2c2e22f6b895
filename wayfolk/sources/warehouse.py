"""Batch and streaming readers for the warehouse's Parquet source tables."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wayfolk.sources import files
from wayfolk.sources.schemas import TABLE_SCHEMAS, to_ddl

BYTES_PER_BATCH = 256 * 2**30


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


class BookingLogs(Protocol):
    """The four source tables for user metrics, provided by a ``Warehouse`` or any object with these attributes."""

    users: DataFrame
    sessions: DataFrame
    flights: DataFrame
    hotels: DataFrame


class DataDir(str):
    """The warehouse root directory passed to every job, with per-table path overrides in ``elsewhere``."""

    elsewhere: Mapping[str, str]

    def __new__(cls, folder: str, **path_overrides: str):
        data_dir = super().__new__(cls, str(folder).rstrip("/"))
        data_dir.elsewhere = {**getattr(folder, "elsewhere", {}), **path_overrides}
        return data_dir


def _make_table_property(name: str) -> property:
    return property(lambda warehouse: warehouse.read(name), doc=f"The {name} table.")


class Warehouse:
    """Reads ``<folder>/<table>.parquet``, a file or an optionally partitioned directory, with its declared schema."""

    users = _make_table_property("users")
    sessions = _make_table_property("sessions")
    flights = _make_table_property("flights")
    hotels = _make_table_property("hotels")
    session_feed = _make_table_property("session_feed")
    tribe_labels = _make_table_property("tribe_labels")
    perks = _make_table_property("perks")
    perk_grants = _make_table_property("perk_grants")
    trial_members = _make_table_property("trial_members")
    trip_surveys = _make_table_property("trip_surveys")
    partner_sites = _make_table_property("partner_sites")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = DataDir(folder)
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return self.folder.elsewhere.get(name, f"{self.folder}/{name}.parquet")

    def names(self) -> list[str]:
        """List the declared tables that exist in the warehouse."""
        return [
            name for name in TABLE_SCHEMAS if files.glob(self.spark, self.path(name))
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table. Its files are listed only once, so every step of a job sees the same rows."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(
                to_ddl(TABLE_SCHEMAS[name])
            ).parquet(self.path(name))
        return self._opened[name]

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's files."""
        options = (
            {"basePath": self.path(name)}
            if files.is_directory(self.spark, self.path(name))
            else {}
        )
        return (
            self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
            .options(**options)
            .parquet(*paths)
        )

    def replacing(self, **table_overrides: DataFrame) -> "Warehouse":
        """Return a copy with the given tables overridden, e.g. a micro-batch in place of the full sessions table."""
        warehouse = Warehouse(self.spark, self.folder)
        warehouse._opened = self._opened | table_overrides
        return warehouse

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and new files in micro-batches of bounded size."""
        path = self.path(name)
        if not files.glob(self.spark, path):
            raise FileNotFoundError(f"There is no table to follow at {path}")
        if not files.is_directory(self.spark, path):
            # The file source accepts a glob or a directory but not a single file, so add braces to form a glob.
            path = "{}/{{{}}}".format(*path.rsplit("/", 1))
        limits = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        return (
            self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
            .options(**limits)
            .parquet(path)
        )

    def check_schemas(self, *names: str) -> None:
        """Validate tables against their declared schemas, since a missing column would silently read as null."""
        mismatches = []
        for name in names:
            actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            for column, expected_type in TABLE_SCHEMAS[name].items():
                if column not in actual_types:
                    mismatches.append(f"{name}.{column} is missing")
                elif actual_types[column] != expected_type:
                    mismatches.append(
                        f"{name}.{column} is {actual_types[column]}, not {expected_type}"
                    )
        if mismatches:
            raise SchemaMismatchError(
                f"Tables in {self.folder} differ from their declaration: {'; '.join(mismatches)}"
            )
