"""Access to the tables in a job's output directory."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wayfolk.sources import files
from wayfolk.sources.schemas import Schema
from wayfolk.sources.scratch import generate_scratch_path
from wayfolk.sources.tables import (
    CsvTable,
    JsonLinesTable,
    KeyedTable,
    AppendOnlyTable,
    PartitionedTable,
    SnapshotTable,
)


class SettingsMismatchError(ValueError):
    """Raised when a job resumes with settings that differ from those used to build its stored state."""


class Outputs:
    """Factory for the tables in an output directory. Defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else generate_scratch_path(spark)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Outputs":
        """Return the outputs scoped to a subdirectory."""
        return Outputs(self.spark, self.path(name))

    @contextmanager
    def releasing(self, name: str) -> Iterator["Outputs"]:
        """Publish a group of tables atomically. They become visible through ``released`` when the block completes."""
        with self.table(name).filling() as folder:
            yield Outputs(self.spark, folder)

    def released(self, name: str) -> "Outputs":
        """Return the outputs committed by the latest completed ``releasing`` block."""
        return Outputs(self.spark, self.table(name).newest_folder())

    def pinned_to(self, **choices: object) -> "Outputs":
        """Pin these outputs to the settings in ``choices`` and return ``self``.

        Raises ``SettingsMismatchError`` if they are already pinned to different settings, since
        incremental state would otherwise silently mix results from two configurations.
        """
        requested = ",".join(
            f"{name}={value}" for name, value in sorted(choices.items())
        )
        pinned = [
            path.rsplit("/", 1)[1]
            for path in files.glob(self.spark, self.path("_settings/*"))
        ]
        if pinned and pinned != [requested]:
            raise SettingsMismatchError(
                f"{self.folder} was built with {pinned[0]}, not {requested}; use another output folder"
            )
        files.touch(self.spark, self.path(f"_settings/{requested}"))
        return self

    def table(self, name: str) -> SnapshotTable:
        """Return a Parquet snapshot table that is fully replaced on each write."""
        return SnapshotTable(self.spark, self.path(name))

    def log(self, name: str) -> AppendOnlyTable:
        """Return an append-only Parquet table."""
        return AppendOnlyTable(self.spark, self.path(name))

    def keyed(self, name: str, *key_columns: str) -> KeyedTable:
        """Return a Parquet table that is upserted by key."""
        return KeyedTable(self.spark, self.path(name), key_columns)

    def partitioned(self, name: str, partition_column: str) -> PartitionedTable:
        """Return a Parquet table that is overwritten per partition."""
        return PartitionedTable(self.spark, self.path(name), partition_column)

    def csv(self, name: str, schema: Schema, split_by: Sequence[str] = ()) -> CsvTable:
        """Return a CSV export table."""
        return CsvTable(self.spark, self.path(name), schema, split_by)

    def json_lines(self, name: str, schema: Schema) -> JsonLinesTable:
        """Return a JSON Lines table."""
        return JsonLinesTable(self.spark, self.path(name), schema)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable CSV report under ``reports/``."""
        self.csv(f"reports/{name}", dict(df.dtypes)).publish(df)
