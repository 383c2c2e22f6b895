"""Versioned output tables with atomic, retry-safe writes.

A table is a directory with one subdirectory per write, named ``<number>-<kind>-<tag>-<attempt>``. A
write is committed once its ``_SUCCESS`` marker exists. Nothing is overwritten or deleted, so
readers see the last committed state while a job is running or after it fails. Batch numbers that
are already committed are skipped, making replays idempotent. Each table must have a single writer.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from wayfolk.sources import files
from wayfolk.sources.csv_files import create_csv_writer, read_csv
from wayfolk.sources.schemas import Schema, to_ddl

logger = logging.getLogger(__name__)

# Version kinds: an incremental batch on top of earlier versions, or a full snapshot.
BATCH, FULL = "batch", "full"


class MissingOutputError(LookupError):
    """Raised when reading a table that has no committed version."""


@dataclass(frozen=True, order=True)
class TableVersion:
    """Metadata for a committed write."""

    number: int
    kind: str
    tag: str
    path: str


class SnapshotTable:
    """A Parquet table written as full snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written_schema: StructType | None = None
        # With a single writer, versions can be cached so a stream does not re-list them on every micro-batch.
        self._known_versions: list[TableVersion] | None = None

    def versions(self, before: int | None = None) -> list[TableVersion]:
        """Return committed versions, oldest first, optionally only those numbered below ``before``."""
        versions = self._known_versions or self._listed_versions()
        return [
            version for version in versions if before is None or version.number < before
        ]

    def live_versions(self, before: int | None = None) -> list[TableVersion]:
        """Return the versions needed to read the table. A retention policy may expire all other subdirectories."""
        versions = self.versions(before)
        snapshot_index = max(
            (index for index, version in enumerate(versions) if version.kind == FULL),
            default=0,
        )
        return versions[snapshot_index:]

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions(before))

    def holds(self, version_number: int) -> bool:
        """Return whether the given version is committed or superseded by a later snapshot."""
        return any(
            version.number == version_number
            or (version.kind == FULL and version.number > version_number)
            for version in self.versions()
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``."""
        return self._combine(self._readable_versions(before))

    def newest_folder(self) -> str:
        """Return the directory of the latest committed version."""
        return self._readable_versions(None)[-1].path

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Write ``df`` as a full snapshot and read it back. ``tag`` identifies the inputs it was built from."""
        return self._load(self.publish(df, tag))

    def publish(self, df: DataFrame, tag: str = "") -> str:
        """Write a full snapshot for downstream consumers and return its directory without listing its files."""
        return self._write(df, self._next_number(), FULL, tag)

    def start_over(self, df: DataFrame, version_number: int) -> None:
        """Write ``df`` as a full snapshot at the given version, unless that version is committed or superseded."""
        if not self.holds(version_number):
            self._write(df, version_number, FULL)

    @contextmanager
    def filling(self) -> Iterator[str]:
        """Yield a new version directory for the caller to write to, and commit it if the block succeeds."""
        version_dir = self._new_folder(self._next_number(), FULL, "")
        yield version_dir
        files.touch(self.spark, f"{version_dir}/_SUCCESS")

    def _listed_versions(self) -> list[TableVersion]:
        versions = {}
        for marker in files.glob(self.spark, f"{self.path}/*/_SUCCESS"):
            version_dir = marker.removesuffix("/_SUCCESS")
            version_number, kind, tag, _ = version_dir.rsplit("/", 1)[1].split("-")
            versions.setdefault(
                (version_number, kind),
                TableVersion(int(version_number), kind, tag, version_dir),
            )
        return sorted(versions.values())

    def _readable_versions(self, before: int | None) -> list[TableVersion]:
        if versions := self.live_versions(before):
            return versions
        raise MissingOutputError(f"No complete output in {self.path}")

    def _next_number(self) -> int:
        return max((version.number + 1 for version in self.versions()), default=0)

    def _add_batch(
        self, df: DataFrame, batch_number: int | None, tag: str = ""
    ) -> DataFrame:
        batch_number = self._next_number() if batch_number is None else batch_number
        existing = [
            version for version in self.versions() if version.number >= batch_number
        ]
        if existing and existing[0].number > batch_number:
            raise ValueError(
                f"Batch {batch_number} comes too late: {self.path} already holds batch {existing[0].number}"
            )
        return self._load(
            existing[0].path if existing else self._write(df, batch_number, BATCH, tag)
        )

    def _write(
        self, df: DataFrame, version_number: int, kind: str, tag: str = ""
    ) -> str:
        version_dir = self._new_folder(version_number, kind, tag)
        self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).save(version_dir)
        self._written_schema = df.schema
        version = TableVersion(version_number, kind, tag, version_dir)
        self._known_versions = (
            [*self._known_versions, version]
            if self._known_versions
            else self._listed_versions()
        )
        logger.info("Wrote %s", version_dir)
        return version_dir

    def _new_folder(self, version_number: int, kind: str, tag: str) -> str:
        return f"{self.path}/{version_number:08d}-{kind}-{tag}-{uuid.uuid4().hex[:8]}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _load(self, *paths: str, **options: str) -> DataFrame:
        return self.spark.read.load(
            list(paths), "parquet", self._written_schema, **options
        )

    def _combine(self, versions: list[TableVersion]) -> DataFrame:
        return self._load(*(version.path for version in versions))


class CsvTable(SnapshotTable):
    """A CSV export with an explicit schema, optionally partitioned by the ``split_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        split_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.split_by = list(split_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return create_csv_writer(df.selectExpr(*self.schema)).partitionBy(self.split_by)

    def _load(self, path: str) -> DataFrame:
        return read_csv(self.spark, path, self.schema)


class JsonLinesTable(SnapshotTable):
    """A table stored as JSON Lines, which round-trips arbitrary text and keeps large files splittable."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(spark, path)
        self.schema = schema

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.selectExpr(*self.schema).write.format("json")

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.json(path, to_ddl(self.schema), mode="FAILFAST")


class AppendOnlyTable(SnapshotTable):
    """A table built by appending immutable batches."""

    def append(
        self,
        df: DataFrame,
        batch_number: int | None = None,
        days: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Append a batch unless its number is already committed, and return the stored batch.

        ``days`` records the inclusive date range that the batch covers.
        """
        return self._add_batch(
            df,
            batch_number,
            "to".join(day.isoformat().replace("-", "") for day in days or ()),
        )

    def covering(
        self, days: tuple[date, date], before: int | None = None
    ) -> DataFrame | None:
        """Read only the batches whose recorded date range overlaps ``days``. Return None if none match."""
        paths = []
        for version in self.versions(before):
            date_range = [
                date.fromisoformat(day) for day in version.tag.split("to") if day
            ]
            if date_range and date_range[0] <= days[1] and days[0] <= date_range[1]:
                paths.append(version.path)
        return self._load(*paths) if paths else None


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per non-null key. An upsert writes only the incoming rows."""

    # Reads merge the batches into the latest snapshot, so compact once this many accumulate.
    BATCHES_PER_COMPACTION = 16

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def upsert(self, df: DataFrame, batch_number: int | None = None) -> DataFrame:
        """Upsert rows by key unless the batch number is already committed, and return the stored batch."""
        batch_df = self._add_batch(df, batch_number)
        versions = self.live_versions()
        if len(versions) > self.BATCHES_PER_COMPACTION:
            self._write(self._combine(versions), versions[-1].number, FULL)
        return batch_df

    def rows_for(
        self, lookup_df: DataFrame, before: int | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows of ``read(before)`` that match ``lookup_df`` on the key, or on its subset ``by``.

        Each version is semi-joined before merging, so a small enough key set avoids shuffling the table.
        """
        keys_df = lookup_df.select(list(by) or self.key)
        version_dfs = (
            self._load(version.path) for version in self._readable_versions(before)
        )
        return self._newest_rows(
            [df.join(keys_df, keys_df.columns, "left_semi") for df in version_dfs]
        )

    def _combine(self, versions: list[TableVersion]) -> DataFrame:
        base_df, *batch_dfs = (self._load(version.path) for version in versions)
        if not batch_dfs:
            return base_df
        updates_df = self._newest_rows(batch_dfs)
        return updates_df.unionByName(
            base_df.join(updates_df.select(self.key), self.key, "left_anti")
        )

    def _newest_rows(self, batch_dfs: list[DataFrame]) -> DataFrame:
        if len(batch_dfs) == 1:
            return batch_dfs[0]
        union_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_batch", lit(i)) for i, df in enumerate(batch_dfs)),
        )
        recency_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_batch"))
        )
        return (
            union_df.withColumn("_recency", recency_rank)
            .where("_recency = 1")
            .drop("_batch", "_recency")
        )


class PartitionedTable(SnapshotTable):
    """A table partitioned by one column, with dynamic partition overwrite semantics."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self.column = partition_column

    def replace_partitions(self, df: DataFrame, also: Sequence[date] = ()) -> DataFrame:
        """Atomically replace the partitions present in ``df`` and read them back.

        The date partitions in ``also`` are replaced even if that leaves them empty.
        """
        version_dir = self._write(df, self._next_number(), BATCH)
        for partition_value in also:
            files.touch(
                self.spark, f"{version_dir}/{self.column}={partition_value}/_replaced"
            )
        return self._load(version_dir)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return (
            super()._writer(df.hint("rebalance", self.column)).partitionBy(self.column)
        )

    def _combine(self, versions: list[TableVersion]) -> DataFrame:
        dfs, seen_partitions = [], set()
        for version in reversed(versions):
            partitions = {
                path.rsplit("/", 1)[1]
                for path in files.glob(self.spark, f"{version.path}/{self.column}=*")
            }
            if live_partitions := sorted(partitions - seen_partitions):
                dfs.append(
                    self._load(
                        *(f"{version.path}/{name}" for name in live_partitions),
                        basePath=version.path,
                    )
                )
            seen_partitions |= partitions
        return (
            reduce(DataFrame.unionByName, dfs) if dfs else self._load(versions[-1].path)
        )
