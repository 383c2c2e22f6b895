"""Write pages to byte-for-byte reproducible WARC archives and read them back.

Pages are range-partitioned by id into shards and sorted within each. A task writes a shard, rolling over to a new file
whenever the next compressed record would not fit. Each file has a temporary name until fully written, and is visible
to readers only once the manifest of all files in its run is committed. A retried task writes identical bytes.

Tasks access the folder through PyArrow, so it may be a mounted path or a ``file``, ``hdfs``, ``s3`` or ``gs`` URI.
"""

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wayfolk.llm.batches import configure_arrow_batch_size
from wayfolk.llm.running_totals import with_exclusive_prefix_sum
from wayfolk.llm.warc_records import (
    CorruptArchiveError,
    compress_record,
    build_info_record,
    build_page_record,
    read_pages,
)
from wayfolk.operators.joins import lookup_join
from wayfolk.sources import Outputs, files
from wayfolk.sources.schemas import to_ddl
from wayfolk.sources.scratch import materialize
from wayfolk.sources.tables import SnapshotTable

# Target shard count and shard size bounds, used when ``shard_bytes`` is not set.
_SHARDS = 64
_LEAST_SHARD_BYTES = 4 * 2**20
_MOST_SHARD_BYTES = 2 * 2**30
_HEADER_BYTES = 500
_PAGE_BATCH_SIZE = 256
# Range-partitioning key for shards. Pages with a null id sort first and are distributed by content hash.
_SORT_KEY_EXPR = "coalesce(double(page_id), double(xxhash64(url, digest)) - 1e20)"

_MANIFEST_SCHEMA = {
    "file": "string",
    "records": "bigint",
    "bytes": "bigint",
    "sha256": "string",
}
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**28,
    shard_bytes: int | None = None,
    compression: int = 3,
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html), and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records. Each run writes to its own subfolder, so readers see the previous run intact
    until this one commits.

    Null html becomes an empty payload, and a null or empty url is stored as ``about:blank``. Rows tied for the largest
    id are all responses. Null ids sort first. Other columns are ignored, and empty input produces no archives.
    Payloads are never truncated. Whitespace and control characters in a url are percent-encoded.

    Args:
        date: the capture timestamp written to every record.
        file_bytes: the maximum compressed file size. Only a file with a single page may exceed it.
        shard_bytes: the approximate payload size written by each task.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    records = records.withColumn("digest", unhex(sha1("payload")))
    page_metadata = materialize(
        records.withColumn("size", octet_length("payload").cast("long")).drop("payload")
    )
    bounds = _compute_shard_bounds(page_metadata, shard_bytes)

    # Flag each revisit with a marker row that sorts just before its page, so the payloads are shuffled only once.
    records_with_markers = records.unionByName(
        _find_revisits(page_metadata, min_revisit_bytes), allowMissingColumns=True
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="place", outputCol="shard"
    )
    sharded_df = bucketizer.transform(
        records_with_markers.withColumn("place", expr(_SORT_KEY_EXPR))
    ).withColumn("shard", expr("int(shard)"))
    sorted_df = sharded_df.repartitionById(
        len(bounds) + 1, "shard"
    ).sortWithinPartitions(
        "shard", "page_id", "url", "digest", col("original").asc_nulls_last()
    )
    run = f"archives-{uuid.uuid4().hex}"
    output_options = {
        "folder": files.get_qualified_uri(spark, folder),
        "run": run,
        "file_bytes": file_bytes,
    }
    write_partition = partial(
        _write_shards, date=date, compression=compression, **output_options
    )
    return _get_manifest_table(spark, folder).replace(
        configure_arrow_batch_size(sorted_df).mapInArrow(
            write_partition, to_ddl(_MANIFEST_SCHEMA)
        )
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages of the last committed run. A digest mismatch in any file or record fails the read.

    The columns are page_id, url, record_type, payload (null for a revisit), payload_bytes, payload_digest
    (hexadecimal SHA-1) and refers_to (the original page's id for a revisit).
    """
    manifest = _get_manifest_table(spark, folder).read()
    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_manifest.mapInArrow(
        partial(_read_files, folder=files.get_qualified_uri(spark, folder)),
        from_arrow_schema(_PAGE_SCHEMA),
    )


def _get_manifest_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return Outputs(spark, folder).json_lines("manifest", _MANIFEST_SCHEMA)


def _find_revisits(page_metadata: DataFrame, min_bytes: int) -> DataFrame:
    large_pages = page_metadata.where(col("size") >= min_bytes).drop("size")
    payloads = large_pages.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    originals = materialize(payloads.where("n > 1").drop("n"))
    return lookup_join(large_pages, originals, "digest", spread_by="page_id").where(
        "NOT page_id <=> original.page_id"
    )


def _compute_shard_bounds(
    page_metadata: DataFrame, shard_bytes: int | None
) -> list[float]:
    """Compute shard lower bounds from exact running totals, since Spark's sampled range bounds are nondeterministic."""
    page_sizes = page_metadata.selectExpr(
        f"{_SORT_KEY_EXPR} AS place", f"size + {_HEADER_BYTES} AS size"
    )
    if shard_bytes is None:
        total_bytes = page_sizes.agg(F.sum("size")).first()[0] or 0
        shard_bytes = min(
            max(total_bytes // _SHARDS, _LEAST_SHARD_BYTES), _MOST_SHARD_BYTES
        )
    page_offsets = with_exclusive_prefix_sum(
        page_sizes, ["place", "size"], "size", "before"
    )
    shard_starts = (
        page_offsets.groupBy(expr(f"before div {shard_bytes}"))
        .agg(F.min("place"))
        .collect()
    )
    return sorted({sort_key for _, sort_key in shard_starts}) or [0.0]


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    run: str,
    date: str,
    file_bytes: int,
    compression: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_PAGE_BATCH_SIZE)
    )
    for shard, rows in groupby(
        (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
    ):
        writer, entries = None, []
        for record in _generate_records(rows, date):
            gzip_member = compress_record(record, compression)
            if writer and writer.size + len(gzip_member) > file_bytes:
                entries.append(writer.commit())
                writer = None
            if not writer:
                file_name = f"pages-{shard:06d}-{len(entries):05d}.warc.gz"
                writer = _ArchiveWriter(
                    folder,
                    f"{run}/{file_name}",
                    compress_record(build_info_record(file_name, date), compression),
                )
            writer.add(gzip_member)
        yield pa.RecordBatch.from_pylist([*entries, writer.commit()])


def _generate_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    for _, page_rows in groupby(rows, itemgetter("page_id", "url", "digest")):
        original, duplicate_idx = None, 0
        for row in page_rows:
            if row["original"]:
                original = row["original"]
            else:
                yield build_page_record(row, duplicate_idx, original, date)
                duplicate_idx += 1


class _ArchiveWriter:
    """Writes one archive to a temporary path unique to this task attempt."""

    def __init__(self, folder: str, file: str, info_record: bytes):
        self.file = file
        self.file_system, self.path = FileSystem.from_uri(f"{folder}/{file}")
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.open"
        self.file_system.create_dir(self.path.rpartition("/")[0])
        self.stream = self.file_system.open_output_stream(
            self.temporary, compression=None, buffer_size=2**20
        )
        self.stream.write(info_record)
        self.checksum = hashlib.sha256(info_record)
        self.size = len(info_record)
        self.records = 0

    def add(self, gzip_member: bytes) -> None:
        self.stream.write(gzip_member)
        self.checksum.update(gzip_member)
        self.size += len(gzip_member)
        self.records += 1

    def commit(self) -> dict:
        """Close the file, move it to its final path and return its manifest entry."""
        self.stream.close()
        self.file_system.move(self.temporary, self.path)
        return {
            "file": self.file,
            "records": self.records,
            "bytes": self.size,
            "sha256": self.checksum.hexdigest(),
        }


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_system, path = FileSystem.from_uri(f"{folder}/{entry['file']}")
        with file_system.open_input_file(path) as archive:
            if hashlib.file_digest(archive, "sha256").hexdigest() != entry["sha256"]:
                raise CorruptArchiveError(f"{path} differs from its manifest")
            archive.seek(0)
            for pages in batched(read_pages(archive), _PAGE_BATCH_SIZE):
                yield pa.RecordBatch.from_pylist(list(pages), _PAGE_SCHEMA)
