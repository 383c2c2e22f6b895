"""File utilities for any Hadoop-compatible file system available to Spark."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isDirectory(path)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that other processes can resolve without Spark's configuration."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it doesn't already exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.createNewFile(path)


def delete_directory(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory if it exists. Use only on directories the caller created."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.delete(path, True)


def read_first_line(spark: SparkSession, location: str) -> str:
    """Read a text file up to its first line feed, inferring any compression codec from the file extension."""
    file_system, path = _get_filesystem_and_path(spark, location)
    hadoop = spark._jvm.org.apache.hadoop
    codec = hadoop.io.compress.CompressionCodecFactory(file_system.getConf()).getCodec(
        path
    )
    stream = file_system.open(path)
    line = hadoop.io.Text()
    with closing(
        hadoop.util.LineReader(
            codec.createInputStream(stream) if codec else stream, b"\n"
        )
    ) as reader:
        reader.readLine(line)
    return line.toString()


def list_data_files(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively list the path, length and modification time of each data file without opening it."""
    files_df = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "length", "modificationTime")


def compute_listing_fingerprint(
    spark: SparkSession, *locations: str
) -> tuple[int, int | None]:
    """Return the data file count and a listing hash that changes when a file is added, removed or rewritten."""
    return tuple(
        list_data_files(spark, *locations)
        .selectExpr("count(*)", "bit_xor(xxhash64(*))")
        .first()
    )


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
