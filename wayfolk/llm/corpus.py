"""Reader for the corpus tables: documents, labels, benchmark, pages and embeddings."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")
