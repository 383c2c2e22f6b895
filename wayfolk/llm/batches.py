"""Limit Arrow batch sizes so that passing long texts to Python workers doesn't exhaust executor memory."""

from pyspark.sql import DataFrame

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = 4 * 2**20


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the Spark session unless one is configured, and return ``df`` unchanged.

    Each batch is held off-heap by both the JVM and Python, and Spark's default allows up to 64 MB per batch.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SIZE_SETTING, None) is None:
        conf.set(BATCH_SIZE_SETTING, BYTES_PER_BATCH)
    return df
