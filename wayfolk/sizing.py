"""Memory sizing checks based on Spark's size estimates and the session configuration."""

import re

from pyspark.sql import DataFrame, SparkSession

# Parquet expands about 10x as a hash table, so an on-disk size of 1% of a task's heap uses about 10% in memory.
HEAP_SHARE_ON_DISK = 0.01

_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether Spark sizes the frame under ``spark.sql.autoBroadcastJoinThreshold`` and so will broadcast it."""
    return _estimate_size_in_bytes(frame) <= _bytes(
        frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def fits_in_task_memory(frame: DataFrame) -> bool:
    """Return whether each shuffle partition of the DataFrame fits in task memory, assuming no skew."""
    spark = frame.sparkSession
    return _estimate_size_in_bytes(
        frame
    ) <= HEAP_SHARE_ON_DISK * _get_heap_bytes_per_task(spark) * get_shuffle_partitions(
        spark
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest window row number limit that Spark pushes down below the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode, where all tasks run in the driver."""
    return master == "local" or master.startswith("local[")


def _get_heap_bytes_per_task(spark: SparkSession) -> float:
    sc = spark.sparkContext
    if is_local(sc.master):
        return (
            _bytes(spark.conf.get("spark.driver.memory", "1g")) / sc.defaultParallelism
        )
    # If spark.executor.cores is unset, an executor may use all available cores.
    cores = int(spark.conf.get("spark.executor.cores", None) or sc.defaultParallelism)
    return _bytes(spark.conf.get("spark.executor.memory", "1g")) / cores


def _estimate_size_in_bytes(frame: DataFrame) -> int:
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _bytes(size_string: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", size_string.strip().lower()
    ).groups()
    return int(number) * _UNITS[unit]
