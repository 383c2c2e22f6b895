"""Fault injection helpers that simulate partial writes and executor loss."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from wayfolk.sources.tables import SnapshotTable


class InjectedFailure(RuntimeError):
    """A failure deliberately injected by a test."""


@contextmanager
def crash_at_write(doomed, table_name=""):
    """Fail write number ``doomed`` (1-based) after writing about half its rows without a ``_SUCCESS`` marker.

    If ``table_name`` is given, only writes to that table are counted.
    """
    original_write = SnapshotTable._write
    write_counter = count(1)

    def write_or_crash(table, df, version, kind, tag=""):
        if not table.path.endswith(table_name) or next(write_counter) != doomed:
            return original_write(table, df, version, kind, tag)
        writer = table._writer(df.sample(0.5, 0)).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.save(table._new_folder(version, kind, tag))
        raise InjectedFailure(f"Crashed while writing {table.path}")

    with patch.object(SnapshotTable, "_write", write_or_crash):
        yield


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    java_context = spark.sparkContext._jsc
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
