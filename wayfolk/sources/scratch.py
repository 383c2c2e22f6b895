"""Persist intermediate results to a shared scratch directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wayfolk.sizing import is_local
from wayfolk.sources import files

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_temp_dirs: ContextVar[list[str] | None] = ContextVar("passing_folders", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session in local mode may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or checkpoint_dir
        or _get_local_scratch_dir(sc.master)
    )
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def generate_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/wayfolk-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse by downstream steps, preserving its partitioning and ordering."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so join planning has accurate size statistics."""
    path = generate_scratch_path(df.sparkSession)
    if (temp_dirs := _temp_dirs.get()) is not None:
        temp_dirs.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this context."""
    temp_dirs: list[str] = []
    token = _temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            files.delete_directory(spark, temp_dir)


def _get_local_scratch_dir(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors of {master} share"
        )
    scratch_dir = tempfile.mkdtemp(prefix="wayfolk-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    return scratch_dir
