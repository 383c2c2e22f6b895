"""Job registry for the CLI and SQL views.

A job is any function in the modules below whose first two parameters are ``spark`` and ``data_dir``.
"""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wayfolk.plans import (
    engagement,
    estimates,
    exports,
    features,
    geography,
    labels,
    loading,
    perks,
    refresh,
    scoring,
    segments,
    source_checks,
    trials,
    tribes,
    user_metrics,
)
from wayfolk.sources import Warehouse
from wayfolk.streaming import sessions, users

_MODULES = (
    loading,
    source_checks,
    user_metrics,
    geography,
    features,
    segments,
    scoring,
    labels,
    tribes,
    perks,
    engagement,
    trials,
    estimates,
    exports,
    refresh,
    sessions,
    users,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, **options: object
) -> DataFrame:
    """Run a job by name, passing only the ``options`` that its signature accepts."""
    job = JOBS[name]
    parameters = inspect.signature(job).parameters
    return job(
        spark,
        data_dir,
        **{option: value for option, value in options.items() if option in parameters}
    )


def register_views(
    spark: SparkSession, data_dir: str, jobs: Sequence[str] = (), **options: object
) -> None:
    """Register the warehouse tables and the results of ``jobs`` as temporary views named after each table or job."""
    warehouse = Warehouse(spark, data_dir)
    for table in warehouse.names():
        warehouse.read(table).createOrReplaceTempView(table)
    for name in jobs:
        run_job(spark, name, data_dir, **options).createOrReplaceTempView(name)
