"""SparkSession factory and recommended configuration for this package's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Lets Spark split a skewed join even when the next join reuses its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because per-user streaming state outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Enlarge the codegen cache: a run compiles several hundred classes, many shared across stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings; ``config`` overrides them.

    All jobs produce the same results with an externally created session.
    """
    builder = SparkSession.builder.appName("wayfolk").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
