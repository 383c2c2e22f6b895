"""Test that Python workers receive small Arrow batches unless the session overrides the batch size."""

import pyarrow as pa

from tests.comparing import configured, rows
from wayfolk.llm.batches import (
    BATCH_SIZE_SETTING,
    BYTES_PER_BATCH,
    configure_arrow_batch_size,
)


def get_max_batch_size(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts = spark.range(2000, numPartitions=1).selectExpr("repeat('x', 10000) AS text")
    return rows(
        configure_arrow_batch_size(texts).mapInArrow(measure_batch_sizes, "size long")
    )[-1][0]


def test_batch_size_is_small_by_default_and_respects_override(spark):
    assert get_max_batch_size(spark) < 1.1 * BYTES_PER_BATCH
    with configured(spark, {BATCH_SIZE_SETTING: "16m"}):
        assert get_max_batch_size(spark) > 3 * BYTES_PER_BATCH
