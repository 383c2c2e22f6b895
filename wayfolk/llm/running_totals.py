"""Prefix sums over a table that is too large to sort in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from wayfolk.operators.ordering import sort_balanced
from wayfolk.sources.literals import create_literal_df
from wayfolk.sources.scratch import checkpoint


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer column ``value_col`` over all preceding rows by ``order_cols``.

    Each sorted partition computes a local running total and offsets it by the totals of the preceding partitions,
    so only one row per partition is collected and broadcast.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(sort_balanced(df, order_cols).withColumns(position_cols))
    partition_totals = sorted(
        sorted_df.groupBy("_part").agg(F.sum(value_col)).collect()
    )
    partition_offsets = zip(
        (partition_id for partition_id, _ in partition_totals),
        accumulate((total for _, total in partition_totals), initial=0),
    )
    joined_df = sorted_df.join(
        broadcast(
            create_literal_df(
                df.sparkSession, partition_offsets, "_part int, _shift bigint"
            )
        ),
        "_part",
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined_df.select(
        *df.columns,
        (col("_shift") + F.sum(value_col).over(running_window) - col(value_col)).alias(
            output_col
        )
    )
