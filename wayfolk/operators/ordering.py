"""Distributed sorting and row numbering that avoid moving a table or a large group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from wayfolk.operators.joins import lookup_join
from wayfolk.sources.literals import create_literal_df
from wayfolk.sources.scratch import checkpoint, materialize

SortOrder = Sequence[str | Column]


def sort_balanced(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``df``, allowing rows with a skewed sort key to span multiple partitions.

    Ties are broken by source partition id, which is stable across task retries.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a consecutive, 1-based row number ordered by ``order_by``.

    Rows are numbered within each sorted partition, then offset by the row count of the preceding partitions,
    so only one row per partition is collected and broadcast.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(sort_balanced(df, order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    start_positions = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, start_positions)
    ]
    joined_df = sorted_df.join(
        broadcast(
            create_literal_df(df.sparkSession, offsets, "_part int, _shift bigint")
        ),
        "_part",
    )
    return joined_df.selectExpr(*df.columns, f"_serial + _shift AS {output_col}")


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add the equivalent of a windowed ``row_number``, for non-null groups that may be too large for one task."""
    numbered_df = with_row_number(df, [group_col, *order_by], "_position")
    group_starts_df = materialize(
        numbered_df.groupBy(group_col).agg(F.min("_position").alias("_first"))
    )
    joined_df = lookup_join(
        numbered_df, group_starts_df, group_col, spread_by="_position"
    )
    return joined_df.selectExpr(*df.columns, f"_position - _first + 1 AS {output_col}")


def latest_per_key(df: DataFrame, keys: Sequence[str], recency_expr: str) -> DataFrame:
    """Return the row with the greatest ``recency_expr`` per key. Each task deduplicates locally before the shuffle."""
    value_cols_sql = ", ".join(column for column in df.columns if column not in keys)
    latest_df = df.groupBy(*keys).agg(
        expr(f"max_by(struct({value_cols_sql}), {recency_expr}) AS _winner")
    )
    return latest_df.select(*keys, "_winner.*")
