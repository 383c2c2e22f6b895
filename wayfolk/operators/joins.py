"""Skew-aware joins for data in which a few hot keys may account for most rows.

A crawler account, a placeholder trip id, a popular destination or a segment can each account for a
third of a table. A plain shuffle join sends all rows for such a key to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wayfolk.operators.hot_keys import HotKeys, Probe
from wayfolk.sizing import fits_broadcast, fits_in_task_memory


def lookup_join(
    df: DataFrame,
    lookups: DataFrame | Sequence[DataFrame],
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_from: DataFrame | Probe | None = None,
) -> DataFrame:
    """Equi-join ``df`` with one or more lookup tables. The result matches a plain ``join``.

    Lookup tables under the session's broadcast threshold are joined directly. If ``df`` is under it instead, as
    a micro-batch often is, the lookup tables are first filtered to its keys. Otherwise each hot key, including
    null, is salted across many tasks, and its lookup rows are replicated for every salt value.

    Args:
        how: ``inner``, ``left`` or ``left_semi``.
        spread_by: a column of ``df`` or a SQL expression to salt by. It should usually vary within a key.
        keys_from: a DataFrame upstream of ``df`` that is cheaper to scan and has all its keys and ``spread_by``,
            or a ``Probe`` of such a DataFrame shared by several joins.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"Unsupported join type: {how}")
    lookup_dfs = [lookups] if isinstance(lookups, DataFrame) else list(lookups)
    keys = [on] if isinstance(on, str) else list(on)
    probe = (
        keys_from
        if isinstance(keys_from, Probe)
        else Probe(df if keys_from is None else keys_from)
    )
    if all(fits_broadcast(lookup_df) for lookup_df in lookup_dfs):
        return _join_all(df, lookup_dfs, keys, how)
    if fits_broadcast(probe.rows):
        return _join_all(
            df,
            [narrowed(lookup_df, probe.rows, keys) for lookup_df in lookup_dfs],
            keys,
            how,
        )

    hot_keys = HotKeys.find(
        probe.sample if how == "left" else probe.sample.dropna(subset=keys),
        keys,
        spread_by,
    )
    if not hot_keys:
        return _join_all(df, lookup_dfs, keys, how)
    replicated_dfs = [
        hot_keys.with_every_salt(lookup_df, "_salt") for lookup_df in lookup_dfs
    ]
    return _join_all(
        hot_keys.with_one_salt(df, "_salt"), replicated_dfs, [*keys, "_salt"], how
    ).drop("_salt")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner-join two DataFrames, salting hot keys on either side. ``spread_by`` names a column of each to salt by."""
    keys = list(on)
    if not (fits_broadcast(left) or fits_broadcast(right)):
        left_hot_keys = HotKeys.find(
            Probe(left).sample.dropna(subset=keys), keys, spread_by[0]
        )
        right_hot_keys = HotKeys.find(
            Probe(right).sample.dropna(subset=keys), keys, spread_by[1]
        )
        if left_hot_keys:
            left = left_hot_keys.with_one_salt(left, "_left")
            right = left_hot_keys.with_every_salt(right, "_left")
            keys.append("_left")
        if right_hot_keys:
            left = right_hot_keys.with_every_salt(left, "_right")
            right = right_hot_keys.with_one_salt(right, "_right")
            keys.append("_right")
    return left.join(right, keys).drop("_left", "_right")


def narrowed(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter ``table`` to the join keys in ``batch`` if only ``batch`` can be broadcast; else return it as is.

    The broadcast semi join keeps the subsequent join from shuffling a large table to match
    a few rows. Spark does not apply this optimization to outer, semi and anti joins.
    """
    if fits_broadcast(batch) and not fits_broadcast(table):
        return table.join(broadcast(batch.select(*keys)), list(keys), "left_semi")
    return table


def hint_unique_keys(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with unique join keys, which partitions evenly.

    Applies only if the table is too large to broadcast and each partition fits in task memory. The hash join
    takes less than half the time of a sort-merge join. Larger tables use sort-merge, since a sort can spill.
    """
    return (
        lookup_df.hint("shuffle_hash")
        if fits_in_task_memory(lookup_df) and not fits_broadcast(lookup_df)
        else lookup_df
    )


def _join_all(
    df: DataFrame, lookup_dfs: list[DataFrame], keys: list[str], how: str
) -> DataFrame:
    for lookup_df in lookup_dfs:
        df = df.join(lookup_df, keys, how)
    return df
