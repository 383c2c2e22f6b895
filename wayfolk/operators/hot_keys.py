"""Hot key detection and salting for skewed joins."""

import math
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, to_json

from wayfolk.sizing import get_shuffle_partitions
from wayfolk.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. Missing one affects performance, never correctness.
SAMPLE_FRACTION = 0.01
# A key is hot if this many keys of its size would fill an average shuffle partition, which bounds the hot key count.
HOT_KEYS_PER_PARTITION = 4
# Salt buckets are sized so that about this many fill a partition, which bounds the replication of lookup rows.
SALT_BUCKETS_PER_PARTITION = 16

_MIN_SAMPLED_ROWS = 5


class Probe:
    """A lazy sample of ``rows`` for hot key detection, computed only if a join needs it.

    If ``shared``, the sample is materialized so that all joins using it share a single scan of the rows.
    """

    def __init__(self, rows: DataFrame, shared: bool = False):
        self.rows = rows
        self._shared = shared

    @cached_property
    def sample(self) -> DataFrame:
        """The sampled rows."""
        sample = self.rows.sample(SAMPLE_FRACTION, 0)
        return materialize(sample) if self._shared else sample

    def where(self, condition: str) -> "Probe":
        """Return a probe filtered by ``condition`` that reuses this probe's sample instead of resampling."""
        return _FilteredProbe(self, condition)


class _FilteredProbe(Probe):
    def __init__(self, parent: Probe, condition: str):
        super().__init__(parent.rows.where(condition))
        self._whole, self._condition = parent, condition

    @property
    def sample(self) -> DataFrame:
        return self._whole.sample.where(self._condition)


@dataclass(frozen=True)
class HotKeys:
    """Salting plan for the skewed side of a join.

    Attributes:
        key_hash: SQL expression that hashes a row's join key.
        pieces: number of salt buckets for each hot key hash.
        spread_by: SQL expression that determines a row's salt bucket.
        has_copies: whether many rows of a key share one ``spread_by`` value, so it cannot distribute them.
    """

    key_hash: str
    pieces: Mapping[int, int]
    spread_by: str
    has_copies: bool

    @classmethod
    def find(
        cls, sample: DataFrame, keys: Sequence[str], spread_by: str
    ) -> "HotKeys | None":
        """Detect hot keys in a probe's ``sample``. Return None if there are none."""
        dtypes = dict(sample.dtypes)
        num_partitions = get_shuffle_partitions(sample.sparkSession)
        key_hash = "xxhash64({})".format(
            ", ".join(f"CAST({key} AS {dtypes[key]})" for key in keys)
        )
        hashed_sample = sample.selectExpr(
            f"{key_hash} AS key", f"xxhash64({spread_by}) AS spread"
        )
        shares = _find_hot_key_shares(
            hashed_sample, HOT_KEYS_PER_PARTITION * num_partitions
        )
        buckets_by_key = {
            key: _salt_bucket_count(share, num_partitions)
            for (key, spread), share in shares.items()
            if spread is None
        }
        return (
            cls(
                key_hash,
                buckets_by_key,
                spread_by,
                has_copies=len(shares) > len(buckets_by_key),
            )
            if buckets_by_key
            else None
        )

    def with_one_salt(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Add each row's salt, which is 0 unless its key is hot."""
        spread_by = self.spread_by
        if self.has_copies:
            # Duplicates can only be salted by row position. Sorting keeps it deterministic across task retries.
            sort_columns = [
                to_json(name) if "map<" in data_type else name
                for name, data_type in rows.dtypes
            ]
            rows, spread_by = (
                rows.sortWithinPartitions(sort_columns),
                "monotonically_increasing_id()",
            )
        return rows.withColumn(
            salt_column, expr(f"pmod(hash({spread_by}), {self._pieces_of_key})")
        )

    def with_every_salt(self, lookup_df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each lookup row once per salt bucket of its key."""
        return lookup_df.withColumn(
            salt_column, expr(f"explode(sequence(0, {self._pieces_of_key} - 1))")
        )

    @property
    def _pieces_of_key(self) -> str:
        def has_bucket_count_in(bucket_counts: Container[int]) -> str:
            return f"{self.key_hash} IN ({', '.join(f'{key}L' for key, count in self.pieces.items() if count in bucket_counts)})"

        # Spark uses a hash set for IN but a linear scan for map lookups. Non-hot keys short-circuit before the CASE.
        bucket_counts = sorted(set(self.pieces.values()), reverse=True)
        cases = " ".join(
            f"WHEN {has_bucket_count_in([count])} THEN {count}"
            for count in bucket_counts
        )
        return f"if({has_bucket_count_in(bucket_counts)}, CASE {cases} ELSE 1 END, 1)"


def _find_hot_key_shares(
    hashed_sample: DataFrame, max_hot_keys: int
) -> dict[tuple[int, int | None], float]:
    """Return row shares of at least ``1 / max_hot_keys``, by ``(key, spread)`` and by ``(key, None)`` for whole keys."""
    group_counts = hashed_sample.rollup("key", "spread").count()
    top_groups = group_counts.orderBy(desc("count"), "key", "spread").take(
        2 * max_hot_keys + 1
    )
    if not top_groups:
        return {}
    # The rollup's grand total sorts first.
    (_, _, total), *subtotals = top_groups
    return {
        (key, spread): count / total
        for key, spread, count in subtotals
        if count >= max(total / max_hot_keys, _MIN_SAMPLED_ROWS)
    }


def _salt_bucket_count(share: float, num_partitions: int) -> int:
    """Return a key's salt bucket count, rounded up to a power of two so sampling noise rarely changes the plan."""
    return 2 ** math.ceil(
        math.log2(share * num_partitions * SALT_BUCKETS_PER_PARTITION)
    )
