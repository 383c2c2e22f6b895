"""Executor-side Poisson bootstrap resampling over each partition of users."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SUMS_SCHEMA = "cluster int, treated int, resample bigint, users double, usd double"

_COLUMNS = [column.split()[0] for column in SUMS_SCHEMA.split(",")]
_USERS_AT_ONCE = 256
_DRAWS_PER_HASH = 4
# Inverse CDF lookup table that maps each 16-bit random number to a Poisson(1) count.
_POISSON_LIMITS = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(12)]
)
_POISSON_COUNTS = np.searchsorted(
    _POISSON_LIMITS, (np.arange(2**16) + 0.5) / 2**16
).astype(float)


def resampled_sums(
    batches: Iterable[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sampled user count and total spending per batch, cluster, treatment arm and resample."""
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        spending = batch["usd_spent"].to_numpy()
        arms = np.column_stack(
            [batch["cluster"].to_numpy(), batch["treated"].to_numpy()]
        )
        for arm in np.unique(arms, axis=0):
            user_idx = np.flatnonzero((arms == arm).all(axis=1))
            sums = np.zeros((2, resamples))
            for chunk in np.array_split(
                user_idx, math.ceil(len(user_idx) / _USERS_AT_ONCE)
            ):
                sums += np.stack(
                    [np.ones(len(chunk)), spending[chunk]]
                ) @ poisson_weights(keys[chunk], resamples)
            group_cols = [np.full(resamples, value) for value in arm]
            yield pa.record_batch([*group_cols, np.arange(resamples), *sums], _COLUMNS)


def poisson_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """Return each user's Poisson(1) weight per resample, drawn from a SplitMix64 stream seeded only by their key."""
    steps = np.arange(1, math.ceil(resamples / _DRAWS_PER_HASH) + 1, dtype=np.uint64)
    bits = keys[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return _POISSON_COUNTS.take(bits.view(np.uint16)[:, :resamples])
