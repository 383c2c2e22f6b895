"""Deterministic pseudorandom values derived from a seed and a key.

Unlike ``rand()``, they are independent of row order and partitioning, so results are reproducible
across task retries, reruns and cluster sizes.
"""

_MANTISSA_BITS = 53


def seeded_hash(seed: int, *keys: str) -> str:
    """Return a 64-bit hash of the seed and keys."""
    return f"xxhash64({seed}L, {', '.join(keys)})"


def uniform(seed: int, *keys: str) -> str:
    """Return a deterministic uniform sample from [0, 1)."""
    return f"(shiftrightunsigned({seeded_hash(seed, *keys)}, {64 - _MANTISSA_BITS}) * {2.0**-_MANTISSA_BITS!r}D)"
