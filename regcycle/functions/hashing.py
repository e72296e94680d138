"""Seeded key hashes for repeatable sampling.

A row's fate in a shuffle or split must depend only on the seed and its key,
never on partitioning or row order (``randomSplit`` fails this: it samples
each partition separately).  Each operator uses its own salt, so the shuffle
that cuts batches and the split inside a batch are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def key_hash(key: Column | str, salt: str, seed: int) -> Column:
    """A 64-bit hash of (salt, seed, key); the same on every executor."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), k)


def unit_hash(key: Column | str, salt: str, seed: int) -> Column:
    """A uniform value in [0, 1) from (salt, seed, key)."""
    return key_hash(key, salt, seed).bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
