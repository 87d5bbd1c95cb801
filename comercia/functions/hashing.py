"""Seeded hashes: repeatable pseudo-random numbers that do not depend on partitioning.

``rand(seed)`` changes with the partition layout; a hash of (seed, tag, row key)
does not, so generated data is the same however the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 1 << 32


def h32(seed: int, tag: str, *keys: Column | str) -> Column:
    """A uniform integer in [0, 2^32) from (seed, tag, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *cols), F.lit(TWO_32))


def uniform_int(seed: int, tag: str, n: Column | int, *keys: Column | str) -> Column:
    """A uniform integer in [0, n) from (seed, tag, keys)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *cols), n_col.cast("long"))
