"""Seeded pseudo-random draws that do not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions. A draw here is a
64-bit hash of (seed, salt, row key), so the same row gets the same draw on every
run and every layout, and different salts give independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def draw_bits(seed: int, salt: str, *key_cols) -> Column:
    """A 64-bit signed hash of (seed, salt, key columns)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(str(salt)), *_cols(key_cols))


def uniform(seed: int, salt: str, *key_cols) -> Column:
    """A uniform double in [0, 1) from the top 53 bits of :func:`draw_bits`."""
    return F.shiftrightunsigned(draw_bits(seed, salt, *key_cols), 11).cast("double") / F.lit(_TWO_POW_53)
