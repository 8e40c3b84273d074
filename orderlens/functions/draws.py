"""Reproducible uniform draws keyed by (seed, key, tag).

A draw is a 64-bit xxHash of the seed, the row key and a tag naming the draw; its low
52 bits over 2**52 give a uniform value in [0, 1).  Draws depend only on their inputs,
never on partitioning or task order, so a seed yields the same rows on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 52) - 1
_SCALE = float(1 << 52)


def uniform(seed: Column | int, key: Column, tag: str) -> Column:
    seed_col = seed if isinstance(seed, Column) else F.lit(seed).cast("long")
    bits = F.xxhash64(seed_col, key, F.lit(tag)).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / F.lit(_SCALE)


def pick(seed: Column | int, key: Column, tag: str, n: Column | int) -> Column:
    """Uniform integer on 0..n-1."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.floor(uniform(seed, key, tag) * n_col).cast("long")
