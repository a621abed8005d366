"""Deterministic pseudorandom numbers hashed from row values, unaffected by task retries or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and column values."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniformly distributed number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(seeded_hash(seed, *columns), 12) + 0.5) / 2**52
