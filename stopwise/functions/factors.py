"""Seeded starting factors for ALS."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def starting_factor(key: Column, seed: int = 42, low: int = 1, high: int = 5) -> Column:
    """A whole number from ``low`` to ``high`` derived from a key, as a double.

    The value is ``low + X mod (high - low + 1)``, where X is the first eight
    hexadecimal digits of the MD5 digest of the UTF-8 text ``'<seed>:<key>'``
    read as an unsigned integer.  It depends only on the key, so every run,
    partitioning and engine gives the same start.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    x = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.lit(low) + x % F.lit(high - low + 1)).cast("double")
