"""Row hashing and deterministic, hash-based random sampling.

Unlike ``rand()``, these depend only on row content. They do not change with row order or
partitioning, and a retried task produces the same values.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_columns(columns: Iterable[Column | str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the column values and their positions.

    ``xxhash64`` skips nulls, so each column's null flag is hashed too. Otherwise ``(x, null)`` and
    ``(null, x)`` would collide.
    """
    hash_inputs = [expr for column in columns for expr in (F.isnull(column), column)]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def uniform(*keys: Column | str, seed: int) -> Column:
    """Return a deterministic uniform sample from [0, 1), with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2.0**53


def normal(*keys: Column | str, seed: int) -> Column:
    """Return a deterministic standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(F.log1p(-uniform(F.lit("radius"), *keys, seed=seed)) * -2.0)
    return radius * F.cos(uniform(F.lit("angle"), *keys, seed=seed) * math.tau)
