"""Numeric expressions that use null as the only representation of a missing value."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_MAGNITUDE = 1e290


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.nanvl(value, F.lit(None))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(
        F.isnotnull(value), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def reduce_precision(value: Column, bits: int) -> Column:
    """Round a double to ``bits`` significant bits (Veltkamp splitting).

    The result is monotonically non-decreasing, so it can be used as an ordered bucket key without
    knowing the range of the data.
    """
    value = F.least(F.greatest(value, F.lit(-_SAFE_MAGNITUDE)), F.lit(_SAFE_MAGNITUDE))
    scaled = value * (2.0 ** (53 - bits) + 1)
    return scaled - (scaled - value)


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)
