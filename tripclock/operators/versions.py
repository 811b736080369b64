"""Content versioning: identify a table by an order-independent hash of its rows."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.hashing import hash_columns
from tripclock.operators.frames import double_columns


def row_hash(frame: DataFrame) -> Column:
    """Return a hash of all columns in each row.

    Zeros are also hashed as strings, because Spark's hash ignores their sign but zone IDs do not.
    """
    zero_strings = [
        F.when(F.col(c) == 0, F.col(c).cast("string")) for c in double_columns(frame)
    ]
    return F.xxhash64(hash_columns(frame.columns), *zero_strings)


def version_aggregate(row_hashes: Column) -> Column:
    """Aggregate row hashes into a content version of 32 hex digits.

    The hashes are summed, because XOR would let pairs of duplicate rows cancel out.
    """
    hash_sum = F.sum(row_hashes.cast("decimal(28,0)"))
    return F.md5(F.concat_ws(":", F.count("*").cast("string"), hash_sum.cast("string")))


def describe_version(frame: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, ``column_count`` and ``version``, using a single scan."""
    return frame.agg(
        F.count("*").alias("row_count"),
        F.lit(len(frame.columns)).alias("column_count"),
        version_aggregate(row_hash(frame)).alias("version"),
    )


def content_version(frame: DataFrame) -> str:
    return describe_version(frame).first().version


def combined_version(first: str, *others: str) -> str:
    """Combine input versions into one. A single version is returned unchanged."""
    joined = ":".join([first, *others]).encode()
    return hashlib.md5(joined, usedforsecurity=False).hexdigest() if others else first
