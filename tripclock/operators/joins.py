"""Join utilities that handle data skew."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripclock.functions.hashing import hash_columns
from tripclock.operators.frames import checkpoint_frame, shuffle_partitions, union_all

BROADCAST_LIMIT_KEY = "spark.tripclock.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot once it reaches this fraction of all rows or this row count, whichever is lower.
_HOT_SHARE, _HOT_ROWS = 0.002, 10_000_000
_MAX_HOT_KEYS = 100_000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10

_SLOT_SECONDS, _SLOTS_PER_BLOCK = 600, 4096


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a flat-schema table's estimated size is within the broadcast limit.

    Scans the data because file sizes would underestimate it: repeated strings compress very well.
    """
    limit = int(
        table.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    varlen_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    row_count, *varlen_bytes = table.agg(
        F.count("*"), *(F.sum(F.octet_length(n)) for n in varlen_cols)
    ).first()
    return (
        row_count * 8 * (len(table.columns) + 2) + sum(filter(None, varlen_bytes))
        <= limit
    )


@dataclass(frozen=True)
class HotKeys:
    """Salting plan for skewed keys: their hashes (``fingerprints``) and salt counts (``ways``).

    Joining ``scatter(left)`` to ``replicate(right)`` on the keys and the ``salt`` column is
    equivalent to the unsalted join, regardless of which keys are marked as hot.
    """

    keys: Sequence[str]
    fingerprints: Sequence[int]
    ways: Sequence[int]
    salt: str = "_salt"

    @classmethod
    def find(
        cls, frame: DataFrame, keys: Sequence[str], count_copies: bool = True
    ) -> HotKeys:
        """Detect hot keys from a small sample. Sampling affects partitioning only, not results."""
        sample_df = frame.sample(_SAMPLE_FRACTION, seed=0)
        sample_df = (sample_df if count_copies else sample_df.distinct()).select(
            hash_columns(keys).alias("key")
        )
        counts_df = (
            sample_df.rollup("key").count().filter(F.col("count") >= _MIN_SAMPLE_HITS)
        )
        top_counts = dict(counts_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1))
        threshold = min(
            top_counts.pop(None, 0) * _HOT_SHARE, _HOT_ROWS * _SAMPLE_FRACTION
        )
        hot_hashes = sorted(key for key in top_counts if top_counts[key] >= threshold)
        max_salts = shuffle_partitions(frame)
        salt_counts = [
            min(1 << int(top_counts[key] / threshold).bit_length(), max_salts)
            for key in hot_hashes
        ]
        return cls(list(keys), hot_hashes, salt_counts)

    def scatter(self, frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Salt hot-key rows by a hash of the ``by`` columns, or by partition ID if none are given.

        Unlike a hash of column values, the partition ID can also separate duplicate rows.
        """
        salt = F.pmod(F.hash(*by) if by else F.spark_partition_id(), self.salt)
        return self._with_ways(frame).withColumn(self.salt, salt)

    def replicate(self, frame: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        salts = F.sequence(F.lit(0), F.col(self.salt) - 1)
        return self._with_ways(frame).withColumn(self.salt, F.explode(salts))

    def _with_ways(self, frame: DataFrame) -> DataFrame:
        """Set the salt column to the number of salts for each row's key."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, salt_count in zip(self.fingerprints, self.ways, strict=True):
            hashes_by_salt_count[salt_count].append(f"{key_hash}L")
        cases = (
            f"WHEN {self.salt} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in hashes_by_salt_count.items()
        )
        salt_count = (
            F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
            if hashes_by_salt_count
            else F.lit(1)
        )
        return frame.withColumn(self.salt, hash_columns(self.keys)).withColumn(
            self.salt, salt_count
        )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, used to enrich DataFrames of any size.

    Uses a broadcast join if the table fits the broadcast limit, and otherwise a shuffle join with
    the hot keys salted.
    """

    table: DataFrame
    keys: Sequence[str]
    small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup. The size check adds a scan, so checkpoint expensive tables first."""
        return cls(table, list(keys), fits_broadcast(table))

    def renamed(self, **renames: str) -> Lookup:
        keys = [renames.get(key, key) for key in self.keys]
        return Lookup(self.table.withColumnsRenamed(renames), keys, self.small)

    def attach(self, frame: DataFrame) -> DataFrame:
        """Add the lookup columns with a null-safe left join, preserving the row count."""
        if self.small:
            return join_null_safe(frame, F.broadcast(self.table), self.keys, "left")
        hot_keys = HotKeys.find(frame, self.keys)
        if not hot_keys.fingerprints:
            return join_null_safe(frame, self.table, self.keys, "left")
        salted_dfs = hot_keys.scatter(frame), hot_keys.replicate(self.table)
        return join_null_safe(*salted_dfs, [*self.keys, hot_keys.salt], "left").drop(
            hot_keys.salt
        )


def semi_join(frame: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``frame`` to ``keys_df`` using ``Lookup``. ``keys_df`` must have no duplicates."""
    lookup = Lookup.of(
        checkpoint_frame(keys_df).withColumn("_wanted", F.lit(True)), keys_df.columns
    )
    return lookup.attach(frame).filter("_wanted").drop("_wanted")


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, using map-side aggregation."""
    return _one_per_key(frame, keys, F.min_by, order_by)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, using map-side aggregation."""
    return _one_per_key(frame, keys, F.max_by, order_by)


def _one_per_key(
    frame: DataFrame, keys: Sequence[str], agg_func, order_by: Column | str
) -> DataFrame:
    payload = F.struct(*(name for name in frame.columns if name not in keys))
    return (
        frame.groupBy(*keys)
        .agg(agg_func(payload, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def as_of_join(
    frame: DataFrame, time_col: str, readings: DataFrame, reading_time_col: str
) -> DataFrame:
    """Join each row to the latest reading at or before its timestamp, with no lookback limit.

    ``readings`` must have one row per timestamp. Both inputs are unioned and sorted within
    ten-minute buckets, and skewed buckets are salted. Each bucket is seeded with the latest reading
    from any earlier bucket.
    """
    timestamp = F.col("_time")
    reading = F.col("_reading")
    bucket = F.floor(
        (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")
        / _SLOT_SECONDS
    )
    left_df = frame.withColumn("_time", F.col(time_col)).withColumn("_slot", bucket)
    right_df = (
        readings.select(
            F.col(reading_time_col).alias("_time"), F.struct("*").alias("_reading")
        )
        .filter(F.isnotnull(timestamp))
        .withColumn("_slot", bucket)
    )

    buckets_df = union_all([right_df, left_df.select("_slot").distinct()])
    seeds_df = _latest_before_each_bucket(
        buckets_df.groupBy("_slot").agg(F.max_by(reading, timestamp).alias("_closing"))
    )

    # Seed rows have a null timestamp and sort first; on ties, readings sort before left-side rows.
    hot_keys = HotKeys.find(left_df, ["_slot"])
    fill_window = Window.partitionBy("_slot", hot_keys.salt).orderBy(
        timestamp, F.isnull(reading)
    )
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        union_all(
            [
                hot_keys.scatter(left_df),
                hot_keys.replicate(union_all([right_df, seeds_df])),
            ]
        )
        .withColumn("_latest", F.last(reading, ignorenulls=True).over(fill_window))
        .filter(F.isnull(reading))
        .select(*frame.columns, "_latest.*")
    )


def _latest_before_each_bucket(last_readings: DataFrame) -> DataFrame:
    """Return the latest reading preceding each time bucket, where one exists.

    Forward-fills within each four-week block, then across blocks. Only the cross-block window runs
    in a single task, over 13 rows per year.
    """
    last_reading = F.col("_closing")

    def get_previous_reading(window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(last_reading, ignorenulls=True).over(preceding_window)

    buckets_df = checkpoint_frame(
        last_readings.withColumn("_block", F.floor(F.col("_slot") / _SLOTS_PER_BLOCK))
    )
    blocks_df = (
        buckets_df.groupBy("_block")
        .agg(
            F.max_by(
                last_reading, F.when(F.isnotnull(last_reading), F.col("_slot"))
            ).alias("_closing")
        )
        .select(
            "_block", get_previous_reading(Window.orderBy("_block")).alias("_carried")
        )
    )
    previous_in_block = get_previous_reading(
        Window.partitionBy("_block").orderBy("_slot")
    )
    return (
        buckets_df.join(blocks_df, "_block")
        .select("_slot", F.coalesce(previous_in_block, "_carried").alias("_reading"))
        .filter(F.isnotnull("_reading"))
    )
