"""Distributed row numbering that avoids shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.operators.frames import (
    checkpoint_frame,
    double_columns,
    shuffle_partitions,
    create_small_frame,
)

DUPLICATE_NUMBER = "copy_no"

# monotonically_increasing_id stores the row index within its partition in this many low bits.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    return F.monotonically_increasing_id() % 2**_ROW_BITS


def add_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order.

    Range partitions are indexed in parallel, then offset by the row count of the preceding
    partitions. The checkpoint fixes the partition boundaries, which Spark would otherwise resample
    on each pass.
    """
    indexed_df = checkpoint_frame(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), index_col: row_index_in_partition()}
        )
    )
    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_small_frame(
        df.sparkSession, offsets, "_range int, _start bigint"
    )
    return (
        indexed_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(index_col, F.col(index_col) + F.col("_start"))
        .drop("_range", "_start")
    )


def number_duplicates(df: DataFrame, per_task: int = 50_000) -> DataFrame:
    """Add ``copy_no``, a sequence number starting at 1 within each group of identical rows.

    Duplicates are aggregated into one row with a count before the shuffle, and the result reads
    from a checkpoint of those counts. To limit skew, a row with more than ``per_task`` copies is
    exploded in chunks distributed across the cluster.
    """
    counts_df = checkpoint_frame(_count_duplicates(df))
    copies, start = F.col("_copies"), F.col("_first")
    chunks_df = counts_df.filter(copies <= per_task).withColumn("_first", F.lit(1))
    skewed_df = counts_df.filter(copies > per_task)
    if skewed_df.count():
        starts_df = skewed_df.withColumn(
            "_first", F.explode(F.sequence(F.lit(1), copies, F.lit(per_task)))
        )
        repartitioned_df = starts_df.repartition(
            shuffle_partitions(df), start, *df.columns
        )
        chunks_df = chunks_df.unionByName(checkpoint_frame(repartitioned_df))
    copy_numbers = F.sequence(start, F.least(start + (per_task - 1), copies))
    return chunks_df.select(
        *df.columns, F.explode(copy_numbers).alias(DUPLICATE_NUMBER)
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Count identical rows, preserving negative zeros.

    ``groupBy`` normalizes -0.0 to 0.0, but zone IDs distinguish them, so the signs are tracked in
    a helper column and restored after the aggregation.
    """
    column_ids = {
        name: F.lit(str(index)) for index, name in enumerate(double_columns(df))
    }
    negative_zero_ids = (
        F.when((F.col(name) == 0) & (F.col(name).cast("string") == "-0.0"), column_id)
        for name, column_id in column_ids.items()
    )
    tagged_df = df.withColumn("_signs", F.concat_ws(",", *negative_zero_ids))
    counts_df = tagged_df.groupBy(*tagged_df.columns).agg(F.count("*").alias("_copies"))
    restored_cols = {
        name: F.when(F.find_in_set(column_id, "_signs") > 0, -F.abs(name)).otherwise(
            F.col(name)
        )
        for name, column_id in column_ids.items()
    }
    return counts_df.withColumns(restored_cols).drop("_signs")
