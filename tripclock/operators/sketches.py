"""Approximate aggregations with documented error and bounded memory per task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.operators.frames import checkpoint_frame, melt, create_small_frame
from tripclock.operators.quantiles import Distribution, column_distributions

# Values are hash-partitioned into disjoint shards, so each shard's sketches can be merged by a
# separate task and the per-shard results are additive.
_DISTINCT_SHARDS = 128
_FREQUENT_SHARDS = 100


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate percentiles of each non-empty column, with rank error at most ``rank_error`` * n.

    Runs the exact quantile search but stops as soon as a bucket is small enough. Unlike the
    summaries of ``percentile_approx``, its counts need not all be merged by one task per column.
    """

    def find_oversized_buckets(distribution: Distribution) -> list[int]:
        buckets = [
            index
            for percent in percents
            for index in distribution.slices_at(percent / 100)
        ]
        return [
            index
            for index in buckets
            if distribution.rows[index] > rank_error * distribution.count
        ]

    rows = [
        (
            name,
            percent,
            distribution.count,
            distribution.lows[distribution.slices_at(percent / 100)[0]],
        )
        for name, distribution in column_distributions(
            df, columns, find_oversized_buckets
        ).items()
        for percent in (percents if distribution.count else ())
    ]
    schema = "column_name string, percent int, value_count bigint, estimate double"
    return create_small_frame(df.sparkSession, rows, schema)


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return quantile ``estimates`` and the exact ``value_count`` per group with non-null values.

    Each estimate is a value from the group whose rank error is at most ``rank_error`` * n.
    """
    accuracy = math.ceil(4 / rank_error)
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(value_col, list(quantiles), accuracy).alias(
                "estimates"
            ),
        )
    )


def approximate_distinct(
    df: DataFrame, key_col: str, columns: Mapping[str, str], overall: str
) -> DataFrame:
    """Estimate distinct counts per non-null string key, plus a grand total labelled ``overall``.

    ``columns`` maps each output name to the column it counts; ``row_count`` is exact. Summing the
    estimates of small per-shard HyperLogLog++ sketches gives a standard error of about 0.4%. The
    estimates depend only on the set of values, not on row order or duplicates.
    """
    hashes = {
        name: F.when(F.isnotnull(c), F.xxhash64(c)) for name, c in columns.items()
    }
    shard_counts_df = (
        melt(df, hashes, "measure", "value", keep=[key_col])
        .withColumn("shard", F.pmod(F.col("value"), F.lit(_DISTINCT_SHARDS)))
        .withColumn(key_col, F.explode(F.array(key_col, F.lit(overall))))
        .groupBy(key_col, "measure", "shard")
        .agg(
            F.count("*").alias("rows"),
            F.approx_count_distinct("value").alias("distinct"),
        )
    )
    overall_placeholder_df = df.sparkSession.range(1).select(
        F.lit(overall).alias(key_col)
    )

    def sum_over_shards(count_col: str, measure: str) -> Column:
        return F.sum(F.when(F.col("measure") == measure, F.col(count_col)).otherwise(0))

    return (
        shard_counts_df.unionByName(overall_placeholder_df, allowMissingColumns=True)
        .groupBy(key_col)
        .agg(
            sum_over_shards("rows", next(iter(columns))).alias("row_count"),
            *(sum_over_shards("distinct", name).alias(name) for name in columns),
        )
    )


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values in at least ``share`` of the non-null rows, with ``estimate`` and exact ``total``.

    There are no false negatives. Counts are overestimated by at most ``share`` / 4 of the total, so
    no value with a frequency below three quarters of ``share`` is reported.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(12 / share)
    shards_df = checkpoint_frame(
        df.groupBy(F.pmod(F.hash(column), F.lit(_FREQUENT_SHARDS))).agg(
            F.count(column).alias("rows"),
            F.expr(f"approx_top_k(`{column}`, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
    )
    total = shards_df.agg(F.sum("rows")).first()[0] or 0
    return (
        shards_df.select(F.inline("top"))
        .toDF(column, "estimate")
        .filter(
            F.isnotnull(column) & (F.col("estimate") >= share * total * (1 - 1e-12))
        )
        .withColumn("total", F.lit(total).cast("bigint"))
    )
