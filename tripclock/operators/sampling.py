"""Deterministic, exact-size samples and splits, independent of row order and file layout.

Each row gets a pseudorandom draw derived from its content and duplicate number, so identical rows
are separate candidates. The rows with the lowest draws are selected.
"""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.functions.hashing import hash_columns, uniform
from tripclock.operators.frames import checkpoint_frame
from tripclock.operators.quantiles import Distribution, column_distributions
from tripclock.operators.ranking import DUPLICATE_NUMBER, number_duplicates

SUBSET, FIT, HOLDOUT = "subset", "fit", "holdout"

# Sampled row hashes are merged in one task and broadcast; this limit keeps them within a few MB.
MAX_SAMPLE_SIZE = 1_000_000


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``min(size, row_count)`` rows uniformly without replacement.

    Adds ``sample_no``, starting at 1. Sampling runs on 8-byte row hashes, so full rows are shuffled
    only after they are selected.
    """
    if not 0 <= size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"Sample size must be between 0 and {MAX_SAMPLE_SIZE}")
    hashed_df = df.withColumn("_key", hash_columns(df.columns))
    draws_df = _add_random_draws(hashed_df.select("_key"), "_key", seed)
    cutoff, _, _ = _find_draw_cutoff(draws_df, lambda row_count: min(size, row_count))
    sort_cols = ["_draw", "_key", DUPLICATE_NUMBER]
    sampled_keys_df = checkpoint_frame(
        draws_df.filter(F.col("_draw") <= cutoff)
        .orderBy(*sort_cols)
        .limit(size)
        .withColumn("sample_no", F.row_number().over(Window.orderBy(*sort_cols)))
        .groupBy("_key")
        .agg(F.collect_list("sample_no").alias("_numbers"))
    )
    return (
        hashed_df.join(F.broadcast(sampled_keys_df.select("_key")), "_key", "left_semi")
        .groupBy("_key")
        .agg(F.min(F.struct(*df.columns)).alias("_row"))
        .join(sampled_keys_df, "_key")
        .select(F.explode("_numbers").alias("sample_no"), "_row.*")
    )


def split_holdout(df: DataFrame, key_col: str, fraction: float, seed: int) -> DataFrame:
    """Add ``subset``: ``holdout`` for exactly ceil(fraction * n) of n rows, ``fit`` for the rest.

    ``key_col`` holds a row hash. Two DataFrames with the same keys get the same split, regardless
    of their other columns. The result reads from a checkpoint, so further passes are cheap.
    """
    draw = F.col("_draw")
    draws_df = _add_random_draws(df, key_col, seed)
    cutoff, tie_count, ties_needed = _find_draw_cutoff(
        draws_df, lambda n: math.ceil(Fraction(str(fraction)) * n)
    )

    def label_subset(rows_df: DataFrame, is_holdout: Column) -> DataFrame:
        return rows_df.select(
            *df.columns, F.when(is_holdout, HOLDOUT).otherwise(FIT).alias(SUBSET)
        )

    if tie_count == ties_needed:
        return label_subset(draws_df, draw <= cutoff)
    # Break the few ties at the cutoff by column values to reach the exact holdout size.
    tie_rank = F.row_number().over(
        Window.partitionBy(draw).orderBy(*df.columns, DUPLICATE_NUMBER)
    )
    tied_df = label_subset(draws_df.filter(draw == cutoff), tie_rank <= ties_needed)
    return label_subset(draws_df.filter(draw != cutoff), draw < cutoff).unionByName(
        tied_df
    )


def _add_random_draws(df: DataFrame, key_col: str, seed: int) -> DataFrame:
    return number_duplicates(df).withColumn(
        "_draw", uniform(key_col, DUPLICATE_NUMBER, seed=seed)
    )


def _find_draw_cutoff(
    draws_df: DataFrame, size_fn: Callable[[int], int]
) -> tuple[float, int, int]:
    """Find the cutoff that selects the ``size_fn(row_count)`` lowest draws.

    Returns the highest selected draw, the number of rows tied at it, and how many of those to select.
    """

    def find_cutoff_bucket(distribution: Distribution) -> list[int]:
        cumulative_counts = np.cumsum(distribution.rows)
        return (
            [int(np.searchsorted(cumulative_counts, size_fn(distribution.count)))]
            if distribution.count
            else []
        )

    distribution = column_distributions(draws_df, ["_draw"], find_cutoff_bucket)[
        "_draw"
    ]
    if not distribution.count:
        return 0.0, 0, 0
    (index,) = find_cutoff_bucket(distribution)
    ties_needed = size_fn(distribution.count) - int(distribution.rows[:index].sum())
    return float(distribution.lows[index]), int(distribution.rows[index]), ties_needed
