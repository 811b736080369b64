"""Profiling statistics for exploratory charts, computed over full tables.

Numeric inputs must be finite or null. Nulls are ignored unless stated otherwise.
"""

import math
from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.operators.frames import (
    double_columns,
    melt,
    create_small_frame,
    nullify_nan,
)
from tripclock.operators.moments import pairwise_moments
from tripclock.operators.quantiles import column_quantiles, grouped_order_statistics

TIME_KEYS = ("time_unit", "unit_value")

_QUARTILES = (0.25, 0.5, 0.75)
_WHISKER_IQR_FACTOR = 1.5

# Bin width and kernel cutoff radius for the kernel density estimate, both expressed as multiples
# of the bandwidth.
_POOL_WIDTH, _KERNEL_REACH = 1 / 64, 10


def first_rows(frame: DataFrame, limit: int) -> DataFrame:
    """Return the first rows ordered by all columns, nulls last, with a 1-based ``position``."""
    # 0.0 and -0.0 compare equal, so break ties on their string representation.
    tiebreakers = (F.col(name).cast("string") for name in double_columns(frame))
    sort_keys = [*map(F.asc_nulls_last, frame.columns), *tiebreakers]
    position = F.row_number().over(Window.orderBy(*sort_keys)).alias("position")
    return frame.orderBy(*sort_keys).limit(limit).select(position, "*")


def column_info(frame: DataFrame) -> DataFrame:
    """Return each column's type, row count and non-null, non-NaN count, in schema order."""
    column_stats = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("value_count"),
        )
        for position, (name, dtype) in enumerate(frame.dtypes, 1)
    ]
    return (
        nullify_nan(frame)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


def describe(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    distributions = column_quantiles(frame, columns, _QUARTILES)
    moments = frame.agg(
        *(F.array(F.avg(name), F.stddev_samp(name)) for name in columns)
    ).first()
    rows = [
        (name, dist.count, *mean_and_std, *map(dist.quantile, (0, *_QUARTILES, 1)))
        for (name, dist), mean_and_std in zip(distributions.items(), moments)
    ]
    return create_small_frame(
        frame.sparkSession,
        rows,
        "column_name string, value_count bigint, mean double, std double, "
        "minimum double, p25 double, p50 double, p75 double, maximum double",
    )


def value_counts(frame: DataFrame, string_exprs: dict[str, Column]) -> DataFrame:
    """Count rows per distinct value of each named string expression, including null."""
    long_df = melt(frame, string_exprs, "column_name", "value_text")
    return long_df.groupBy("column_name", "value_text").agg(F.count("*").alias("trips"))


def explode_time_units(trips: DataFrame, *keep: str) -> DataFrame:
    """Unpivot each trip with a non-null pickup time into three rows: hour, weekday and month."""
    pickup_time = F.col("pickup_datetime")
    units = {
        "hour": F.hour(pickup_time),
        "day_of_week": F.weekday(pickup_time),
        "month": F.month(pickup_time),
    }
    return melt(trips.filter(F.isnotnull(pickup_time)), units, *TIME_KEYS, keep=keep)


def histograms(frame: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    The maximum falls in the last bin. A constant column's range is padded by 0.5 on both sides.
    """
    min_max = frame.agg(
        *(F.array(F.min(name), F.max(name)) for name in columns)
    ).first()
    ranges = {
        name: (float(low), float(high)) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in zip(columns, min_max)
        if low is not None
    }
    edges_df = create_small_frame(
        frame.sparkSession,
        (
            (
                name,
                i,
                low + i * (high - low) / bins,
                low + (i + 1) * (high - low) / bins,
            )
            for name, (low, high) in ranges.items()
            for i in range(bins)
        ),
        "column_name string, bin int, lower_edge double, upper_edge double",
    )
    if not ranges:
        return edges_df.withColumn("trips", F.lit(0).cast("bigint"))
    bin_positions = {
        name: F.try_divide((F.col(name) - low) * bins, F.lit(high - low))
        for name, (low, high) in ranges.items()
    }
    counts_df = (
        melt(frame, bin_positions, "column_name", "place")
        .groupBy(
            "column_name",
            F.least(F.floor("place"), F.lit(bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.count("place").alias("trips"))
    )
    return edges_df.join(F.broadcast(counts_df), ["column_name", "bin"], "left").fillna(
        {"trips": 0}
    )


def box_plots(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, Tukey whiskers and outlier counts for each column."""
    distributions = column_quantiles(frame, columns, _QUARTILES)

    def build_box_stats(name: str) -> Column:
        q1, median, q3 = (
            F.lit(distributions[name].quantile(q)).cast("double") for q in _QUARTILES
        )
        value = F.col(name).cast("double")
        fence_offset = (q3 - q1) * _WHISKER_IQR_FACTOR
        is_low_outlier = value < q1 - fence_offset
        is_high_outlier = value > q3 + fence_offset
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.min(F.when(~is_low_outlier, value)).alias("lower_whisker"),
            F.max(F.when(~is_high_outlier, value)).alias("upper_whisker"),
            F.count_if(is_low_outlier).alias("low_outliers"),
            F.count_if(is_high_outlier).alias("high_outliers"),
        )

    return frame.agg(F.array(*map(build_box_stats, columns)).alias("boxes")).select(
        F.inline("boxes")
    )


def correlations(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null."""
    names = sorted(columns)
    moments = pairwise_moments(frame, names)
    rows = [
        (a, b, int(moments.weights[i, j]), moments.correlation(i, j))
        for (i, a), (j, b) in combinations(enumerate(names), 2)
    ]
    schema = "column_a string, column_b string, pair_count bigint, correlation double"
    return create_small_frame(frame.sparkSession, rows, schema)


def median_intervals(
    frame: DataFrame, keys: Sequence[str], value_col: str, confidence: float = 0.95
) -> DataFrame:
    """Compute ``value_count``, exact ``median`` and bootstrap CI (``low``, ``high``) per group.

    No resampling is needed. The median of a resample is one of the group's sorted values, and its
    rank is approximately normal around the midpoint with standard deviation sqrt(n) / 2 (Efron,
    1979). The percentile interval is therefore a pair of order statistics, with no Monte Carlo error.
    """
    half_z = NormalDist().inv_cdf((1 + confidence) / 2) / 2

    def get_lower_rank(n: Column) -> Column:
        return F.greatest(F.floor(n / 2 - F.sqrt(n) * half_z), F.lit(0)).cast("double")

    positions = {
        "median": lambda n: (n - 1) / 2,
        "low": get_lower_rank,
        "high": lambda n: n - 1 - get_lower_rank(n),
    }
    return grouped_order_statistics(frame, keys, value_col, positions)


def density_curve(frame: DataFrame, column: str, points: int) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on a uniform grid over the column's range.

    Values are binned first, and the kernel is evaluated at each bin's mean rather than per row. The
    resulting error is well under 0.1% of the peak density. A constant column returns no rows.
    """
    value = F.col(column)
    summary_aggs = (
        agg_func(value) for agg_func in (F.count, F.min, F.max, F.stddev_samp)
    )
    count, low, high, std = frame.agg(*summary_aggs).first()
    spark = frame.sparkSession
    schema = "point_no int, position double, bandwidth double"
    if not count or low == high:
        return create_small_frame(spark, [], f"{schema}, density double")
    bandwidth = std * count**-0.2
    step = (high - low) / (points - 1)
    positions = [low + i * step for i in range(points - 1)] + [high]
    grid_df = create_small_frame(
        spark, ((i, x, bandwidth) for i, x in enumerate(positions)), schema
    )

    bins_df = frame.groupBy(F.floor((value - low) / (bandwidth * _POOL_WIDTH))).agg(
        F.avg(value - low).alias("offset"), F.count(value).alias("rows")
    )
    offset = F.col("offset")
    cutoff = bandwidth * _KERNEL_REACH
    grid_indices = F.sequence(
        F.greatest(F.floor((offset - cutoff) / step), F.lit(0)).cast("int"),
        F.least(F.ceil((offset + cutoff) / step), F.lit(points - 1)).cast("int"),
    )
    kernel = F.exp(F.pow((F.col("point_no") * step - offset) / bandwidth, 2) / -2)
    density = F.sum(F.col("rows") * kernel) / (count * bandwidth * math.sqrt(math.tau))
    exploded_df = bins_df.withColumn("point_no", F.explode(grid_indices))
    density_df = exploded_df.groupBy("point_no").agg(density.alias("density"))
    return grid_df.join(F.broadcast(density_df), "point_no", "left").fillna(
        {"density": 0.0}
    )
