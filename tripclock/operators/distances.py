"""Exact distances between the column distributions of two DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.operators.frames import (
    checkpoint_frame,
    melt,
    create_small_frame,
    union_with_label,
)

NUMBER, CATEGORY = "number", "category"


def distribution_distances(
    datasets: Mapping[str, DataFrame],
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Compare the distributions of two datasets, returning one row per ``feature``.

    Each row has the feature's ``kind``, each dataset's ``<name>_values`` count and ``<name>_mean``,
    and the ``distance``: Kolmogorov-Smirnov for numeric features, total variation for categorical
    ones. Nulls are excluded, and the distance is null if either dataset has no non-null values.
    """
    names = list(datasets)
    combined = union_with_label(
        {name: datasets[name].select(*numeric, *categorical) for name in names}, "side"
    )

    def count_values(features: Sequence[str], dtype: str) -> DataFrame:
        melted = melt(
            combined,
            {name: F.col(name).cast(dtype) for name in features},
            "feature",
            "value",
            ["side"],
        )
        counts = (F.count_if(F.col("side") == name).alias(name) for name in names)
        return melted.dropna().groupBy("feature", "value").agg(*counts)

    def proportion_diff(suffix: str) -> Column:
        first, second = (
            F.try_divide(name + suffix, f"{name}_values") for name in names
        )
        return F.abs(first - second)

    count_columns = [f"{name}_values" for name in names]
    means = [
        F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n)).alias(f"{n}_mean")
        for n in names
    ]
    numeric_groups = _with_running_counts(
        count_values(numeric, "double"), names
    ).groupBy("feature", *count_columns)
    categorical_groups = _with_running_counts(
        count_values(categorical, "string"), names
    ).groupBy("feature", *count_columns)
    distances = numeric_groups.agg(
        *means, F.max(proportion_diff("_so_far")).alias("distance")
    ).unionByName(
        categorical_groups.agg((F.sum(proportion_diff("")) / 2).alias("distance")),
        allowMissingColumns=True,
    )
    kinds = dict.fromkeys(numeric, NUMBER) | dict.fromkeys(categorical, CATEGORY)
    all_features = create_small_frame(
        combined.sparkSession, kinds.items(), "feature string, kind string"
    )
    return all_features.join(distances, "feature", "left").fillna(0, count_columns)


def _with_running_counts(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each count column's per-feature total and its cumulative sum ordered by value.

    Range partitions are summed in parallel, then offset by the totals of the preceding partitions.
    """
    partitioned = checkpoint_frame(
        counts.orderBy("feature", "value").withColumn("range", F.spark_partition_id())
    )
    feature_window = Window.partitionBy("feature")
    partition_offsets = partitioned.groupBy("feature", "range").agg(
        *(
            F.sum(F.sum(name)).over(feature_window).alias(f"{name}_values")
            for name in names
        ),
        *(
            (F.sum(F.sum(n)).over(feature_window.orderBy("range")) - F.sum(n)).alias(
                f"{n}_before"
            )
            for n in names
        ),
    )
    partition_window = Window.partitionBy("feature", "range").orderBy("value")
    return partitioned.join(
        F.broadcast(partition_offsets), ["feature", "range"]
    ).withColumns(
        {
            f"{name}_so_far": F.col(f"{name}_before")
            + F.sum(name).over(partition_window)
            for name in names
        }
    )
