"""Scaling numeric features and one-hot encoding categorical ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import has_multiple_values
from tripclock.operators.cleaning import fill_missing, fit_medians
from tripclock.operators.frames import melt, create_small_frame
from tripclock.operators.joins import Lookup, fits_broadcast
from tripclock.operators.ranking import add_row_index


@dataclass(frozen=True)
class Standardiser:
    """Imputes each feature with its median, then scales it to zero mean and unit variance.

    Uses the population standard deviation of the imputed values, or 1 for a constant feature.
    """

    medians: Mapping[str, float | None]
    scales: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardiser:
        numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
        medians = fit_medians(numeric_df, columns)
        scale_exprs = [
            F.when(has_multiple_values(name), F.array(F.avg(name), F.stddev_pop(name)))
            .otherwise(F.array(F.min(name), F.lit(1.0)))
            .alias(name)
            for name in columns
        ]
        return cls(
            medians,
            fill_missing(numeric_df, medians).agg(*scale_exprs).first().asDict(),
        )

    def apply(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        """Add z-score columns. They are null only for features that had no values at fit time."""
        z_scores = {}
        for name, (mean, stddev) in self.scales.items():
            imputed = F.coalesce(F.col(name).cast("double"), F.lit(self.medians[name]))
            z_scores[prefix + name] = (imputed - F.lit(mean)) / (stddev or 1.0)
        return df.withColumns(z_scores)


def count_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count ``trips`` per ``feature`` and ``level``."""
    levels = melt(df, {name: F.col(name) for name in features}, "feature", "level")
    return levels.groupBy("feature", "level").agg(F.count("*").alias("trips"))


def most_frequent_levels(level_counts: DataFrame) -> DataFrame:
    """Return each feature's most frequent non-null level, breaking ties by ascending level."""
    sort_key = F.struct(-F.col("trips"), "level")
    non_null = level_counts.filter(F.isnotnull("level"))
    return non_null.groupBy("feature").agg(
        F.min_by("level", sort_key).alias("most_frequent")
    )


def fit_vocabulary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign each level of each feature a ``position`` in the one-hot vector.

    Positions follow the given feature order, then the code-point order of the levels.
    The vocabulary stays a DataFrame, so it may be of any size.
    """
    feature_index = F.array_position(F.array(*map(F.lit, features)), F.col("feature"))
    counts = count_levels(df, features).withColumn("feature_no", feature_index)
    indexed = add_row_index(counts, ["feature_no", "level"], "position")
    feature_modes = most_frequent_levels(indexed)
    return indexed.join(F.broadcast(feature_modes), "feature").select(
        "feature",
        "level",
        "trips",
        F.col("position").cast("int"),
        (F.col("level") == F.col("most_frequent")).alias("is_most_frequent"),
    )


def attach_level_values(
    df: DataFrame,
    levels: DataFrame,
    value_column: str,
    output_columns: Mapping[str, str],
) -> DataFrame:
    """Join ``levels[value_column]`` on each feature's level, named per ``output_columns``."""
    broadcast_all = fits_broadcast(levels)
    for feature, output_column in output_columns.items():
        feature_levels = levels.filter(F.col("feature") == feature)
        table = feature_levels.select(
            F.col("level").alias(feature), F.col(value_column).alias(output_column)
        )
        df = Lookup(table, [feature], broadcast_all or fits_broadcast(table)).attach(df)
    return df


def one_hot(df: DataFrame, features: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Add a sparse one-hot vector as ``width`` and ``active_positions``, ignoring unseen levels."""
    position_columns = {name: f"_position_{name}" for name in features}
    indexed = attach_level_values(df, vocabulary, "position", position_columns)
    positions = F.sort_array(F.array_compact(F.array(*position_columns.values())))
    return indexed.select(
        *df.columns,
        F.lit(vocabulary.count()).alias("width"),
        positions.alias("active_positions"),
    )


def unseen_levels(
    df: DataFrame, features: Sequence[str], known_levels: DataFrame
) -> DataFrame:
    """Per feature, count the rows and distinct levels that have no match in ``known_levels``."""
    seen_levels = known_levels.select("feature", "level", F.lit(True).alias("seen"))
    is_unseen = F.isnull("seen")
    totals = (
        count_levels(df, features)
        .join(seen_levels, ["feature", "level"], "left")
        .groupBy("feature")
        .agg(
            F.sum("trips").alias("row_count"),
            F.count("*").alias("levels"),
            F.sum(F.when(is_unseen, F.col("trips"))).alias("unseen_rows"),
            F.count_if(is_unseen).alias("unseen_levels"),
        )
    )
    all_features = create_small_frame(df.sparkSession, zip(features), "feature string")
    return (
        all_features.join(F.broadcast(totals), "feature", "left")
        .fillna(0)
        .withColumn("unseen_share", F.try_divide("unseen_rows", "row_count"))
    )
