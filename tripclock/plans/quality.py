"""Data quality jobs for the raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators import quality
from tripclock.operators.frames import transform_and_union
from tripclock.sources.inputs import read_table, read_trips
from tripclock.sources.tables import Workspace


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, negative durations, reversed timestamps, invalid coordinates and flags."""
    return transform_and_union(read_trips(spark, data_dir), quality.summarise_quality)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the null and NaN values per column of the train and test trips."""
    return transform_and_union(read_trips(spark, data_dir), quality.missing_values)


def zero_distance_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train and test trips with identical pickup and dropoff coordinates."""
    return transform_and_union(read_trips(spark, data_dir), quality.count_zero_distance)


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate trip ids, distinguishing exact duplicates from conflicting records."""
    return quality.repeated_ids(read_table(spark, data_dir, "trips_train"))


def unexpected_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each store-and-forward flag value that is not exactly Y or N."""
    return quality.unexpected_flags(read_table(spark, data_dir, "trips_train"))


def quarantine_bad_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid train trips to separate tables; return invalid rows with reasons."""
    workspace = Workspace.open(spark, out_dir)
    checked_df = quality.with_failed_checks(read_table(spark, data_dir, "trips_train"))
    has_failures = F.size("reasons") > 0
    workspace.table("passed_trips").replace(
        checked_df.filter(~has_failures).drop("reasons")
    )
    quarantined_df = workspace.table("quarantined_trips").replace(
        checked_df.filter(has_failures)
    )
    return quarantined_df.select("id", "pickup_datetime", "reasons")
