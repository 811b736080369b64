"""Trip profiling jobs that produce the tables for exploratory charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.calendar import year_month
from tripclock.operators import profiling, sketches
from tripclock.operators.cleaning import (
    cleaned_columns,
    cleaned_training_trips,
    numeric_names,
)
from tripclock.operators.features import add_zones, process_trips
from tripclock.operators.frames import nullify_non_finite, transform_and_union
from tripclock.operators.quantiles import grouped_quantiles
from tripclock.operators.sampling import sample_rows
from tripclock.schema import CLEANED_FEATURES, COORDINATE_COLUMNS, TARGET, UNKNOWN
from tripclock.settings import DEFAULTS, Settings
from tripclock.sources.inputs import read_processed_trips, read_table, read_trips

_DISTANCE = "haversine_distance"
_DESCRIBE_COLUMNS = (
    "vendor_id",
    "passenger_count",
    *COORDINATE_COLUMNS,
    _DISTANCE,
    TARGET,
)
_MAIN_COLUMNS = ("passenger_count", _DISTANCE, "manhattan_distance", "bearing", TARGET)
_PERCENTILES = (1, 25, 50, 75, 90, 99)


def describe_raw_trips(trips: DataFrame) -> DataFrame:
    """Compute summary statistics for a DataFrame of raw trips."""
    processed_df = process_trips(trips)
    return profiling.describe(
        processed_df,
        [name for name in _DESCRIBE_COLUMNS if name in processed_df.columns],
    )


def trip_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type and completeness for the raw train and test tables."""
    return transform_and_union(read_trips(spark, data_dir), profiling.column_info)


def preview_trips(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first raw train and test rows unchanged, ordered by id and the other columns."""
    return transform_and_union(
        read_trips(spark, data_dir), lambda df: profiling.first_rows(df, count)
    )


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev and exact quartiles per numeric column for train and test."""
    return transform_and_union(read_trips(spark, data_dir), describe_raw_trips)


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw train trips per passenger count, vendor and flag, excluding nulls."""
    columns = ("passenger_count", "vendor_id", "store_and_fwd_flag")
    string_exprs = {name: F.col(name).cast("string") for name in columns}
    return profiling.value_counts(
        read_table(spark, data_dir, "trips_train"), string_exprs
    ).dropna()


def cleaned_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned train trips per vendor, flag, season and part of day."""
    columns = ("vendor_id", "store_and_fwd_flag", "pickup_season", "pickup_part_of_day")
    string_exprs = {name: F.col(name).cast("string") for name in columns}
    string_exprs["vendor_id"] = F.col("vendor_id").cast("decimal(21,1)").cast("string")
    return profiling.value_counts(
        cleaned_columns(read_processed_trips(spark, data_dir), columns), string_exprs
    )


def trips_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per hour of day, day of week (Monday is 0) and month."""
    time_units_df = profiling.explode_time_units(
        read_table(spark, data_dir, "trips_train")
    )
    return time_units_df.groupBy(*profiling.TIME_KEYS).agg(F.count("*").alias("trips"))


def median_duration_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median trip duration per hour of day, day of week and month."""
    time_units_df = profiling.explode_time_units(
        read_table(spark, data_dir, "trips_train"), TARGET
    )
    return grouped_quantiles(
        time_units_df, profiling.TIME_KEYS, TARGET, {"median_seconds": 0.5}, "trips"
    )


def median_duration_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median duration and its 95% bootstrap interval per hour, weekday and month."""
    time_units_df = profiling.explode_time_units(
        read_table(spark, data_dir, "trips_train"), TARGET
    )
    intervals_df = profiling.median_intervals(
        time_units_df, profiling.TIME_KEYS, TARGET
    )
    rename_map = {name: f"{name}_seconds" for name in ("median", "low", "high")}
    return intervals_df.withColumnsRenamed({"value_count": "trips", **rename_map})


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of raw trip distance."""
    histogram_df = profiling.histograms(
        read_processed_trips(spark, data_dir), [_DISTANCE], bins=50
    )
    return histogram_df.drop("column_name")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms of the cleaned distances, bearing, passenger count and duration."""
    columns = (*_MAIN_COLUMNS, "distance_hour_interaction")
    return profiling.histograms(
        cleaned_columns(read_processed_trips(spark, data_dir), columns), columns, 40
    )


def distance_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of cleaned trip distance at 200 evenly spaced points."""
    distances_df = cleaned_columns(read_processed_trips(spark, data_dir), [_DISTANCE])
    density_df = profiling.density_curve(distances_df, _DISTANCE, points=200)
    return density_df.withColumnRenamed("position", "distance_km")


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the main columns pre- and post-cleaning."""
    # Preserve the pre-cleaning values in prefixed columns so both stages share the same scans.
    pre_cleaning_cols = {
        f"processed:{name}": F.col(name) for name in ("passenger_count", _DISTANCE)
    }
    trips_df = read_processed_trips(spark, data_dir).withColumns(pre_cleaning_cols)
    combined_df = cleaned_columns(trips_df, [*pre_cleaning_cols, *_MAIN_COLUMNS])
    combined_df = combined_df.withColumnsRenamed(
        {name: f"cleaned:{name}" for name in _MAIN_COLUMNS}
    )
    stats_df = profiling.box_plots(combined_df, combined_df.columns)
    name_parts = F.split("column_name", ":")
    return stats_df.select(
        name_parts[0].alias("stage"),
        name_parts[1].alias("column_name"),
        *stats_df.columns[1:],
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise Pearson correlations across the cleaned numeric features and duration."""
    processed_df = read_processed_trips(spark, data_dir)
    columns = [*numeric_names(CLEANED_FEATURES), TARGET]
    with cleaned_training_trips(
        processed_df, columns, settings.busy_zone_quantile
    ) as cleaned_df:
        return profiling.correlations(cleaned_df, columns)


def map_point_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pickup and dropoff map points for a seeded random sample of 1,000 trips."""
    trips_df = nullify_non_finite(read_table(spark, data_dir, "trips_train"))
    points = [
        F.struct(
            F.lit(point_kind).alias("point_kind"),
            "id",
            F.col(f"{point_kind}_latitude").alias("latitude"),
            F.col(f"{point_kind}_longitude").alias("longitude"),
            F.col(f"{point_kind}_datetime").alias("point_time"),
        )
        for point_kind in ("pickup", "dropoff")
    ]
    locations_df = trips_df.select(
        "id", "pickup_datetime", "dropoff_datetime", *COORDINATE_COLUMNS
    )
    return sample_rows(locations_df, 1_000, settings.seed).select(
        "sample_no", F.inline(F.array(*points))
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return distance and duration for a seeded random sample of 100,000 trips, for a scatter plot.

    ``plottable`` flags rows where both values are positive, as required for log-scale axes.
    """
    trips_df = read_table(spark, data_dir, "trips_train").select(
        "id", *COORDINATE_COLUMNS, TARGET
    )
    sample_df = process_trips(
        sample_rows(nullify_non_finite(trips_df), 100_000, settings.seed)
    )
    is_plottable = F.coalesce(
        (F.col(_DISTANCE) > 0) & (F.col(TARGET) > 0), F.lit(False)
    )
    return sample_df.select("id", _DISTANCE, TARGET, is_plottable.alias("plottable"))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of duration, coordinates and distance, within 0.1% rank error."""
    trips_df = read_processed_trips(spark, data_dir)
    columns = (TARGET, *COORDINATE_COLUMNS, _DISTANCE)
    return sketches.approximate_percentiles(
        trips_df, columns, _PERCENTILES, rank_error=0.001
    )


def approx_zone_hour_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p90 duration per pickup zone and hour, within 1% rank error."""
    keys = ["pickup_zone", "pickup_hour"]
    trips_df = read_processed_trips(spark, data_dir).dropna(
        subset=["pickup_latitude", "pickup_longitude", "pickup_datetime"]
    )
    quantiles_df = sketches.approximate_quantiles(
        add_zones(trips_df), keys, TARGET, [0.5, 0.9], 0.01
    )
    return quantiles_df.select(
        *keys,
        F.col("value_count").alias("trips"),
        F.get("estimates", 0).alias("median_seconds"),
        F.get("estimates", 1).alias("p90_seconds"),
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip, zone and route cardinality per month and overall, to size an encoding."""
    period = F.coalesce(year_month("pickup_datetime"), F.lit(UNKNOWN))
    trips_df = add_zones(read_processed_trips(spark, data_dir)).withColumn(
        "period", period
    )
    columns_by_alias = {
        "distinct_ids": "id",
        "distinct_pickup_zones": "pickup_zone",
        "distinct_routes": "route_zone",
    }
    estimates_df = sketches.approximate_distinct(
        trips_df, "period", columns_by_alias, overall="all"
    )
    return estimates_df.withColumnRenamed("row_count", "trips")


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of all trips, with estimated counts."""
    routes_df = add_zones(read_processed_trips(spark, data_dir))
    frequent_routes_df = sketches.frequent_values(routes_df, "route_zone", share=0.001)
    return frequent_routes_df.withColumnsRenamed(
        {"estimate": "estimated_trips", "total": "total_trips"}
    )
