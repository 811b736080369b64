"""Jobs that analyze the factors affecting trip duration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.calendar import is_rush_hour, year_month
from tripclock.functions.geo import route
from tripclock.functions.numbers import has_multiple_values
from tripclock.operators.cleaning import clip_and_encode
from tripclock.operators.enrichment import enrich, mark_matches
from tripclock.operators.features import add_calendar_features, add_zones
from tripclock.operators.frames import (
    conform_to_schema,
    nullify_non_finite,
    union_with_label,
)
from tripclock.operators.quantiles import grouped_quantiles
from tripclock.operators.zones import BusyZones, find_busy_zones
from tripclock.schema import COORDINATE_COLUMNS, TARGET, UNKNOWN
from tripclock.settings import DEFAULTS, Settings
from tripclock.sources.inputs import (
    read_processed_trips,
    read_optional_table,
    read_trips,
)


def distance_duration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of duration on distance (capped at 100 km) per pickup hour."""
    x, y = "haversine_distance", TARGET
    trips = read_processed_trips(spark, data_dir).dropna(
        subset=[*COORDINATE_COLUMNS, y, "pickup_datetime"]
    )
    covariance = F.covar_pop(x, y)
    slope = F.when(has_multiple_values(x), F.try_divide(covariance, F.var_pop(x)))
    correlation = F.try_divide(covariance, F.stddev_pop(x) * F.stddev_pop(y))
    return (
        clip_and_encode(trips)
        .groupBy("pickup_hour")
        .agg(
            F.count("*").alias("trips"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept_seconds"),
            slope.alias("seconds_per_km"),
            F.when(has_multiple_values(x) & has_multiple_values(y), correlation).alias(
                "correlation"
            ),
        )
    )


def route_duration_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute median and p90 duration per route, as a lookup baseline for the models."""
    trips = read_processed_trips(spark, data_dir)
    zoned_df = add_zones(trips.dropna(subset=[*COORDINATE_COLUMNS, TARGET]))
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    means = {"avg_distance_km": "haversine_distance"}
    zone_cols = ["pickup_zone", "dropoff_zone"]
    route_stats_df = grouped_quantiles(
        zoned_df, zone_cols, TARGET, quantiles, "trips", means
    )
    flagged_df = BusyZones(find_busy_zones(trips, settings.busy_zone_quantile)).flag(
        route_stats_df
    )
    route_zone = route(*zone_cols).alias("route_zone")
    return flagged_df.select(
        route_zone, "trips", *quantiles, *means, "high_traffic_route"
    )


def rush_hour_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rush-hour and off-peak median durations per pickup zone."""
    required_cols = ["pickup_latitude", "pickup_longitude", "pickup_datetime"]
    trips = add_zones(
        read_processed_trips(spark, data_dir).dropna(subset=required_cols)
    )
    flagged_df = trips.withColumn("rush", is_rush_hour("pickup_datetime"))
    medians_df = grouped_quantiles(
        flagged_df, ["pickup_zone", "rush"], TARGET, {"median": 0.5}, "trips"
    )
    is_rush = F.col("rush")
    trip_count = F.col("trips")
    median = F.col("median")
    return (
        medians_df.groupBy("pickup_zone")
        .agg(
            F.sum(F.when(is_rush, trip_count).otherwise(0)).alias("rush_trips"),
            F.sum(F.when(~is_rush, trip_count).otherwise(0)).alias("other_trips"),
            F.max(F.when(is_rush, median)).alias("rush_median_seconds"),
            F.max(F.when(~is_rush, median)).alias("other_median_seconds"),
        )
        .withColumn(
            "slowdown", F.try_divide("rush_median_seconds", "other_median_seconds")
        )
    )


def duration_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median duration and mean precipitation per weather type, part of day and holiday."""
    key_types = {
        "weather_type": "string",
        "pickup_part_of_day": "string",
        "pickup_is_holiday": "int",
    }
    trips = (
        read_processed_trips(spark, data_dir)
        .select("pickup_datetime", TARGET)
        .dropna(subset=TARGET)
    )
    enriched_df = add_calendar_features(
        enrich(trips, read_optional_table(spark, data_dir, "weather"))
    )
    conformed_df = conform_to_schema(
        enriched_df, key_types | {TARGET: "double", "precipitation": "double"}
    ).fillna(UNKNOWN)
    means = {"avg_precipitation": "precipitation"}
    return grouped_quantiles(
        conformed_df, list(key_types), TARGET, {"median_seconds": 0.5}, "trips", means
    )


def external_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with matching weather and traffic data per month, before imputation hides gaps."""
    trips = add_zones(nullify_non_finite(union_with_label(read_trips(spark, data_dir))))
    for name in ("weather", "traffic"):
        trips = mark_matches(trips, read_optional_table(spark, data_dir, name), name)
    has_weather = F.col("weather")
    has_traffic = F.col("traffic")
    month = F.coalesce(year_month("pickup_datetime"), F.lit(UNKNOWN))
    return trips.groupBy("dataset", month.alias("year_month")).agg(
        F.count("*").alias("trips"),
        F.count_if(has_weather).alias("with_weather"),
        F.count_if(has_traffic).alias("with_traffic"),
        F.count_if(has_weather & has_traffic).alias("with_both"),
        F.count_if(~has_weather & ~has_traffic).alias("with_neither"),
    )
