"""Jobs that each run a single feature engineering step on its intended input."""

from pyspark.sql import DataFrame, SparkSession

from tripclock.operators import cleaning, enrichment, features
from tripclock.operators.frames import cached, conform_to_schema, nullify_non_finite
from tripclock.operators.zones import BusyZones, find_busy_zones
from tripclock.schema import CLEANED_FEATURES, EXTERNAL_FEATURES, TARGET
from tripclock.settings import DEFAULTS, Settings
from tripclock.sources import requests
from tripclock.sources.cleaning_state import CleaningState
from tripclock.sources.inputs import (
    read_processed_trips,
    read_optional_table,
    read_external_tables,
    read_table,
)
from tripclock.sources.tables import Workspace

_TRAFFIC_TYPES = {
    name: EXTERNAL_FEATURES[name] for name in ("average_speed", "traffic_congestion")
}
_WEATHER_TYPES = {
    name: dtype
    for name, dtype in EXTERNAL_FEATURES.items()
    if name not in _TRAFFIC_TYPES
}
_PICKUP_TYPES = {"id": "string", "pickup_datetime": "timestamp_ntz"}
_ZONE_COLUMNS = ("pickup_zone", "dropoff_zone")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive pickup and dropoff hour, weekday, season, week, US federal holiday and part of day."""
    feature_cols = [
        f"{prefix}_{part}"
        for prefix in ("pickup", "dropoff")
        for part in features.CALENDAR_PARTS
    ]
    trips = features.add_calendar_features(read_table(spark, data_dir, "trips_train"))
    return trips.select("id", *(name for name in feature_cols if name in trips.columns))


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trip's Manhattan distance, bearing, zones and route from unclipped coordinates.

    Returns the input unchanged if a coordinate column is missing.
    """
    raw_df = read_table(spark, data_dir, "trips_train")
    trips = features.add_location_features(nullify_non_finite(raw_df))
    if trips.columns == raw_df.columns:
        return raw_df
    return trips.select(
        "id", "manhattan_distance", "bearing", *_ZONE_COLUMNS, "route_zone", "same_zone"
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance * pickup hour and weekday * holiday interaction features."""
    trips = read_processed_trips(spark, data_dir).drop("dropoff_datetime")
    features_df = features.add_interaction_features(
        features.add_calendar_features(trips)
    )
    return features_df.select("id", "haversine_distance", *features.INTERACTIONS)


def high_traffic_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find and save the busiest zones by total pickups and dropoffs (the top 10% by default)."""
    state = CleaningState(Workspace.open(spark, out_dir))
    return state.fit_zones(
        read_table(spark, data_dir, "trips_train"), settings.busy_zone_quantile
    )


def high_traffic_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the test trips that start or end in a zone that is busy in the training data."""
    busy_zones_df = find_busy_zones(
        read_table(spark, data_dir, "trips_train"), settings.busy_zone_quantile
    )
    trips = features.add_zones(read_processed_trips(spark, data_dir, "test"))
    return BusyZones(busy_zones_df).flag(trips.select("id", *_ZONE_COLUMNS))


def weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join trips to weather readings on exact pickup time."""
    trips = read_table(spark, data_dir, "trips_train").select(*_PICKUP_TYPES)
    enriched_df = enrichment.enrich(
        trips, read_optional_table(spark, data_dir, "weather")
    )
    return conform_to_schema(enriched_df, _PICKUP_TYPES | _WEATHER_TYPES)


def latest_weather_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trip to the latest weather reading at pickup, adding the reading's age."""
    trips = read_table(spark, data_dir, "trips_train").select(*_PICKUP_TYPES)
    enriched_df = enrichment.attach_latest_reading(
        trips, read_optional_table(spark, data_dir, "weather")
    )
    timing_types = {"reading_time": "timestamp_ntz", "age_seconds": "bigint"}
    return conform_to_schema(enriched_df, _PICKUP_TYPES | timing_types | _WEATHER_TYPES)


def traffic_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join traffic conditions to trips by zone pair, excluding the data provider's duration."""
    trips = features.add_zones(read_processed_trips(spark, data_dir))
    enriched_df = enrichment.enrich(
        trips, read_optional_table(spark, data_dir, "traffic")
    )
    return conform_to_schema(
        enriched_df,
        dict(trips.select("id", *_ZONE_COLUMNS, TARGET).dtypes) | _TRAFFIC_TYPES,
    )


def clip_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip out-of-range features and encode ``store_and_fwd_flag``, preserving nulls and duration."""
    trips = features.add_interaction_features(read_processed_trips(spark, data_dir))
    return cleaning.clip_and_encode(trips).select(
        "id", *cleaning.CLIP_BOUNDS, "store_and_fwd_flag", TARGET
    )


def fit_fill_medians(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the medians used to impute missing features in training, test and serving."""
    trips = read_processed_trips(spark, data_dir)
    zones = BusyZones(find_busy_zones(trips, settings.busy_zone_quantile))
    external_lookups = enrichment.prepare_lookups(read_external_tables(spark, data_dir))
    numeric_cols = cleaning.numeric_names(cleaning.ALL_FEATURES)
    with cached(
        cleaning.derive_features(trips, zones, external_lookups).select(*numeric_cols)
    ) as features_df:
        return CleaningState(Workspace.open(spark, out_dir)).fit_medians(
            features_df, numeric_cols
        )


def request_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build model features for each valid request, using the same transformations as training.

    Uses the zones saved in ``out_dir``. If ``out_dir`` is omitted, they are fitted and saved first.
    Valid requests have no missing values, so median imputation is not needed.
    """
    state = CleaningState(Workspace.open(spark, out_dir))
    if out_dir is None:
        state.fit_zones(
            read_table(spark, data_dir, "trips_train"), settings.busy_zone_quantile
        )
    valid_df = requests.valid_requests(read_table(spark, data_dir, "trip_requests"))
    cleaned_df = cleaning.Cleaner(state.zones()).apply(features.process_trips(valid_df))
    return cleaned_df.select("request_id", *CLEANED_FEATURES)
