"""DuckDB SQL reference queries for the feature jobs."""

from tripclock.plans.shared_sql import (
    BUSY_FLAGS,
    CLEANED_CTES,
    CLIP_EXPRESSIONS,
    ENRICHED_CTE,
    FEATURES,
    FLAG_COLUMNS,
    EXTERNAL_FEATURES,
    EXTERNAL_ROWS_CTE,
    REQUESTS_CTES,
    TRIPS_CTE,
    calendar_features_sql,
    expand_template,
    get_numeric_columns,
)

CALENDAR_FEATURES = f"SELECT id, {calendar_features_sql('pickup')}, {calendar_features_sql('dropoff')} FROM trips_train"

LOCATION_FEATURES = f"""
WITH {TRIPS_CTE}
SELECT id, manhattan_distance, bearing, pickup_zone, dropoff_zone, route_zone, same_zone
FROM train"""

INTERACTION_FEATURES = f"""
WITH {TRIPS_CTE}
SELECT id, haversine_distance, distance_hour_interaction, day_of_week_holiday_interaction
FROM train"""

HIGH_TRAFFIC_ZONES = f"WITH {TRIPS_CTE} FROM busy"

HIGH_TRAFFIC_FLAGS = (
    f"WITH {TRIPS_CTE} SELECT id, pickup_zone, dropoff_zone, {BUSY_FLAGS} FROM test"
)

WEATHER_ENRICHMENT = f"""
WITH {ENRICHED_CTE}
SELECT id, pickup_datetime, temperature, precipitation, wind_speed, weather_type
FROM enriched WHERE dataset = 'train'"""

LATEST_WEATHER_READING = f"""
WITH {EXTERNAL_ROWS_CTE}
SELECT id, pickup_datetime, reading_time,
    (epoch_us(pickup_datetime) - epoch_us(reading_time)) // 1000000 AS age_seconds,
    temperature, precipitation, wind_speed, weather_type
FROM (FROM trips_train WHERE pickup_datetime IS NOT NULL)
ASOF LEFT JOIN (FROM readings WHERE reading_time IS NOT NULL) ON pickup_datetime >= reading_time
UNION ALL BY NAME SELECT id FROM trips_train WHERE pickup_datetime IS NULL"""

TRAFFIC_ENRICHMENT = f"""
WITH {ENRICHED_CTE}
SELECT id, pickup_zone, dropoff_zone, trip_duration, average_speed, traffic_congestion
FROM enriched WHERE dataset = 'train'"""

CLIP_AND_ENCODE = (
    f"WITH {TRIPS_CTE} SELECT id, {CLIP_EXPRESSIONS}, trip_duration FROM train"
)

FIT_FILL_MEDIANS = f"WITH {CLEANED_CTES} " + expand_template(
    """SELECT '@' AS column_name, count(@) AS value_count, count(*) - count(@) AS null_count,
        median(@::DOUBLE) AS fill_value
    FROM unfilled WHERE dataset = 'train'""",
    get_numeric_columns(f"{FEATURES}, {EXTERNAL_FEATURES}"),
    " UNION ALL ",
)

_DOUBLE_COLUMNS = [
    name for name in get_numeric_columns(FEATURES) if name not in FLAG_COLUMNS
]

REQUEST_FEATURES = f"""
WITH {TRIPS_CTE}, {REQUESTS_CTES}
SELECT * REPLACE ({expand_template("@::DOUBLE AS @", _DOUBLE_COLUMNS)})
FROM (SELECT request_id, {FEATURES} FROM (SELECT * REPLACE ({CLIP_EXPRESSIONS}), {BUSY_FLAGS} FROM valid))"""
