"""DuckDB SQL queries for the processed and cleaned trip tables."""

from tripclock.plans.shared_sql import (
    CLEANED_CTES,
    FEATURES,
    EXTERNAL_FEATURES,
    TRIPS_CTE,
)

PROCESSED_TRIPS = f"""
WITH {TRIPS_CTE}
SELECT dataset, id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag,
    trip_duration, haversine_distance, pickup_hour, pickup_day_of_week, pickup_month, pickup_day,
    pickup_quarter
FROM trips"""

CLEANED_TRIPS = f"""
WITH {CLEANED_CTES}
SELECT dataset, id, pickup_datetime, trip_duration, {FEATURES}, {EXTERNAL_FEATURES} FROM cleaned"""
