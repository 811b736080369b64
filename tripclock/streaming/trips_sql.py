"""DuckDB SQL for the expected output of the trip streams after processing all rows."""

from tripclock.plans.quality_sql import CHECKED_CTE
from tripclock.plans.shared_sql import (
    CLEANED_CTES,
    FEATURES,
    TRIPS_CTE,
    expand_template,
)
from tripclock.schema import TRIP_SCHEMA

CLEANED_TEST_TRIPS = f"""
WITH {CLEANED_CTES} SELECT id, pickup_datetime, {FEATURES} FROM cleaned WHERE dataset = 'test'"""

ZONE_COUNTS = f"""
WITH {TRIPS_CTE}
SELECT zone, (SELECT count(*) FROM train WHERE pickup_zone = zone) AS pickups,
    (SELECT count(*) FROM train WHERE dropoff_zone = zone) AS dropoffs,
    zone IN (SELECT zone FROM busy) AS is_high_traffic
FROM visited"""

DAILY_FAULTS = f"""
WITH {CHECKED_CTE}
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips,
    count(*) FILTER (negative_duration) AS negative_duration_trips,
    count(*) FILTER (invalid_time_sequence) AS invalid_time_sequence,
    count(*) FILTER (
        invalid_pickup_lat OR invalid_pickup_lon OR invalid_dropoff_lat OR invalid_dropoff_lon
    ) AS outside_city,
    count(*) FILTER (unexpected_flag) AS unexpected_flags,
    count(*) FILTER ({expand_template("@ IS NULL", TRIP_SCHEMA.names, " OR ")}) AS incomplete_trips
FROM checked WHERE dataset = 'train' GROUP BY 1"""
