"""DuckDB SQL equivalents of the data quality jobs."""

from tripclock.plans.shared_sql import COORDINATES, RAW_CTE, TRIPS_CTE, expand_template

_COORDINATE_CHECKS = [
    "invalid_pickup_lat",
    "invalid_pickup_lon",
    "invalid_dropoff_lat",
    "invalid_dropoff_lon",
]
_CHECKS = [
    "negative_duration",
    "invalid_time_sequence",
    *_COORDINATE_CHECKS,
    "unexpected_flag",
]

CHECKED_CTE = f"""{RAW_CTE},
known AS (
    SELECT * REPLACE ({expand_template("if(isnan(@), NULL, @) AS @", [*COORDINATES, "trip_duration"])})
    FROM raw),
checked AS (
    SELECT *, known AS whole_row, trip_duration < 0 AS negative_duration,
        dropoff_datetime < pickup_datetime AS invalid_time_sequence,
        pickup_latitude NOT BETWEEN 40.5 AND 41.0 AS invalid_pickup_lat,
        pickup_longitude NOT BETWEEN -74.25 AND -73.7 AS invalid_pickup_lon,
        dropoff_latitude NOT BETWEEN 40.5 AND 41.0 AS invalid_dropoff_lat,
        dropoff_longitude NOT BETWEEN -74.25 AND -73.7 AS invalid_dropoff_lon,
        coalesce(store_and_fwd_flag NOT IN ('Y', 'N'), true) AS unexpected_flag
    FROM known)"""

_DATASETS = "(VALUES ('train'), ('test')) names(dataset)"

QUALITY_REPORT = f"""
WITH {CHECKED_CTE}
SELECT dataset, count(id) AS trips, count(id) - count(DISTINCT whole_row) AS duplicate_rows,
    count(*) FILTER (negative_duration) AS negative_duration_trips,
    {expand_template("count(*) FILTER (@) AS @", ["invalid_time_sequence", *_COORDINATE_CHECKS])},
    count(DISTINCT [store_and_fwd_flag]) FILTER (unexpected_flag) AS unexpected_flag_values
FROM {_DATASETS} LEFT JOIN checked USING (dataset) GROUP BY dataset"""

MISSING_VALUE_REPORT = f"""
WITH {CHECKED_CTE},
present AS (
    SELECT dataset, count(*) AS n, count(COLUMNS(* EXCLUDE dataset)) FROM known GROUP BY dataset)
SELECT dataset, column_name, n - filled AS missing_count,
    100.0 * missing_count / n AS missing_percentage,
    (row_number() OVER (PARTITION BY dataset ORDER BY filled, column_name))::INT AS position
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (dataset, n)) INTO NAME column_name VALUE filled)
WHERE filled < n
    AND NOT (dataset = 'test' AND column_name IN ('dropoff_datetime', 'trip_duration'))"""

ZERO_DISTANCE_TRIPS = f"""
WITH {TRIPS_CTE}
SELECT dataset, count(manhattan_distance) AS measurable_trips,
    count(*) FILTER (manhattan_distance = 0) AS zero_distance_trips,
    zero_distance_trips / nullif(measurable_trips, 0) AS zero_share
FROM {_DATASETS} LEFT JOIN trips USING (dataset) GROUP BY dataset"""

DUPLICATE_TRIP_ROWS = f"""
WITH {CHECKED_CTE}
SELECT id, count(*) AS row_count, count(DISTINCT whole_row) AS versions,
    row_count - versions AS duplicate_rows, versions > 1 AS conflicting
FROM checked WHERE dataset = 'train' GROUP BY id HAVING count(*) > 1"""

UNEXPECTED_FLAG_VALUES = f"""
WITH {CHECKED_CTE}
SELECT store_and_fwd_flag AS flag_value, count(*) AS trips
FROM checked WHERE dataset = 'train' AND unexpected_flag GROUP BY ALL"""

QUARANTINE_BAD_TRIPS = f"""
WITH {CHECKED_CTE}
SELECT id, pickup_datetime, flatten([{expand_template("if(@, ['@'], [])", _CHECKS)}]) AS reasons
FROM checked WHERE dataset = 'train' AND len(reasons) > 0"""
