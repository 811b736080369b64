"""DuckDB SQL reference queries for the duration analysis jobs."""

from tripclock.plans.shared_sql import BUSY_FLAGS, ENRICHED_CTE, TRIPS_CTE

DISTANCE_DURATION_FIT = f"""
WITH {TRIPS_CTE}
SELECT pickup_hour, count(*) AS trips,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept_seconds,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS seconds_per_km,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (
    SELECT pickup_hour, least(haversine_distance, 100) AS x, trip_duration AS y
    FROM train WHERE haversine_distance + trip_duration + pickup_hour IS NOT NULL)
GROUP BY pickup_hour"""

ROUTE_DURATION_PROFILE = f"""
WITH {TRIPS_CTE}
SELECT route_zone, count(*) AS trips, median(trip_duration) AS median_seconds,
    quantile_cont(trip_duration, 0.9) AS p90_seconds, avg(haversine_distance) AS avg_distance_km,
    max(high_traffic_route) AS high_traffic_route
FROM (SELECT *, {BUSY_FLAGS} FROM train)
WHERE route_zone IS NOT NULL AND trip_duration IS NOT NULL GROUP BY route_zone"""

RUSH_HOUR_SLOWDOWN = f"""
WITH {TRIPS_CTE}
SELECT pickup_zone, count(*) FILTER (rush) AS rush_trips, count(*) FILTER (NOT rush) AS other_trips,
    median(trip_duration) FILTER (rush) AS rush_median_seconds,
    median(trip_duration) FILTER (NOT rush) AS other_median_seconds,
    rush_median_seconds / nullif(other_median_seconds, 0) AS slowdown
FROM (SELECT *, pickup_hour IN (7, 8, 9, 17, 18, 19) AS rush FROM train)
WHERE pickup_zone IS NOT NULL AND rush IS NOT NULL AND trip_duration IS NOT NULL
GROUP BY pickup_zone"""

DURATION_BY_WEATHER = f"""
WITH {ENRICHED_CTE}
SELECT coalesce(weather_type, 'unknown') AS weather_type,
    coalesce(pickup_part_of_day, 'unknown') AS pickup_part_of_day, pickup_is_holiday,
    count(*) AS trips, median(trip_duration) AS median_seconds,
    avg(precipitation) AS avg_precipitation
FROM enriched WHERE dataset = 'train' AND trip_duration IS NOT NULL GROUP BY 1, 2, 3"""

EXTERNAL_MATCH_RATES = f"""
WITH {ENRICHED_CTE}
SELECT dataset, coalesce(strftime(pickup_datetime, '%Y-%m'), 'unknown') AS year_month,
    count(*) AS trips, count(reading_no) AS with_weather, count(road_no) AS with_traffic,
    count(*) FILTER (reading_no IS NOT NULL AND road_no IS NOT NULL) AS with_both,
    count(*) FILTER (reading_no IS NULL AND road_no IS NULL) AS with_neither
FROM enriched GROUP BY 1, 2"""
