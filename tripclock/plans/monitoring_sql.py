"""DuckDB SQL equivalents of the monitoring jobs."""

from tripclock.plans.shared_sql import BUSY_FLAGS, LOG_CTE, TRIPS_CTE, zone

ENTRY_COLUMNS = """logged_at, batch_label, model_used, predicted_seconds, actual_seconds,
    absolute_error, vendor_id, passenger_count, pickup_datetime, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, store_and_fwd_flag"""

BASELINES_CTE = """baselines AS (
    SELECT model_used, avg(absolute_error) AS baseline_mae
    FROM log WHERE batch_label = 'baseline' GROUP BY model_used)"""

MATCHES_CTE = """matches AS (
    SELECT DISTINCT log.id AS prediction_id, train.id AS trip_id, trip_duration
    FROM log JOIN train USING (vendor_id, pickup_datetime, pickup_longitude, pickup_latitude,
        dropoff_longitude, dropoff_latitude)
    WHERE batch_label = 'live' AND actual_seconds IS NULL AND trip_duration IS NOT NULL)"""

BATCH_SUMMARY = f"""
WITH {LOG_CTE}
SELECT batch_label, count(*) AS predictions, avg(predicted_seconds) AS avg_predicted,
    avg(actual_seconds) AS avg_actual, avg(absolute_error) AS mae
FROM log GROUP BY batch_label"""

RECENT_PREDICTIONS = f"""
WITH {LOG_CTE}
SELECT id, (row_number() OVER (ORDER BY id DESC))::INT AS position, {ENTRY_COLUMNS}
FROM log QUALIFY position <= 50"""

LOGGED_MODEL_METRICS = f"""
WITH {LOG_CTE}
SELECT model_used, batch_label, count(*) AS pairs, avg(absolute_error) AS mae,
    sqrt(avg(absolute_error ** 2)) AS rmse,
    CASE WHEN pairs = 1 THEN NULL
        WHEN min(actual_seconds) = max(actual_seconds) THEN if(max(absolute_error) = 0, 1, 0)
        ELSE 1 - avg(absolute_error ** 2) / var_pop(actual_seconds) END AS r2,
    printf('MAE=%.3f | RMSE=%.3f | R2=%.3f', mae, rmse, coalesce(r2, 'nan'::DOUBLE)) AS summary
FROM log WHERE absolute_error IS NOT NULL GROUP BY model_used, batch_label"""

DRIFT_REPORT = f"""
WITH {LOG_CTE}
SELECT *, mae / nullif(baseline_mae, 0) AS mae_ratio,
    coalesce(baseline_mae <> 0 AND mae > 1.5 * baseline_mae, false) AS drift_detected
FROM (
    SELECT batch_label, count(absolute_error) AS known_errors, avg(absolute_error) AS mae,
        (SELECT avg(absolute_error) FROM log WHERE batch_label = 'baseline') AS baseline_mae
    FROM log WHERE batch_label <> 'baseline' GROUP BY batch_label)"""

ROLLING_DRIFT = f"""
WITH {LOG_CTE}, {BASELINES_CTE},
weeks AS (
    SELECT DISTINCT model_used, logged_at::DATE AS log_date, count(*) OVER week AS window_errors,
        avg(absolute_error) OVER week AS window_mae
    FROM log WHERE absolute_error IS NOT NULL
    WINDOW week AS (PARTITION BY model_used ORDER BY logged_at::DATE
        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT DISTINCT ON (model_used, log_date) *,
    coalesce(baseline_mae > 0 AND window_mae > 1.5 * baseline_mae, false) AS drift_detected
FROM weeks LEFT JOIN baselines USING (model_used)"""

ZONE_DRIFT = f"""
WITH {LOG_CTE}
SELECT coalesce({zone("pickup")}, 'unknown') AS pickup_zone,
    count(*) FILTER (batch_label = 'baseline') AS baseline_errors,
    count(*) FILTER (batch_label <> 'baseline') AS surge_errors,
    avg(absolute_error) FILTER (batch_label = 'baseline') AS baseline_mae,
    avg(absolute_error) FILTER (batch_label <> 'baseline') AS surge_mae,
    coalesce(baseline_mae <> 0 AND surge_mae > 1.5 * baseline_mae, false) AS drift_detected
FROM log WHERE absolute_error IS NOT NULL AND batch_label IN ('baseline', 'festival_surge')
GROUP BY 1"""

RESIDUALS_BY_SEGMENT = f"""
WITH {TRIPS_CTE}, {LOG_CTE}
SELECT model_used, if(hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19), 1, 0) AS rush_hour,
    high_traffic_route, count(*) AS pairs, avg(actual_seconds - predicted_seconds) AS mean_residual,
    avg(absolute_error) AS mae, median(absolute_error) AS p50_error,
    quantile_cont(absolute_error, 0.9) AS p90_error
FROM (
    SELECT *, {BUSY_FLAGS}
    FROM (SELECT *, {zone("pickup")} AS pickup_zone, {zone("dropoff")} AS dropoff_zone FROM log))
WHERE absolute_error IS NOT NULL GROUP BY 1, 2, 3"""

ATTACH_ACTUAL_DURATIONS = f"""
WITH {TRIPS_CTE}, {LOG_CTE}, {MATCHES_CTE}
SELECT id, batch_label, predicted_seconds, trip_id,
    coalesce(actual_seconds, trip_duration) AS actual_seconds,
    abs(predicted_seconds - coalesce(actual_seconds, trip_duration)) AS absolute_error
FROM log LEFT JOIN matches ON id = prediction_id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY trip_id, trip_duration) = 1"""
