"""DuckDB SQL for the expected output of the prediction log streams after processing all rows."""

from tripclock.plans.monitoring_sql import BASELINES_CTE, BATCH_SUMMARY, MATCHES_CTE
from tripclock.plans.shared_sql import LOG_CTE, TRIPS_CTE

RUNNING_BATCH_SUMMARY = f"""
FROM ({BATCH_SUMMARY})
JOIN (SELECT batch_label, max(id) AS last_id FROM prediction_log GROUP BY 1) USING (batch_label)"""

DRIFT_ALERTS = f"""
WITH {LOG_CTE}, {BASELINES_CTE}
SELECT *, coalesce(baseline_mae > 0 AND mae > 1.5 * baseline_mae, false) AS drift_detected
FROM (
    SELECT model_used, logged_at::DATE AS log_date, count(*) AS known_errors,
        avg(absolute_error) AS mae
    FROM log WHERE absolute_error IS NOT NULL GROUP BY 1, 2)
LEFT JOIN baselines USING (model_used)"""

MATCHED_ACTUALS = f"""
WITH {TRIPS_CTE}, {LOG_CTE}, {MATCHES_CTE}
SELECT prediction_id, trip_id, trip_duration AS actual_seconds, model_used, predicted_seconds,
    abs(predicted_seconds - trip_duration) AS absolute_error
FROM matches JOIN log ON id = prediction_id"""
