"""DuckDB SQL equivalents of the training run jobs."""

from tripclock.plans.shared_sql import expand_template

_PARAM = "list_filter(params, lambda e: e.entry_key = '@')[-1].entry_value AS @"
_TAG = "list_filter(run_tags, lambda e: e.entry_key = '@')[-1].entry_value"
_METRIC = """coalesce(max(metric_value) FILTER (metric_name = 'final_@'),
    max(metric_value) FILTER (metric_name = '@')) AS @"""

RUN_COMPARISON = f"""
WITH latest AS (
    FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name
        ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1),
closing AS (SELECT run_id, {expand_template(_METRIC, ["mae", "rmse", "r2"])} FROM latest GROUP BY run_id)
SELECT run_id, run_name, run_status,
    {expand_template(_PARAM, ["n_estimators", "learning_rate", "max_depth", "loss"])},
    {expand_template(_TAG + " AS @", ["feature_set", "dataset_md5"])},
    {expand_template(_TAG, ["backfilled"])} IS NOT DISTINCT FROM 'true' AS backfilled, mae, rmse, r2
FROM training_runs LEFT JOIN closing USING (run_id)"""

BEST_RUN_PER_DATASET = f"""
SELECT dataset_md5, run_name, count(*) OVER (PARTITION BY dataset_md5, run_name) AS runs,
    run_id AS best_run_id, feature_set, mae, rmse, r2
FROM ({RUN_COMPARISON})
WHERE run_status = 'FINISHED' AND NOT backfilled AND dataset_md5 IS NOT NULL AND mae IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_md5, run_name ORDER BY mae, run_id) = 1"""

RUN_CONVERGENCE = """
WITH curve AS (
    FROM run_metrics WHERE metric_name = 'mae' AND step > 0 AND isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, step ORDER BY logged_at DESC, metric_value DESC) = 1)
SELECT run_id, count(*) AS points, first(step ORDER BY metric_value, step) AS best_step,
    min(metric_value) AS best_mae, max(step) AS last_step, arg_max(metric_value, step) AS last_mae,
    last_mae > best_mae AS got_worse
FROM curve GROUP BY run_id"""

BACKFILL_MODEL_RUNS = """
WITH listed AS (
    FROM model_files QUALIFY listing_id = max(listing_id) OVER (PARTITION BY source_path)),
tags AS (SELECT unnest(run_tags, recursive := true) FROM training_runs)
SELECT *, if(outcome = 'registered', model_name || '-backfill', NULL) AS run_name
FROM (
    SELECT source_path, model_name,
        CASE WHEN size_bytes IS NULL THEN 'missing'
            WHEN source_path IN (SELECT entry_value FROM tags WHERE entry_key = 'source_path')
            THEN 'known' ELSE 'registered' END AS outcome
    FROM listed WHERE model_name IN ('gradient_boosting', 'linear_regression'))"""
