"""Monitoring jobs for the prediction log: summaries, error analysis and drift detection."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.calendar import is_rush_hour
from tripclock.functions.numbers import indicator
from tripclock.operators import monitoring
from tripclock.operators.cleaning import (
    Cleaner,
    derive_features,
    fill_features,
    fit_medians,
    numeric_names,
    text_names,
)
from tripclock.operators.distances import distribution_distances
from tripclock.operators.features import add_zones, process_trips
from tripclock.operators.frames import cached, checkpoint_frame
from tripclock.operators.metrics import format_metrics, regression_metrics
from tripclock.operators.quantiles import grouped_quantiles
from tripclock.operators.zones import BusyZones, find_busy_zones
from tripclock.schema import CLEANED_FEATURES, TARGET
from tripclock.settings import DEFAULTS, Settings
from tripclock.sources.inputs import (
    has_prediction_log,
    read_processed_trips,
    read_table,
)
from tripclock.sources.prediction_log import LOG_COLUMNS, PredictionLog
from tripclock.sources.requests import valid_requests
from tripclock.sources.tables import Workspace


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count, mean predicted and actual durations, and MAE per batch label."""
    return monitoring.summarise_batches(_read_prediction_log(spark, data_dir)).drop(
        "last_id"
    )


def recent_predictions(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the latest ``count`` log entries, ranked by descending id."""
    latest_df = monitoring.get_latest_entries(
        _read_prediction_log(spark, data_dir), count
    )
    return latest_df.select(
        "id", "position", *(name for name in LOG_COLUMNS if name != "id")
    )


def logged_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 per model and batch, with a formatted summary column."""
    log_df = read_table(spark, data_dir, "prediction_log")
    keys = ["model_used", "batch_label"]
    metrics_df = regression_metrics(log_df, "actual_seconds", "predicted_seconds", keys)
    report_df = metrics_df.withColumn("r2", F.when(F.col("pairs") > 1, F.col("r2")))
    return report_df.withColumn("summary", format_metrics())


def drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag batches whose MAE exceeds ``drift_ratio`` (default 1.5) times the baseline MAE."""
    return monitoring.batch_drift(
        _read_prediction_log(spark, data_dir), settings.drift_ratio
    )


def rolling_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's 7-day rolling MAE with its baseline to detect sustained drift."""
    daily_errors_df = monitoring.daily_errors(_read_prediction_log(spark, data_dir))
    return monitoring.detect_rolling_drift(
        daily_errors_df, settings.drift_ratio, days=7
    ).select(
        "model_used",
        "log_date",
        "window_errors",
        "window_mae",
        "baseline_mae",
        "drift_detected",
    )


def zone_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect drift per pickup zone by comparing the MAE of the surge and baseline batches."""
    return monitoring.drift_by_zone(
        _read_prediction_log(spark, data_dir), settings.drift_ratio
    )


def residuals_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute bias (actual minus predicted) and error by model, rush hour and busy route."""
    keys = ["model_used", "rush_hour", "high_traffic_route"]
    busy_zones = find_busy_zones(
        read_table(spark, data_dir, "trips_train"), settings.busy_zone_quantile
    )
    errors_df = _read_prediction_log(spark, data_dir).dropna(subset=["absolute_error"])
    rush_hour = indicator(is_rush_hour("pickup_datetime"))
    segmented_df = (
        BusyZones(busy_zones)
        .flag(add_zones(errors_df))
        .withColumn("rush_hour", rush_hour)
    )
    residual = F.col("actual_seconds") - F.col("predicted_seconds")
    means = {"mean_residual": residual, "mae": "absolute_error"}
    quantiles = {"p50_error": 0.5, "p90_error": 0.9}
    metrics_df = grouped_quantiles(
        segmented_df, keys, "absolute_error", quantiles, "pairs", means
    )
    return metrics_df.select(*keys, "pairs", *means, *quantiles)


def attach_actual_durations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill actual durations for live predictions whose trips have completed.

    Updates the log in ``out_dir``, which serving writes to and monitoring can read. If ``data_dir``
    has a separate log, its new entries are appended first.
    """
    workspace = Workspace.open(spark, out_dir)
    log = PredictionLog(workspace)
    source = Workspace(spark, data_dir)
    if source.path != workspace.path and (
        has_prediction_log(spark, data_dir) or not log.exists()
    ):
        new_entries_df = _read_prediction_log(spark, data_dir).join(
            log.read().select("id"), "id", "left_anti"
        )
        log.append(new_entries_df, batch=uuid.uuid4().hex)
    log.settle(read_table(spark, data_dir, "trips_train"))
    return log.read().select(
        "id",
        "batch_label",
        "predicted_seconds",
        "trip_id",
        "actual_seconds",
        "absolute_error",
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the distance between the live and training distributions of each feature.

    This detects drift before actual durations are available. Distances range from 0 to 1.
    """
    processed_df = read_processed_trips(spark, data_dir)
    busy_zones = BusyZones(find_busy_zones(processed_df, settings.busy_zone_quantile))
    numeric_cols = numeric_names(CLEANED_FEATURES)
    categorical_cols = text_names(CLEANED_FEATURES)
    requests_df = process_trips(
        valid_requests(read_table(spark, data_dir, "trip_requests"))
    )
    live_df = checkpoint_frame(
        Cleaner(busy_zones).apply(requests_df).select(*CLEANED_FEATURES)
    )
    with cached(
        derive_features(processed_df, busy_zones).select(*CLEANED_FEATURES, TARGET)
    ) as features_df:
        train_df = fill_features(
            features_df, fit_medians(features_df, numeric_cols)
        ).dropna(subset=TARGET)
        return distribution_distances(
            {"train": train_df, "live": live_df}, numeric_cols, categorical_cols
        )


def reset_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the prediction log in ``data_dir`` and return a summary of the removed batches."""
    log = PredictionLog(Workspace(spark, data_dir))
    if not log.exists():
        raise FileNotFoundError(f"No prediction log has been written to {data_dir}")
    snapshot_df = log.read()
    log.reset()
    return monitoring.summarise_batches(snapshot_df).drop("last_id")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.with_errors(read_table(spark, data_dir, "prediction_log"))
