"""Streaming jobs on the prediction log: summaries, drift alerts and joins to finished trips."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators import monitoring
from tripclock.operators.frames import create_small_frame
from tripclock.operators.joins import HotKeys
from tripclock.schema import TARGET
from tripclock.settings import DEFAULTS, Settings
from tripclock.sources.inputs import (
    get_prediction_log_version,
    read_table,
    stream_table,
)
from tripclock.sources.tables import Workspace
from tripclock.streaming.runner import run_stream, upsert_aggregates, deduplicate_stream


def stream_batch_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the count, means and latest id for each batch label."""
    entries = monitoring.with_errors(stream_table(spark, data_dir, "prediction_log"))
    summary = monitoring.summarise_batches(entries)
    workspace = Workspace.open(spark, out_dir)
    version = get_prediction_log_version(spark, data_dir)
    return upsert_aggregates(
        summary, ["batch_label"], workspace, "batch_summary", source=version
    )


def stream_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag days when a model's MAE exceeds ``drift_ratio`` (default 1.5) times its baseline.

    Late-arriving baseline entries also update the drift flags of earlier days.
    """
    entries = monitoring.with_errors(stream_table(spark, data_dir, "prediction_log"))
    keys = ["model_used", "log_date"]
    daily_drift = upsert_aggregates(
        monitoring.daily_errors(entries),
        keys,
        Workspace.open(spark, out_dir),
        "drift_alerts",
        lambda daily_errors: monitoring.detect_rolling_drift(
            daily_errors, settings.drift_ratio
        ),
        source=get_prediction_log_version(spark, data_dir),
    )
    mae = F.col("window_mae").alias("mae")
    return daily_drift.select(
        *keys, "known_errors", mae, "baseline_mae", "drift_detected"
    )


def stream_match_actuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join live predictions to finished trips, in either arrival order, and compute their errors.

    Join state cannot be repartitioned. When a key becomes hot, the table is therefore rebuilt from
    the inputs with that key salted. The previous table version is retained.
    """
    workspace = Workspace.open(spark, out_dir)
    table = workspace.table("matched_actuals")
    while True:
        new_hot_keys = _rebalance_hot_keys(spark, data_dir, table.note("hot_keys"))
        matches = _join_predictions_to_trips(
            spark,
            data_dir,
            *(HotKeys(**side) for side in new_hot_keys or table.note("hot_keys")),
        )
        if new_hot_keys:
            table.replace(
                create_small_frame(spark, [], matches.schema), hot_keys=new_hot_keys
            )
        if not run_stream(
            matches,
            workspace,
            f"matched_actuals/{table.edition()}",
            table.append,
            growing_state=True,
            give_up=lambda: bool(
                _rebalance_hot_keys(spark, data_dir, table.note("hot_keys"))
            ),
        ):
            return table.read()


def _join_predictions_to_trips(
    spark: SparkSession, data_dir: str, log_hot_keys: HotKeys, trip_hot_keys: HotKeys
) -> DataFrame:
    predictions = _get_pending_predictions(
        stream_table(spark, data_dir, "prediction_log")
    )
    finished = monitoring.finished_trips(stream_table(spark, data_dir, "trips_train"))
    trips = deduplicate_stream(finished, finished.columns).withColumnRenamed(
        TARGET, "actual_seconds"
    )
    predictions = trip_hot_keys.replicate(
        log_hot_keys.scatter(predictions, ["prediction_id"])
    )
    trips = log_hot_keys.replicate(
        trip_hot_keys.scatter(trips, ["trip_id", "actual_seconds"])
    )
    join_keys = [*monitoring.TRIP_MATCH_KEYS, log_hot_keys.salt, trip_hot_keys.salt]
    columns = [
        "prediction_id",
        "trip_id",
        "actual_seconds",
        "model_used",
        "predicted_seconds",
    ]
    return predictions.join(trips, join_keys).select(
        *columns, monitoring.absolute_error()
    )


def _rebalance_hot_keys(
    spark: SparkSession, data_dir: str, saved: list[dict] | None
) -> list[dict] | None:
    """Detect hot join keys in the pending predictions and in the distinct finished trips.

    Return None if ``saved`` is set and no key needs more than twice its saved salt buckets.
    """
    join_sides = {
        "_asked": _get_pending_predictions(
            read_table(spark, data_dir, "prediction_log")
        ),
        "_driven": monitoring.finished_trips(
            read_table(spark, data_dir, "trips_train")
        ),
    }
    detected = [
        asdict(HotKeys.find(df, monitoring.TRIP_MATCH_KEYS, count_copies=False))
        | {"salt": salt}
        for salt, df in join_sides.items()
    ]

    def needs_rebalance(new: dict, old: dict) -> bool:
        buckets = dict(zip(old["fingerprints"], old["ways"]))
        return any(
            n > 2 * buckets.get(key, 1)
            for key, n in zip(new["fingerprints"], new["ways"])
        )

    return detected if not saved or any(map(needs_rebalance, detected, saved)) else None


def _get_pending_predictions(log: DataFrame) -> DataFrame:
    keys = list(monitoring.TRIP_MATCH_KEYS)
    pending = (
        monitoring.with_errors(log)
        .filter(monitoring.is_awaiting_actual())
        .dropna(subset=keys)
    )
    prediction_id = F.col("id").alias("prediction_id")
    return pending.select(prediction_id, "model_used", "predicted_seconds", *keys)
