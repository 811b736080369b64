"""Prediction log aggregations and model drift detection.

``entries`` refers to log rows as returned by ``with_errors``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.functions import geo
from tripclock.operators.frames import checkpoint_frame, nullify_non_finite
from tripclock.operators.joins import Lookup, first_per_key, semi_join
from tripclock.schema import COORDINATE_COLUMNS, TARGET, UNKNOWN

LIVE = "live"
BASELINE = "baseline"
SURGE = "festival_surge"

# Predictions have no trip ID, so they are joined to trips on this composite key.
TRIP_MATCH_KEYS = ("vendor_id", "pickup_datetime", *COORDINATE_COLUMNS)

# When streaming the library's own log, flags rows that backfill an earlier entry's actual duration.
SETTLEMENT = "is_settlement"

_ERROR = "absolute_error"


def absolute_error() -> Column:
    return F.abs(F.col("predicted_seconds") - F.col("actual_seconds")).alias(_ERROR)


def with_errors(log: DataFrame) -> DataFrame:
    """Replace non-finite values with null and add ``absolute_error`` (null if unknown)."""
    return nullify_non_finite(log).withColumn(_ERROR, absolute_error())


def has_drifted(mae: Column | str, baseline_mae: Column | str, ratio: float) -> Column:
    """Return whether MAE exceeds ``ratio`` times a positive baseline; false if either is null."""
    baseline = F.coalesce(baseline_mae, F.lit(0.0))
    return (baseline > 0) & (F.coalesce(mae, F.lit(0.0)) > baseline * ratio)


def is_new_entry(entries: DataFrame) -> Column:
    return ~F.col(SETTLEMENT) if SETTLEMENT in entries.columns else F.lit(True)


def summarise_batches(entries: DataFrame, **extra_counts: Column) -> DataFrame:
    """Aggregate counts, mean prediction, mean actual, MAE and the latest ID by batch label.

    Also supports streaming, where backfill rows contribute an actual and error but no prediction.
    """
    return entries.groupBy("batch_label").agg(
        F.count_if(is_new_entry(entries)).alias("predictions"),
        *(count.alias(name) for name, count in extra_counts.items()),
        F.avg(F.when(is_new_entry(entries), F.col("predicted_seconds"))).alias(
            "avg_predicted"
        ),
        F.avg("actual_seconds").alias("avg_actual"),
        F.avg(_ERROR).alias("mae"),
        F.max("id").alias("last_id"),
    )


def get_latest_entries(entries: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` entries with the highest IDs, with ``position`` 1 for the latest.

    Scans only the ID column first, so predicate pushdown can skip the other rows in Parquet.
    """
    id_desc = F.desc("id")
    min_id_row = (
        entries.select("id").orderBy(id_desc).limit(limit).agg(F.min("id")).first()
    )
    latest_df = (
        entries.filter(F.col("id") >= min_id_row[0]).orderBy(id_desc).limit(limit)
    )
    return latest_df.withColumn(
        "position", F.row_number().over(Window.orderBy(id_desc))
    )


def batch_drift(
    entries: DataFrame, ratio: float, baseline_label: str = BASELINE
) -> DataFrame:
    """Detect drift by comparing each non-baseline batch's MAE with the baseline MAE."""
    is_baseline = F.col("batch_label") == baseline_label
    error_aggs = F.count(_ERROR).alias("known_errors"), F.avg(_ERROR).alias("mae")
    batches_df = checkpoint_frame(entries.groupBy("batch_label").agg(*error_aggs))
    baseline_mae = batches_df.filter(is_baseline).agg(F.max("mae")).first()[0]
    return (
        batches_df.filter(~is_baseline)
        .withColumn("baseline_mae", F.lit(baseline_mae).cast("double"))
        .withColumn("mae_ratio", F.try_divide("mae", "baseline_mae"))
        .withColumn("drift_detected", has_drifted("mae", "baseline_mae", ratio))
    )


def detect_surge_drift(entries: DataFrame, ratio: float) -> DataFrame:
    """Summarise the baseline and surge batches, adding the surge drift flag to both rows."""
    label = F.col("batch_label")
    summary_df = summarise_batches(entries.filter(label.isin(BASELINE, SURGE))).drop(
        "last_id"
    )
    baseline_mae, surge_mae = (
        F.max(F.when(label == name, F.col("mae"))) for name in (BASELINE, SURGE)
    )
    drift_df = summary_df.agg(
        F.collect_list(F.struct("*")).alias("batches"),
        has_drifted(surge_mae, baseline_mae, ratio).alias("drift_detected"),
    )
    return drift_df.select(
        F.inline("batches"), F.lit(ratio).alias("threshold_ratio"), "drift_detected"
    )


def drift_by_zone(entries: DataFrame, ratio: float) -> DataFrame:
    """Detect drift per pickup zone by comparing the surge MAE with the baseline MAE."""
    label = F.col("batch_label")
    baseline_error, surge_error = (
        F.when(label == name, F.col(_ERROR)) for name in (BASELINE, SURGE)
    )
    pickup_zone = F.coalesce(geo.zone(geo.trip_endpoint("pickup")), F.lit(UNKNOWN))
    return (
        entries.filter(label.isin(BASELINE, SURGE) & F.isnotnull(_ERROR))
        .groupBy(pickup_zone.alias("pickup_zone"))
        .agg(
            F.count(baseline_error).alias("baseline_errors"),
            F.count(surge_error).alias("surge_errors"),
            F.avg(baseline_error).alias("baseline_mae"),
            F.avg(surge_error).alias("surge_mae"),
        )
        .withColumn("drift_detected", has_drifted("surge_mae", "baseline_mae", ratio))
    )


def daily_errors(entries: DataFrame) -> DataFrame:
    """Count and sum non-null errors by model and day, both overall and for the baseline batch.

    Also supports streaming. The windows in ``detect_rolling_drift`` run over these daily rows.
    """
    baseline_error = F.when(F.col("batch_label") == BASELINE, F.col(_ERROR))
    return (
        entries.filter(F.isnotnull(_ERROR))
        .groupBy("model_used", F.to_date("logged_at").alias("log_date"))
        .agg(
            F.count("*").alias("known_errors"),
            F.sum(_ERROR).alias("error_sum"),
            F.count(baseline_error).alias("baseline_errors"),
            F.sum(baseline_error).alias("baseline_sum"),
        )
    )


def detect_rolling_drift(daily_df: DataFrame, ratio: float, days: int = 1) -> DataFrame:
    """Add rolling ``window_errors`` and ``window_mae``, the baseline MAE and a drift flag."""
    model_window = Window.partitionBy("model_used")
    rolling_window = model_window.orderBy(F.unix_date("log_date")).rangeBetween(
        1 - days, 0
    )
    return daily_df.withColumns(
        {
            "window_errors": F.sum("known_errors").over(rolling_window),
            "window_mae": F.sum("error_sum").over(rolling_window)
            / F.sum("known_errors").over(rolling_window),
            "baseline_mae": F.try_divide(
                F.sum("baseline_sum").over(model_window),
                F.sum("baseline_errors").over(model_window),
            ),
        }
    ).withColumn("drift_detected", has_drifted("window_mae", "baseline_mae", ratio))


def is_awaiting_actual() -> Column:
    """Return whether an entry is a live prediction with no actual duration yet."""
    return F.equal_null("batch_label", F.lit(LIVE)) & F.isnull("actual_seconds")


def finished_trips(trips: DataFrame) -> DataFrame:
    """Select the join keys, ``trip_id`` and duration, dropping rows with null or non-finite values."""
    columns = [*TRIP_MATCH_KEYS, F.col("id").alias("trip_id"), TARGET]
    return nullify_non_finite(trips.select(*columns)).dropna()


def settlements(entries: DataFrame, trips: DataFrame) -> DataFrame:
    """Return pending predictions that match a finished trip, with ``trip_id``, duration and error.

    If several trips match, the one with the lowest ID is used, then the shortest duration.
    """
    pending_df = entries.filter(is_awaiting_actual()).drop("trip_id", "actual_seconds")
    candidates_df = semi_join(
        finished_trips(trips), pending_df.select(*TRIP_MATCH_KEYS).distinct()
    )
    matches_df = first_per_key(
        candidates_df, TRIP_MATCH_KEYS, F.struct("trip_id", TARGET)
    )
    actuals_df = checkpoint_frame(
        matches_df.withColumnRenamed(TARGET, "actual_seconds")
    )
    joined_df = Lookup.of(actuals_df, TRIP_MATCH_KEYS).attach(pending_df)
    return joined_df.filter(F.isnotnull("actual_seconds")).withColumn(
        _ERROR, absolute_error()
    )
