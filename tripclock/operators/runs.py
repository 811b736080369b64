"""Compare tracked training runs and backfill runs for untracked models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_or_null
from tripclock.operators.frames import conform_to_schema
from tripclock.operators.joins import last_per_key
from tripclock.operators.metrics import METRICS
from tripclock.operators.ranking import add_row_index
from tripclock.schema import SERVED_MODELS

_SHOWN_PARAMS = ("n_estimators", "learning_rate", "max_depth", "loss")
_SHOWN_TAGS = ("feature_set", "dataset_md5")

_BACKFILL_NOTE = (
    "Saved before runs were tracked; its parameters and metrics are not known."
)


def entry_value(entries_col: str, key: str) -> Column:
    """Return the last value for ``key`` in an array of parameters or tags, or null if absent."""
    matches = F.filter(entries_col, lambda entry: entry.entry_key == key)
    return F.try_element_at(matches, F.lit(-1)).entry_value


def compare_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per run with its main parameters, data tags and final metrics.

    A ``final_`` metric takes precedence over the unprefixed one. Ties are broken by highest step,
    then latest logging time, then greatest value.
    """
    name = F.col("metric_name")
    sort_key = F.struct(name.startswith("final_"), "step", "logged_at", "metric_value")
    sort_keys = {
        metric: F.when(name.isin(metric, f"final_{metric}"), sort_key)
        for metric in METRICS
    }
    final_metrics_df = (
        metrics.filter(F.isnotnull(finite_or_null("metric_value")))
        .groupBy("run_id")
        .agg(
            *(
                F.max(expr).metric_value.alias(metric)
                for metric, expr in sort_keys.items()
            )
        )
    )
    return runs.select(
        "run_id",
        "run_name",
        "run_status",
        *(entry_value("params", key).alias(key) for key in _SHOWN_PARAMS),
        *(entry_value("run_tags", key).alias(key) for key in _SHOWN_TAGS),
        F.equal_null(entry_value("run_tags", "backfilled"), F.lit("true")).alias(
            "backfilled"
        ),
    ).join(final_metrics_df, "run_id", "left")


def best_runs(comparison_df: DataFrame) -> DataFrame:
    """Return the finished, non-backfilled run with the lowest MAE per data version and model."""
    candidates_df = comparison_df.filter(
        (F.col("run_status") == "FINISHED") & ~F.col("backfilled")
    )
    best_run = F.min(
        F.struct(
            "mae", F.col("run_id").alias("best_run_id"), "feature_set", "rmse", "r2"
        )
    )
    return (
        candidates_df.dropna(subset=["dataset_md5", "mae"])
        .groupBy("dataset_md5", "run_name")
        .agg(F.count("*").alias("runs"), best_run.alias("best"))
        .select(
            "dataset_md5",
            "run_name",
            "runs",
            *(f"best.{name}" for name in ("best_run_id", "feature_set", *METRICS)),
        )
    )


def convergence(metrics: DataFrame) -> DataFrame:
    """Return the best and last points of each run's MAE curve, deduplicating re-logged steps."""
    is_curve_point = (F.col("metric_name") == "mae") & (F.col("step") > 0)
    curve_df = (
        metrics.filter(is_curve_point & F.isnotnull(finite_or_null("metric_value")))
        .groupBy("run_id", "step")
        .agg(F.max(F.struct("logged_at", "metric_value")).metric_value.alias("mae"))
    )
    return (
        curve_df.groupBy("run_id")
        .agg(
            F.count("*").alias("points"),
            F.min(F.struct("mae", "step")).step.alias("best_step"),
            F.min("mae").alias("best_mae"),
            F.max("step").alias("last_step"),
            F.max_by("mae", "step").alias("last_mae"),
        )
        .withColumn("got_worse", F.col("last_mae") > F.col("best_mae"))
    )


def plan_backfill(model_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign each listed file of a served model an ``outcome``: missing, known or registered."""
    latest_files_df = last_per_key(model_files, ["source_path"], "listing_id")
    tracked_paths_df = (
        runs.select(F.inline("run_tags"))
        .filter(F.col("entry_key") == "source_path")
        .select(F.col("entry_value").alias("source_path"), F.lit(True).alias("known"))
        .distinct()
    )
    outcome = F.when(F.isnull("size_bytes"), "missing").when(F.col("known"), "known")
    return (
        latest_files_df.filter(F.col("model_name").isin(*SERVED_MODELS))
        .join(tracked_paths_df, "source_path", "left")
        .select(
            "source_path",
            "model_name",
            outcome.otherwise("registered").alias("outcome"),
            F.when(F.isnull(outcome), F.concat("model_name", F.lit("-backfill"))).alias(
                "run_name"
            ),
        )
    )


def backfilled_runs(
    plan_df: DataFrame, runs: DataFrame, registered_at: Column
) -> DataFrame:
    """Build one run per registered model, matching the ``runs`` schema and continuing its IDs."""
    max_run_id = runs.agg(F.max("run_id")).first()[0] or 0
    tags = {
        "backfilled": F.lit("true"),
        "source_path": F.col("source_path"),
        "note": F.lit(_BACKFILL_NOTE),
    }
    indexed_df = add_row_index(
        plan_df.filter(F.col("outcome") == "registered"), ["source_path"], "position"
    )
    new_runs_df = indexed_df.withColumns(
        {
            "run_id": F.col("position") + max_run_id + 1,
            "run_status": F.lit("FINISHED"),
            "started_at": registered_at,
            "ended_at": registered_at,
            "params": F.array(),
            "run_tags": F.array(
                *(
                    F.struct(F.lit(key).alias("entry_key"), value.alias("entry_value"))
                    for key, value in tags.items()
                )
            ),
        }
    )
    return conform_to_schema(new_runs_df, dict(runs.dtypes))
