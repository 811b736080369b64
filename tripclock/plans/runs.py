"""Jobs that analyse and backfill the training run history."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripclock.functions.calendar import utc_now
from tripclock.operators import runs
from tripclock.sources.inputs import read_table
from tripclock.sources.tables import Workspace


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracked runs with their parameters, dataset tags and final metrics."""
    history_dfs = (
        read_table(spark, data_dir, name) for name in ("training_runs", "run_metrics")
    )
    return runs.compare_runs(*history_dfs)


def best_run_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished run with the lowest MAE for each model and training dataset version."""
    return runs.best_runs(run_comparison(spark, data_dir))


def run_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best tree count and whether its final MAE exceeds its best MAE."""
    return runs.convergence(read_table(spark, data_dir, "run_metrics"))


def backfill_model_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently register saved models that predate run tracking as tagged runs.

    Appends to the workspace's ``training_runs`` table, which is seeded with the existing runs on
    first use. Returns one row per listed model with its outcome for this call.
    """
    workspace = Workspace.open(spark, out_dir)
    runs_table = workspace.table("training_runs")
    runs_table.append(
        read_table(spark, data_dir, "training_runs"), batch="earlier runs"
    )
    existing_runs_df = runs_table.read()
    plan_df = runs.plan_backfill(
        read_table(spark, data_dir, "model_files"), existing_runs_df
    )
    report_df = workspace.table("backfill_report").replace(plan_df)
    runs_table.append(
        runs.backfilled_runs(report_df, existing_runs_df, utc_now()),
        batch=uuid.uuid4().hex,
    )
    return report_df
