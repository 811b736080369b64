"""Tests for training, tracking and scoring jobs on the sample trips."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_sql,
    make_trip,
)
from tripclock.models import training as trainers
from tripclock.models.feature_sets import CLEANED, PROCESSED, LabelledDataset
from tripclock.models.store import score
from tripclock.models.tracking import Tracker
from tripclock.operators.versions import content_version
from tripclock.plans import training
from tripclock.plans.monitoring import batch_summary
from tripclock.plans.preparation import category_levels, holdout_split
from tripclock.plans.runs import run_comparison
from tripclock.plans.tables_sql import CLEANED_TRIPS
from tripclock.schema import BOOSTED_MODEL, TARGET
from tripclock.settings import BoostingSettings, Settings
from tripclock.sources.inputs import read_processed_trips, read_table
from tripclock.sources.tables import Workspace

FAST_SETTINGS = Settings(boosting=BoostingSettings(trees=12, progress_every=5))


@pytest.fixture(scope="module")
def served(spark, medium_dir, tmp_path_factory):
    """Fully train both models and return the workspace and each training job's result."""
    workspace = Workspace(spark, tmp_path_factory.mktemp("served"))
    jobs = {
        "linear": training.train_linear_model,
        "boosted": training.train_boosted_model,
    }
    return workspace, {
        name: job(spark, medium_dir, workspace.path) for name, job in jobs.items()
    }


def holdout_errors(result_df):
    """Return the holdout MAE of the model and of a baseline that predicts the training median."""
    train_pdf, holdout_pdf = (
        group for _, group in result_df.toPandas().groupby("subset")
    )
    predictions = holdout_pdf.predicted_seconds, train_pdf[TARGET].median()
    return [(holdout_pdf[TARGET] - predicted).abs().mean() for predicted in predictions]


def tracked_runs(workspace):
    return collect_rows(run_comparison(workspace.spark, workspace.path))


def tracked_steps(workspace):
    return sorted(
        collect_column(
            Tracker(workspace).metrics().where("metric_name = 'mae'"), "step"
        )
    )


def test_both_models_beat_median_baseline_on_shared_holdout(spark, medium_dir, served):
    for name, max_mae_ratio in (("linear", 1.0), ("boosted", 0.5)):
        result_df = served[1][name]
        model_mae, baseline_mae = holdout_errors(result_df)
        assert model_mae < max_mae_ratio * baseline_mae
        split_df = holdout_split(spark, medium_dir).drop("pickup_datetime")
        assert_same_rows(result_df.drop("predicted_seconds"), split_df)


def test_runs_are_recorded_with_their_data_version(spark, medium_dir, served):
    workspace, results = served
    linear_run, boosted_run = tracked_runs(workspace)
    version = content_version(read_table(spark, medium_dir, "trips_train"))
    for run, result_df in (
        (linear_run, results["linear"]),
        (boosted_run, results["boosted"]),
    ):
        assert (run["run_status"], run["feature_set"]) == ("FINISHED", "cleaned")
        assert run["dataset_md5"] == version
        assert run["mae"] == pytest.approx(holdout_errors(result_df)[0])
    assert (
        boosted_run["n_estimators"],
        boosted_run["max_depth"],
        boosted_run["loss"],
    ) == ("300", "4", "huber")
    assert tracked_steps(workspace) == [0, *range(25, 301, 25)]
    curve = (
        Tracker(workspace)
        .metrics()
        .where("metric_name = 'mae' AND step > 0")
        .sort("step")
        .collect()
    )
    assert curve[-1].metric_value < min(
        curve[0].metric_value, holdout_errors(results["boosted"])[1] / 2
    )


def test_distance_is_the_most_important_feature(spark, medium_dir, served):
    top_features = training.feature_importances(
        spark, medium_dir, served[0].path
    ).toPandas()
    assert (len(top_features), top_features.feature[0]) == (10, "haversine_distance")
    assert (
        top_features.importance.is_monotonic_decreasing
        and top_features.importance.sum() <= 1
    )


@pytest.mark.parametrize(
    "durations", [[None, math.inf], [600.0]], ids=["unusable", "held out"]
)
def test_empty_training_set_raises_descriptive_error(
    spark, tables, workspace, durations
):
    tables.add(
        "trips_train", [make_trip(trip_duration=seconds) for seconds in durations]
    )
    for job in (training.train_linear_model, training.train_processed_boosted):
        with pytest.raises(ValueError, match="no row to fit"):
            job(spark, tables.dir, workspace.path)
    assert [run["run_status"] for run in tracked_runs(workspace)] == ["FAILED"] * 2
    with pytest.raises(ValueError, match=TARGET):
        LabelledDataset.build(
            read_processed_trips(spark, tables.dir).drop(TARGET),
            PROCESSED,
            FAST_SETTINGS,
        )


def test_resumed_run_matches_uninterrupted_untracked_run(spark, awkward_dir, tmp_path):
    resumed_workspace, baseline_workspace = (
        Workspace(spark, tmp_path / name) for name in ("stopped", "straight")
    )
    resumed_df = training.resume_boosting(
        spark, awkward_dir, resumed_workspace.path, FAST_SETTINGS
    )
    untracked_settings = replace(FAST_SETTINGS, track_runs=False)
    baseline_df = training.train_boosted_model(
        spark, awkward_dir, baseline_workspace.path, untracked_settings
    )
    assert_same_rows(resumed_df.drop("seconds_at_stop"), baseline_df)
    assert baseline_workspace.matching("*") == ["models"]

    pdf = resumed_df.toPandas()
    mae_at_stop, final_mae = (
        abs(pdf[c] - pdf[TARGET]).mean() for c in resumed_df.columns[-2:]
    )
    assert final_mae < mae_at_stop
    assert [run["run_status"] for run in tracked_runs(resumed_workspace)] == [
        "KILLED",
        "FINISHED",
    ]
    assert tracked_steps(resumed_workspace) == [5, 6, 10, 12]

    training.train_boosted_model(
        spark, awkward_dir, resumed_workspace.path, FAST_SETTINGS
    )
    assert tracked_steps(resumed_workspace) == [5, 5, 6, 10, 10, 12, 12]


def test_crashed_run_resumes_from_last_checkpoint(
    spark, small_dir, workspace, monkeypatch
):
    trips_df = read_processed_trips(spark, small_dir)
    trainer = trainers.Trainer(
        workspace, FAST_SETTINGS, small_dir, "v1", save_every_seconds=0
    )
    original_grow = trainers.grow

    def grow_then_fail(df, ensembles, _, after_pass):
        original_grow(df, ensembles, 3, after_pass)
        raise OSError("lost")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(trainers, "grow", grow_then_fail)
        trainer.boosted(LabelledDataset.build(trips_df, PROCESSED, FAST_SETTINGS))
    with pytest.raises(ValueError, match="no unfinished model"):
        replace(trainer, dataset_version="v2").resume(trips_df, PROCESSED)
    result = trainer.resume(trips_df, PROCESSED)
    assert (
        tracked_steps(workspace)
        == [point.trees for point in result.curve]
        == [5, 10, 12]
    )

    scored_df = score(
        trips_df.dropna(subset=TARGET), {"predicted_seconds": result.model}
    )
    columns = ["id", "predicted_seconds"]
    assert_same_rows(scored_df.select(columns), result.predictions().select(columns))


def test_progress_curve_uses_same_holdout_at_every_step(spark, small_dir):
    curve = training.boosting_progress_curve(
        spark, small_dir, settings=FAST_SETTINGS
    ).toPandas()
    holdout = (
        holdout_split(spark, small_dir).where("subset = 'holdout'").toPandas()[TARGET]
    )
    assert curve.trees.tolist() == [5, 10, 12]
    assert (
        curve.mae.is_monotonic_decreasing and (curve.holdout_rows == len(holdout)).all()
    )
    assert (curve.rmse**2 / (1 - curve.r2)).tolist() == pytest.approx(
        [holdout.var(ddof=0)] * 3
    )


def test_linear_coefficients_give_zero_mean_residual_per_level(spark, small_dir):
    terms = training.linear_coefficients(spark, small_dir).toPandas().set_index("term")
    levels = category_levels(spark, small_dir).toPandas()
    assert len(terms) == 1 + 21 + len(levels)
    assert (
        terms.trips[levels.feature + "=" + levels.level].tolist()
        == levels.trips.tolist()
    )

    pdf = run_sql(small_dir, CLEANED_TRIPS).to_pandas().dropna(subset=TARGET)
    coefficients = terms.coefficient
    numeric_cols = list(CLEANED.numeric)
    residuals = (
        pdf[TARGET]
        - coefficients["intercept"]
        - pdf[numeric_cols] @ coefficients[numeric_cols]
    )
    for name in CLEANED.categorical:
        residuals -= (name + "=" + pdf[name]).map(coefficients)
    for name in CLEANED.categorical:
        assert residuals.groupby(pdf[name]).mean().abs().max() < 0.01


def test_comparison_matches_standalone_jobs_and_saves_no_models(
    spark, medium_dir, served, workspace
):
    comparison = training.compare_feature_sets(
        spark, medium_dir, workspace.path
    ).toPandas()
    assert not workspace.has("models")
    metrics = comparison.set_index(["model_name", "feature_set"])
    assert len(metrics) == len(tracked_runs(workspace)) == 6
    assert len({run["dataset_md5"] for run in tracked_runs(workspace)}) == 2
    assert metrics.index[metrics.is_best].tolist() == [metrics.mae.idxmin()]
    assert metrics.fit_rows.nunique() == metrics.holdout_rows.nunique() == 1
    boosted_maes = metrics.mae[BOOSTED_MODEL]
    linear_maes = metrics.mae["linear_regression"]
    assert (
        boosted_maes < linear_maes
    ).all() and boosted_maes.external == pytest.approx(boosted_maes.cleaned, rel=0.1)
    assert boosted_maes.cleaned == pytest.approx(
        holdout_errors(served[1]["boosted"])[0]
    )
    for maes, job, max_mae_ratio in (
        (linear_maes, training.train_processed_linear, 1.0),
        (boosted_maes, training.train_processed_boosted, 0.5),
    ):
        standalone_mae, baseline_mae = holdout_errors(job(spark, medium_dir))
        assert (
            maes.processed == pytest.approx(standalone_mae)
            and standalone_mae < max_mae_ratio * baseline_mae
        )


def test_tuning_ranks_and_records_every_combination(spark, small_dir, workspace):
    grid = {"learning_rate": (0.05, 0.2), "max_depth": (2, 4), "trees": (5, 12)}
    ranked = training.tune_boosting(
        spark, small_dir, workspace.path, grid=grid
    ).toPandas()
    assert (
        ranked.position.tolist() == list(range(1, 9))
        and ranked.mae.is_monotonic_increasing
    )
    assert sorted(run["mae"] for run in tracked_runs(workspace)) == ranked.mae.tolist()
    standalone_curve = training.boosting_progress_curve(
        spark, small_dir, settings=FAST_SETTINGS
    ).toPandas()
    matching_trials = ranked.query(
        "learning_rate == 0.05 and max_depth == 4"
    ).sort_values("trees")
    assert matching_trials.mae.tolist() == pytest.approx(
        standalone_curve.mae[[0, 2]].tolist()
    )
