"""Test the distributed regressors against single-process reference implementations."""

from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tripclock.models import blocks, passes
from tripclock.models.boosting import BoostedTrees, grow
from tripclock.models.feature_sets import (
    CLEANED,
    EXTERNAL,
    PROCESSED,
    FeatureSet,
    LabelledDataset,
)
from tripclock.models.linear import LinearModel
from tripclock.models.passes import MIN_TASK_ROWS_KEY, SUMMARY_LIMIT_KEY
from tripclock.operators.cleaning import derive_features, fit_medians, with_trip_key
from tripclock.operators.enrichment import prepare_lookups
from tripclock.schema import TARGET
from tripclock.settings import DEFAULTS, HUBER, SQUARED, BoostingSettings
from tripclock.sources.inputs import read_processed_trips, read_external_tables

TOY_FEATURES = FeatureSet(
    "toy", numeric=("km", "hour", "noise"), many_levels=("place",)
)


@pytest.fixture(scope="module")
def toy():
    """Synthetic trips whose duration depends on distance, hour and place, with about 1% outliers."""
    rng, n = np.random.default_rng(11), 3000
    pdf = pd.DataFrame(
        {name: rng.integers(0, 24, n).astype(float) for name in TOY_FEATURES.numeric}
    )
    pdf["place"] = rng.choice(["a", "b", "c", "d"], n)
    base_duration = (
        100 + pdf.km * np.where(pdf.hour > 15, 90, 50) + 400 * (pdf.place == "b")
    )
    pdf[TARGET] = base_duration + rng.normal(0, 30, n) + 20_000 * (rng.random(n) < 0.01)
    return pdf


def fit_trees(df, settings, **options):
    ensemble = BoostedTrees.begin(df, TOY_FEATURES, settings)
    grow(df, [ensemble], **options)
    return ensemble


def predictions(model, df):
    return model.predict(df, "predicted").toPandas().predicted.to_numpy()


@contextmanager
def spread_over_tasks(spark, merged_on_executors=False):
    """Temporarily lower the size thresholds so small datasets use the distributed code path."""
    options = {MIN_TASK_ROWS_KEY: "1000"} | (
        {SUMMARY_LIMIT_KEY: "0"} if merged_on_executors else {}
    )
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in options:
            spark.conf.unset(key)


def reference_boosting(pdf, settings):
    """Return predictions and importances from Friedman's algorithm with exhaustive split search."""
    splits = [
        (name, pdf[name] <= value)
        for name in TOY_FEATURES.numeric
        for value in np.unique(pdf[name])
    ]
    splits += [("place", pdf.place == level) for level in np.unique(pdf.place)]
    split_features, splits = [name for name, _ in splits], np.array(
        [split for _, split in splits], float
    )
    importances = dict.fromkeys(TOY_FEATURES.columns, 0.0)

    def build_leaf_masks(node_mask, gradients, depth):
        if not depth:
            return [node_mask]
        n, n_right = node_mask.sum(), splits @ node_mask
        centered_sums = (
            splits @ (gradients * node_mask) - n_right * gradients[node_mask].mean()
        )
        gains = (
            n
            * centered_sums**2
            / np.where(n_right % n, n_right * (n - n_right), np.inf)
        )
        if gains.max() < 1e-9:
            return [node_mask]
        best_index = np.argmax(gains > gains.max() * (1 - 1e-12))
        importances[split_features[best_index]] += gains.max()
        sides = splits[best_index] == 1, splits[best_index] == 0
        return [
            leaf
            for side in sides
            for leaf in build_leaf_masks(node_mask & side, gradients, depth - 1)
        ]

    target = pdf[TARGET].to_numpy()
    predicted = np.full(len(target), np.median(target))
    for _ in range(settings.trees):
        residuals = target - predicted
        delta = np.quantile(abs(residuals), 0.9) if settings.loss == HUBER else np.inf
        root_mask = np.ones(len(target), bool)
        for leaf in build_leaf_masks(
            root_mask, residuals.clip(-delta, delta), settings.max_depth
        ):
            median = np.median(residuals[leaf])
            leaf_value = median + (residuals[leaf] - median).clip(-delta, delta).mean()
            predicted[leaf] += settings.learning_rate * leaf_value
    return predicted, {
        name: gain / sum(importances.values()) for name, gain in importances.items()
    }


def with_continuous_features(toy):
    rng = np.random.default_rng(5)
    pdf = toy.head(1500)
    return pdf.assign(km=pdf.km + rng.random(1500), noise=rng.lognormal(size=1500))


@pytest.mark.parametrize("loss", [HUBER, SQUARED])
def test_trees_match_reference_with_extreme_outlier(spark, toy, loss):
    pdf = with_continuous_features(toy)
    pdf.loc[7, TARGET] = 1e8
    settings = BoostingSettings(
        trees=8, learning_rate=0.3, max_depth=2, loss=loss, bins=2**30
    )
    df = spark.createDataFrame(pdf)
    with spread_over_tasks(spark):
        ensemble = fit_trees(df, settings)
    expected, importances = reference_boosting(pdf, settings)
    assert predictions(ensemble, df) == pytest.approx(
        expected, abs=1e-4 if loss == HUBER else 0.1
    )
    assert ensemble.importances() == pytest.approx(importances, abs=1e-6)


def test_binned_trees_match_reference_mae(spark, toy):
    pdf = with_continuous_features(toy)
    settings = BoostingSettings(trees=100, max_depth=3)
    df = spark.createDataFrame(pdf)
    ensemble = fit_trees(df, settings)
    model_predictions = predictions(ensemble, df), reference_boosting(pdf, settings)[0]
    maes = [abs(predicted - pdf[TARGET]).mean() for predicted in model_predictions]
    assert maes[0] == pytest.approx(maes[1], rel=0.02)
    assert {len(tree["values"]) for tree in ensemble.trees} == {8}

    importances = ensemble.importances()
    assert sorted(importances, key=importances.get) == ["noise", "place", "hour", "km"]
    assert sum(importances.values()) == pytest.approx(1)
    unseen_df = df.withColumns({"place": F.lit("new"), "km": F.lit(None)})
    assert np.isfinite(predictions(ensemble, unseen_df)).all()


def test_trees_fit_rare_level_and_tail_values(spark):
    rng, n = np.random.default_rng(3), 30_000
    pdf = pd.DataFrame({"km": 20 * rng.random(n), "hour": 0.0, "noise": 0.0})
    pdf["place"] = rng.integers(0, 1500, n).astype(str)
    pdf.loc[:3, "place"] = "rare"
    pdf.loc[10:14, "km"], pdf.loc[15:19, "km"] = 25 + rng.random(5), 90 + rng.random(5)
    tail_effect = 900 * (pdf.km > 22) + 3000 * (pdf.km > 50)
    pdf[TARGET] = 600 + 2400 * (pdf.place == "rare") + tail_effect
    settings = BoostingSettings(trees=8, learning_rate=0.5, max_depth=2, loss=SQUARED)
    ensemble = fit_trees(spark.createDataFrame(pdf), settings)
    predicted = predictions(ensemble, spark.createDataFrame(pdf.head(25)))
    assert predicted == pytest.approx(pdf[TARGET].head(25).to_numpy(), rel=0.05)


def test_trees_are_unaffected_by_partitioning_resume_or_cache_eviction(
    spark, toy, monkeypatch
):
    settings = BoostingSettings(trees=12)
    baseline = fit_trees(spark.createDataFrame(toy), settings)

    def unpersist_all_rdds():
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    for name, value in {
        "_PASSES_PER_REFRESH": 8,
        "_REFRESHES_PER_CHECKPOINT": 2,
        "_FAN_IN": 2,
    }.items():
        monkeypatch.setattr(passes, name, value)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 300)
    shuffled_df = spark.createDataFrame(toy.sample(frac=1, random_state=0)).repartition(
        5
    )
    with spread_over_tasks(spark, merged_on_executors=True):
        stopped = fit_trees(shuffled_df, settings, stop_after=3)
    assert len(stopped.trees) == 3
    resumed = BoostedTrees.from_json(stopped.to_json())
    with spread_over_tasks(spark):
        grow(shuffled_df, [resumed], after_pass=unpersist_all_rdds)
    assert resumed == baseline


def test_training_passes_match_for_single_and_multiple_partitions(spark, toy):
    df = spark.createDataFrame(toy)

    def count_trees_after_each_pass():
        ensemble = BoostedTrees.begin(df, TOY_FEATURES, BoostingSettings(trees=3))
        tree_counts = []
        grow(df, [ensemble], after_pass=lambda: tree_counts.append(len(ensemble.trees)))
        return tree_counts

    single_partition_counts = count_trees_after_each_pass()
    with spread_over_tasks(spark):
        assert single_partition_counts == count_trees_after_each_pass()
    assert {0, 1, 2} <= set(single_partition_counts)


def test_joint_ensemble_training_matches_separate_training(spark, toy):
    df = spark.createDataFrame(toy)
    base_settings = BoostingSettings(trees=6)
    candidates = [
        base_settings,
        replace(base_settings, loss=SQUARED),
        replace(base_settings, max_depth=8),
    ]
    base_ensemble = BoostedTrees.begin(df, TOY_FEATURES, base_settings)
    ensembles = [base_ensemble.begin_again(settings) for settings in candidates]
    with spread_over_tasks(spark):
        grow(df, ensembles)
    assert ensembles == [fit_trees(df, settings) for settings in candidates]


def test_degenerate_training_rows(spark, toy):
    for pdf in (toy.head(1), toy.assign(**{TARGET: 7.0})):
        df = spark.createDataFrame(pdf).withColumn("noise", F.lit(None).cast("double"))
        for model in (
            fit_trees(df, BoostingSettings(trees=3)),
            LinearModel.fit(df, TOY_FEATURES),
        ):
            assert predictions(model, df) == pytest.approx(pdf[TARGET].to_numpy())


def test_feature_sets_exclude_id_timestamps_and_target():
    for features in (PROCESSED, CLEANED, EXTERNAL):
        assert not {"id", "pickup_datetime", "dropoff_datetime", TARGET} & set(
            features.columns
        )


def assert_least_squares(scored_pdf, features):
    numeric_pdf = scored_pdf[list(features.numeric)].astype(float)
    numeric_pdf = ((numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std()).fillna(0)
    design = np.hstack(
        [numeric_pdf, pd.get_dummies(scored_pdf[features.categorical], dtype=float)]
    )
    target = scored_pdf[TARGET].to_numpy()
    optimal_mse = (
        (design @ np.linalg.lstsq(design, target, rcond=1e-13)[0] - target) ** 2
    ).mean()
    actual_mse = ((scored_pdf.predicted - target) ** 2).mean()
    assert actual_mse == pytest.approx(optimal_mse, abs=1e-6 * target.var())


@pytest.mark.parametrize(
    "features", [PROCESSED, CLEANED, EXTERNAL], ids=lambda f: f.name
)
def test_linear_fit_minimizes_squared_error(spark, awkward_dir, features):
    lookups = (
        prepare_lookups(read_external_tables(spark, awkward_dir))
        if features is EXTERNAL
        else ()
    )
    dataset = LabelledDataset.build(
        read_processed_trips(spark, awkward_dir), features, DEFAULTS, lookups
    )
    model = LinearModel.fit(dataset.fit, features)
    assert_least_squares(model.predict(dataset.fit, "predicted").toPandas(), features)
    assert 0 < np.median(predictions(model, dataset.holdout)) < 3600


def test_splitting_before_or_after_cleaning_gives_the_same_training_set(
    spark, awkward_dir
):
    trips_df = read_processed_trips(spark, awkward_dir)
    split_before = LabelledDataset.build(trips_df, CLEANED, DEFAULTS)
    preparation = split_before.preparation
    split_after = LabelledDataset.from_prepared(
        preparation.apply(with_trip_key(trips_df)), preparation, DEFAULTS
    )
    assert_same_rows(split_before.rows, split_after.rows)
    assert preparation.fill_values == fit_medians(
        derive_features(trips_df, preparation.zones), CLEANED.numeric
    )


def test_linear_fit_with_additional_high_cardinality_feature(spark, toy):
    station = np.random.default_rng(2).integers(0, 900, len(toy))
    pdf = toy.assign(
        station=station.astype(str), **{TARGET: toy[TARGET] + 9.0 * station}
    )
    df = spark.createDataFrame(pdf)
    features = replace(TOY_FEATURES, few_levels=["station"])
    scored_df = LinearModel.fit(df, features).predict(df, "predicted")
    assert_least_squares(scored_df.toPandas(), features)


def test_linear_prediction_ignores_unseen_levels(spark, toy):
    model = LinearModel.fit(spark.createDataFrame(toy), TOY_FEATURES)
    pdf = toy.head(5).assign(place="new")
    expected = model.intercept + pdf[list(model.slopes)] @ pd.Series(model.slopes)
    assert predictions(model, spark.createDataFrame(pdf)) == pytest.approx(
        expected.to_numpy()
    )
