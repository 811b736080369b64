"""Jobs that train, explain and compare the duration models.

If ``out_dir`` is omitted, models are saved to an application-scoped directory keyed by the
training data's content and the settings. Scoring jobs in the same application load them from there.
"""

from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.models.feature_sets import (
    CLEANED,
    EXTERNAL,
    FEATURE_SETS,
    PROCESSED,
    FeatureSet,
    LabelledDataset,
)
from tripclock.models.linear import LinearModel
from tripclock.models.store import CANDIDATES, ModelStore
from tripclock.models.training import TrainingResult, Trainer
from tripclock.operators.cleaning import cleaned_training_trips
from tripclock.operators.encoding import count_levels
from tripclock.operators.enrichment import prepare_lookups
from tripclock.operators.frames import (
    checkpoint_frame,
    conform_to_schema,
    create_small_frame,
    union_all,
)
from tripclock.operators.sampling import SUBSET
from tripclock.operators.tasks import run_concurrently
from tripclock.operators.versions import combined_version, content_version
from tripclock.schema import BOOSTED_MODEL, LINEAR_MODEL, SERVED_MODELS, TARGET
from tripclock.session import with_short_methods
from tripclock.settings import DEFAULTS, HUBER, SQUARED, Settings
from tripclock.sources.inputs import (
    read_processed_trips,
    read_external_tables,
    read_table,
)
from tripclock.sources.tables import Workspace

TUNING_GRID = {
    "learning_rate": (0.01, 0.05, 0.1),
    "max_depth": (3, 4, 5, 6),
    "loss": (HUBER, SQUARED),
    "trees": (200, 300, 400),
}

_METRICS_SCHEMA = "holdout_rows bigint, mae double, rmse double, r2 double"
_BACKTEST_COLUMNS = {
    "test_month": "date",
    "id": "string",
    TARGET: "double",
    "fit_rows": "bigint",
    **dict.fromkeys(
        ["baseline_seconds", "linear_seconds", "boosted_seconds"], "double"
    ),
}


def train_linear_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train, evaluate, track and save the linear model; return its prediction for each trip."""
    return _get_trip_predictions(
        _train(spark, data_dir, out_dir, settings, LINEAR_MODEL, CLEANED)
    )


def train_boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train, evaluate, track and save the boosted model; return its prediction for each trip."""
    return _get_trip_predictions(
        _train(spark, data_dir, out_dir, settings, BOOSTED_MODEL, CLEANED)
    )


def train_processed_linear(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the linear baseline on the processed trips, without zones or clipping."""
    return _get_trip_predictions(
        _train(spark, data_dir, out_dir, settings, LINEAR_MODEL, PROCESSED)
    )


def train_processed_boosted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the boosted model on the processed trips, including dropoff coordinates."""
    return _get_trip_predictions(
        _train(spark, data_dir, out_dir, settings, BOOSTED_MODEL, PROCESSED)
    )


def boosting_progress_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the boosted model; return holdout metrics every 25 trees (by default) and at the end."""
    curve = _train(spark, data_dir, out_dir, settings, BOOSTED_MODEL, CLEANED).curve
    return create_small_frame(
        spark, map(astuple, curve), f"trees int, {_METRICS_SCHEMA}"
    )


@with_short_methods
def resume_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resume a boosting run from its saved trees; return predictions before and after resuming.

    Loads the partially trained model from ``out_dir``. If none exists, first trains and saves one
    with half the configured trees.
    """
    trainer = _create_trainer(
        spark, data_dir, Workspace.open(spark, out_dir).path, settings
    )
    trips = read_processed_trips(spark, data_dir)
    if not trainer.unfinished(CLEANED):
        initial_tree_count = settings.boosting.trees // 2
        trainer.boosted(
            LabelledDataset.build(trips, CLEANED, settings),
            stop_after=initial_tree_count,
        )
    partial_model = trainer.unfinished(CLEANED).regressor
    predictions = partial_model.predict(
        trainer.resume(trips).predictions(), "seconds_at_stop"
    )
    return predictions.select(
        "id", TARGET, SUBSET, "seconds_at_stop", "predicted_seconds"
    )


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the saved boosted model's top ten features by share of total error reduction."""
    store = saved_models(spark, data_dir, out_dir, settings, [BOOSTED_MODEL])
    importances = store.load(BOOSTED_MODEL).regressor.importances()
    top_features = sorted(importances, key=lambda name: (-importances[name], name))[:10]
    rows = [
        (rank, name, importances[name]) for rank, name in enumerate(top_features, 1)
    ]
    return create_small_frame(
        spark, rows, "position int, feature string, importance double"
    )


def linear_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the linear model on all labelled trips and return each term's coefficient in seconds."""
    processed = read_processed_trips(spark, data_dir)
    columns = [*CLEANED.columns, TARGET]
    with cleaned_training_trips(
        processed, columns, settings.busy_zone_quantile
    ) as cleaned:
        labelled = cleaned.dropna(subset=TARGET)
        model = LinearModel.fit(labelled, CLEANED)
        level_counts = checkpoint_frame(count_levels(labelled, CLEANED.categorical))
    coefficients = {"intercept": model.intercept, **model.slopes}
    rows = [(term, model.fit_rows, value) for term, value in coefficients.items()]
    level_effects = level_counts.join(model.effects, ["feature", "level"])
    return create_small_frame(
        spark, rows, "term string, trips bigint, coefficient double"
    ).union(
        level_effects.select(
            F.concat_ws("=", "feature", "level"), "trips", "coefficient"
        )
    )


@with_short_methods
def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train both model types on each feature set and compare them on the same holdout set.

    The models are saved as candidates, leaving the served models unchanged.
    """
    trainer = replace(
        _create_trainer(spark, data_dir, out_dir, settings), shelf=CANDIDATES
    )
    trips = read_processed_trips(spark, data_dir)

    def train_models(features: FeatureSet) -> dict[str, TrainingResult]:
        external_tables = (
            read_external_tables(spark, data_dir) if features is EXTERNAL else []
        )
        version = combined_version(
            trainer.dataset_version, *map(content_version, external_tables)
        )
        dataset = LabelledDataset.build(
            trips, features, settings, prepare_lookups(external_tables)
        )
        return replace(trainer, dataset_version=version).train_each(
            SERVED_MODELS, dataset
        )

    results_by_set = run_concurrently(
        spark, {name: partial(train_models, f) for name, f in FEATURE_SETS.items()}
    )
    results = {
        (kind, name): by_model[kind]
        for name, by_model in results_by_set.items()
        for kind in by_model
    }
    best_key = min(results, key=lambda key: (results[key].curve[-1].mae, key))
    rows = [
        (
            *key,
            result.model.regressor.fit_rows,
            *astuple(result.curve[-1])[1:],
            key == best_key,
        )
        for key, result in results.items()
    ]
    schema = f"model_name string, feature_set string, fit_rows bigint, {_METRICS_SCHEMA}, is_best boolean"
    return create_small_frame(spark, rows, schema)


@with_short_methods
def tune_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    grid: dict[str, tuple] = TUNING_GRID,
) -> DataFrame:
    """Run a grid search over learning rate, depth, loss and tree count, ranked by holdout MAE."""
    candidates = [
        replace(settings.boosting, **dict(zip(grid, v)))
        for v in product(*grid.values())
    ]
    dataset = LabelledDataset.build(
        read_processed_trips(spark, data_dir), CLEANED, settings
    )
    results = _create_trainer(spark, data_dir, out_dir, settings).tune(
        dataset, candidates
    )
    ranked = sorted(results.items(), key=lambda item: item[1].mae)
    rows = [
        (rank, params.learning_rate, params.max_depth, params.loss, *astuple(metrics))
        for rank, (params, metrics) in enumerate(ranked, 1)
    ]
    params_schema = "learning_rate double, max_depth int, loss string, trees int"
    return create_small_frame(
        spark, rows, f"position int, {params_schema}, {_METRICS_SCHEMA}"
    )


@with_short_methods
def backtest_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    months: int = 3,
) -> DataFrame:
    """Backtest both models on each of the last ``months`` months, training only on earlier trips.

    ``baseline_seconds`` is the median duration of the earlier trips. Each month's models are saved
    separately, leaving the served models unchanged.
    """
    trainer = _create_trainer(
        spark, data_dir, Workspace.open(spark, out_dir).path, settings
    )
    trips = read_processed_trips(spark, data_dir).dropna(
        subset=["pickup_datetime", TARGET]
    )
    pickup_month = F.trunc(F.to_date("pickup_datetime"), "month")

    def backtest_month(month: date) -> DataFrame:
        training_trips = trips.filter(pickup_month < month)
        dataset = LabelledDataset.for_backtest(
            training_trips, trips.filter(pickup_month == month), settings
        )
        version = combined_version(trainer.dataset_version, f"before {month}")
        month_trainer = replace(
            trainer, dataset_version=version, shelf=f"backtests/{month}"
        )
        training_results = month_trainer.train_each(
            [LINEAR_MODEL, BOOSTED_MODEL], dataset
        )
        linear, boosted = (
            result.model.regressor for result in training_results.values()
        )
        predictions = boosted.predict(
            linear.predict(dataset.holdout, "linear_seconds"), "boosted_seconds"
        )
        literal_columns = {
            "test_month": F.lit(month),
            "fit_rows": F.lit(boosted.fit_rows),
            "baseline_seconds": F.lit(boosted.start),
        }
        return conform_to_schema(
            predictions.withColumns(literal_columns), _BACKTEST_COLUMNS
        )

    # Skip the earliest month fetched: it is either outside the window or has no prior training data.
    trip_months = trips.select(pickup_month.alias("month")).distinct()
    latest_months = trip_months.orderBy(F.desc("month")).take(months + 1)
    results = run_concurrently(
        spark,
        {month: partial(backtest_month, month) for (month,) in latest_months[:-1]},
    )
    return union_all(
        [conform_to_schema(trips.limit(0), _BACKTEST_COLUMNS), *results.values()]
    )


@with_short_methods
def saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings,
    names: Sequence[str],
) -> ModelStore:
    """Return the model store for a scoring job.

    If ``out_dir`` is set, use the models saved there; loading a missing model raises an error.
    Otherwise, first train any model in ``names`` that this application has not trained yet.
    """
    if out_dir is not None:
        return ModelStore(Workspace(spark, out_dir))
    trainer = _create_trainer(spark, data_dir, None, settings)
    store = ModelStore(trainer.workspace)
    if missing_models := [name for name in names if not store.has(name)]:
        dataset = LabelledDataset.build(
            read_processed_trips(spark, data_dir), CLEANED, settings
        )
        trainer.train_each(missing_models, dataset)
    return store


def _create_trainer(
    spark: SparkSession, data_dir: str, out_dir: str | None, settings: Settings
) -> Trainer:
    version = content_version(read_table(spark, data_dir, "trips_train"))
    workspace_name = f"models-{combined_version(version, repr(settings))}"
    workspace = Workspace.open(spark, out_dir, workspace_name)
    return Trainer(workspace, settings, f"{data_dir}/trips_train.parquet", version)


@with_short_methods
def _train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings,
    kind: str,
    features: FeatureSet,
) -> TrainingResult:
    dataset = LabelledDataset.build(
        read_processed_trips(spark, data_dir), features, settings
    )
    return _create_trainer(spark, data_dir, out_dir, settings).train(kind, dataset)


def _get_trip_predictions(result: TrainingResult) -> DataFrame:
    return result.predictions().select("id", TARGET, SUBSET, "predicted_seconds")
