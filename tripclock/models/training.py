"""End-to-end training: fit, evaluate on the holdout, save the model and record the run."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.models.boosting import BoostedTrees, grow
from tripclock.models.feature_sets import CLEANED, FeatureSet, LabelledDataset
from tripclock.models.linear import LinearModel
from tripclock.models.store import SERVED, DurationModel, ModelStore, model_name
from tripclock.models.tracking import STOPPED, Run, Tracker
from tripclock.operators.cleaning import with_trip_key
from tripclock.operators.joins import Lookup
from tripclock.operators.metrics import METRICS, regression_metrics
from tripclock.operators.tasks import run_concurrently
from tripclock.schema import BOOSTED_MODEL, LINEAR_MODEL, TARGET
from tripclock.settings import BoostingSettings, Settings
from tripclock.sources.tables import Workspace

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Holdout metrics for a model, or for its first ``trees`` trees."""

    trees: int
    holdout_rows: int
    mae: float
    rmse: float
    r2: float

    @property
    def metrics(self) -> dict[str, float]:
        return {name: getattr(self, name) for name in METRICS}

    def __str__(self) -> str:
        return " | ".join(
            f"{name.upper()}={value:.3f}" for name, value in self.metrics.items()
        )


@dataclass(frozen=True)
class TrainingResult:
    """A model reloaded after saving, its training set, and its evaluations in order."""

    model: DurationModel
    data: LabelledDataset
    curve: Sequence[Evaluation]

    def predictions(self) -> DataFrame:
        return self.model.regressor.predict(self.data.rows, "predicted_seconds")


@dataclass(frozen=True)
class Trainer:
    """Trains models on one dataset version and saves them to the ``shelf`` model store namespace.

    A boosting run checkpoints every ``save_every_seconds``, so it can be resumed after a crash as
    well as after a planned stop.
    """

    workspace: Workspace
    settings: Settings
    dataset_path: str
    dataset_version: str
    save_every_seconds: float = 600.0
    shelf: str = SERVED

    @property
    def store(self) -> ModelStore:
        return ModelStore(self.workspace, self.shelf)

    def train(self, kind: str, data: LabelledDataset) -> TrainingResult:
        return {LINEAR_MODEL: self.linear, BOOSTED_MODEL: self.boosted}[kind](data)

    def train_each(
        self, kinds: Sequence[str], data: LabelledDataset
    ) -> dict[str, TrainingResult]:
        tasks = {kind: partial(self.train, kind, data) for kind in kinds}
        return run_concurrently(self.workspace.spark, tasks)

    def linear(self, data: LabelledDataset) -> TrainingResult:
        features = data.preparation.features
        with self._tracker().recording() as tracker:
            run = self._start(tracker, LINEAR_MODEL, features)
            name = self._save(run, data, LinearModel.fit(data.fit, features))
            model = self.store.load(name)
            scored = model.regressor.predict(data.holdout, "predicted")
            evaluation = Evaluation(
                0, *regression_metrics(scored, TARGET, "predicted").first()
            )
            run.log(evaluation.metrics)
        _log.info("%s: %s", name, evaluation)
        return TrainingResult(model, data, [evaluation])

    def boosted(
        self, data: LabelledDataset, stop_after: int | None = None
    ) -> TrainingResult:
        """Train boosted trees, optionally stopping with a checkpoint at ``stop_after`` trees.

        A checkpoint with the same data and settings is resumed, giving the same model as an
        uninterrupted run. Steps not yet logged go to a new run, tagged ``resumed_from``.
        """
        features = data.preparation.features
        settings = self.settings.boosting
        with self._tracker().recording() as tracker:
            run = self._start(tracker, BOOSTED_MODEL, features, settings)
            if not (checkpoint := self.unfinished(features)):
                ensemble = BoostedTrees.begin(data.fit, features, settings)
                return self._boost(run, data, ensemble, stop_after)
            run.tags["resumed_from"] = checkpoint.origin["run_id"]
            logged_metrics = tracker.metrics().filter(
                F.col("run_id") == checkpoint.origin["run_id"]
            )
            last_logged_step = logged_metrics.agg(F.max("step")).first()[0] or 0
            return self._boost(
                run, data, checkpoint.regressor, stop_after, last_logged_step
            )

    def unfinished(self, features: FeatureSet) -> DurationModel | None:
        """Return the checkpoint that matches the current data and settings, if there is one."""
        name = model_name(BOOSTED_MODEL, features, finished=False)
        if not self.store.has(name):
            return None
        model = self.store.load(name)
        same_data = model.origin["training_key"] == self._training_key(features)
        return (
            model
            if same_data and model.regressor.settings == self.settings.boosting
            else None
        )

    def resume(
        self,
        processed: DataFrame,
        features: FeatureSet = CLEANED,
        lookups: Sequence[Lookup] = (),
    ) -> TrainingResult:
        """Resume from the checkpoint, preparing the trips with its saved zones and fill values."""
        if not (checkpoint := self.unfinished(features)):
            raise ValueError(
                "There is no unfinished model for this data and these settings"
            )
        prepared = checkpoint.preparation.apply(with_trip_key(processed), lookups)
        return self.boosted(
            LabelledDataset.from_prepared(
                prepared, checkpoint.preparation, self.settings
            )
        )

    def tune(
        self, data: LabelledDataset, candidates: Sequence[BoostingSettings]
    ) -> dict[BoostingSettings, Evaluation]:
        """Evaluate each candidate on the holdout and record it as a run. No model is saved.

        All candidates are trained in the same passes over the data. Those that differ only in tree
        count share one ensemble, evaluated at different boosting stages.
        """
        if len({candidate.bins for candidate in candidates}) != 1:
            raise ValueError(
                "Candidates are grown on shared bins, so they need equally many"
            )
        features = data.preparation.features
        tree_counts = sorted({candidate.trees for candidate in candidates})
        shared_settings = {c: replace(c, trees=tree_counts[-1]) for c in candidates}
        unique_settings = list(dict.fromkeys(shared_settings.values()))
        with self._tracker().recording() as tracker:
            runs = {
                c: self._start(tracker, BOOSTED_MODEL, features, c) for c in candidates
            }
            base_ensemble = BoostedTrees.begin(data.fit, features, unique_settings[0])
            ensembles = [
                base_ensemble.begin_again(settings) for settings in unique_settings
            ]
            grow(data.fit, ensembles)
            curves = dict(
                zip(
                    unique_settings,
                    evaluate_stages(data.holdout, ensembles, tree_counts),
                )
            )
            results = {
                c: curves[shared_settings[c]][tree_counts.index(c.trees)]
                for c in candidates
            }
            for candidate, evaluation in results.items():
                runs[candidate].log(evaluation.metrics, prefix="final_")
        return results

    def record_verdict(
        self,
        candidate: DurationModel,
        errors: Mapping[str, float | None],
        promoted: bool,
    ) -> None:
        """Record a boosted candidate's comparison with the served model as a separate run."""
        with self._tracker().recording() as tracker:
            features = candidate.preparation.features
            settings = candidate.regressor.settings
            run = self._start(tracker, BOOSTED_MODEL, features, settings)
            run.tags.update(
                candidate_run=candidate.origin["run_id"], promoted=str(promoted).lower()
            )
            run.log(errors)

    def _boost(
        self,
        run: Run,
        data: LabelledDataset,
        ensemble: BoostedTrees,
        stop_after: int | None,
        last_logged_step: int = 0,
    ) -> TrainingResult:
        saved_at = time.monotonic()

        def checkpoint_if_due() -> None:
            nonlocal saved_at
            if (
                time.monotonic() - saved_at >= self.save_every_seconds
                and not ensemble.is_finished
            ):
                self._save(run, data, ensemble)
                saved_at = time.monotonic()

        grow(data.fit, [ensemble], stop_after, checkpoint_if_due)
        name = self._save(run, data, ensemble)
        n_trees, interval = len(ensemble.trees), ensemble.settings.progress_every
        (curve,) = evaluate_stages(
            data.holdout, [ensemble], [*range(interval, n_trees, interval), n_trees]
        )
        for point in (point for point in curve if point.trees > last_logged_step):
            _log.info("%s, %d trees: %s", name, point.trees, point)
            run.log(point.metrics, step=point.trees)
            if point.trees == ensemble.settings.trees:
                run.log(point.metrics, prefix="final_")
        if not ensemble.is_finished:
            run.status = STOPPED
        return TrainingResult(self.store.load(name), data, curve)

    def _tracker(self) -> Tracker:
        return Tracker(self.workspace, self.settings.track_runs)

    def _start(
        self,
        tracker: Tracker,
        kind: str,
        features: FeatureSet,
        boosting: BoostingSettings | None = None,
    ) -> Run:
        params = {
            "test_size": self.settings.holdout_share,
            "random_state": self.settings.seed,
        }
        if boosting:
            hyperparams = {
                key: getattr(boosting, key)
                for key in ("learning_rate", "max_depth", "loss")
            }
            params = {"n_estimators": boosting.trees, **hyperparams, **params}
        tags = {
            "feature_set": features.name,
            "dataset_path": self.dataset_path,
            "dataset_md5": self.dataset_version,
            "shelf": self.shelf,
        }
        return tracker.start(kind, params, tags)

    def _save(
        self, run: Run, data: LabelledDataset, regressor: LinearModel | BoostedTrees
    ) -> str:
        features = data.preparation.features
        finished = isinstance(regressor, LinearModel) or regressor.is_finished
        name = model_name(run.name, features, finished)
        lineage = {"run_id": run.run_id, "training_key": self._training_key(features)}
        model = DurationModel(data.preparation, regressor, lineage)
        run.tags["source_path"] = self.store.save(name, model)
        if finished and isinstance(regressor, BoostedTrees):
            self.store.history(model_name(run.name, features, finished=False)).retire()
        return name

    def _training_key(self, features: FeatureSet) -> str:
        """Return a key that identifies a training set by its data, preparation and split."""
        params = (
            self.settings.busy_zone_quantile,
            self.settings.holdout_share,
            self.settings.seed,
        )
        return ":".join(map(str, (features.name, self.dataset_version, *params)))


def evaluate_stages(
    holdout: DataFrame, ensembles: Sequence[BoostedTrees], tree_counts: Sequence[int]
) -> list[list[Evaluation]]:
    """Evaluate each ensemble at each of ``tree_counts`` in a single pass over the holdout."""
    staged = F.concat(
        *(ensemble.staged_predictions(tree_counts) for ensemble in ensembles)
    )
    scored = holdout.select(TARGET, staged.alias("staged")).select(
        TARGET, F.posexplode_outer("staged").alias("stage", "predicted")
    )
    metric_rows = sorted(
        regression_metrics(scored, TARGET, "predicted", ["stage"]).collect()
    )
    n_stages = len(tree_counts)
    points = [
        Evaluation(tree_counts[stage % n_stages], *values)
        for stage, *values in metric_rows
    ]
    return [
        points[start : start + n_stages] for start in range(0, len(points), n_stages)
    ]
