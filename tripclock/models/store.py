"""Model persistence. Models are saved with their preprocessing so they score the same anywhere."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.models.boosting import BoostedTrees
from tripclock.models.feature_sets import CLEANED, FEATURE_SETS, FeatureSet, Preparation
from tripclock.models.linear import EFFECTS_SCHEMA, LinearModel
from tripclock.operators.features import process_trips
from tripclock.operators.joins import Lookup
from tripclock.operators.zones import BUSY_ZONES_SCHEMA, BusyZones
from tripclock.schema import BOOSTED_MODEL, SERVED_MODELS
from tripclock.sources.files import Folder
from tripclock.sources.tables import VersionHistory, Workspace

SERVED, CANDIDATES = "models", "candidates"


def model_name(model_type: str, features: FeatureSet, finished: bool = True) -> str:
    """Build a model's name. Served models (finished, on the cleaned features) have no suffix."""
    name = model_type if features is CLEANED else f"{model_type}_{features.name}"
    return name if finished else f"{name}_unfinished"


KNOWN_MODELS = (
    *(
        model_name(model_type, features)
        for features in FEATURE_SETS.values()
        for model_type in SERVED_MODELS
    ),
    *(
        model_name(BOOSTED_MODEL, features, finished=False)
        for features in FEATURE_SETS.values()
    ),
)


@dataclass(frozen=True)
class DurationModel:
    """A regressor and its preprocessing. ``origin`` records the training run, data and settings."""

    preparation: Preparation
    regressor: LinearModel | BoostedTrees
    origin: Mapping[str, Any] = field(default_factory=dict)


class ModelStore:
    """Stores models in one namespace (``shelf``) of a workspace. Saves replace a model atomically.

    Only the default namespace is served, so experiments in another never affect served predictions.
    """

    def __init__(self, workspace: Workspace, shelf: str = SERVED):
        self._workspace, self._shelf = workspace, shelf

    def has(self, name: str) -> bool:
        return self.history(name).exists()

    def history(self, name: str) -> VersionHistory:
        if name not in KNOWN_MODELS:
            raise KeyError(
                f"Unknown model {name!r}; served are {' and '.join(SERVED_MODELS)}"
            )
        return self._workspace.history(f"{self._shelf}/{name}")

    def save(self, name: str, model: DurationModel) -> str:
        """Save the model and return its path."""
        preparation = model.preparation
        regressor = model.regressor
        with self.history(name).writing() as (path, manifest):
            manifest.update(
                feature_set=preparation.features.name,
                fill_values=dict(preparation.fill_values),
                origin=dict(model.origin),
                row_count=regressor.fit_rows,
            )
            if preparation.zones:
                preparation.zones.zones.write.parquet(f"{path}/zones")
            if isinstance(regressor, LinearModel):
                regressor.effects.write.parquet(f"{path}/effects")
                manifest.update(intercept=regressor.intercept, slopes=regressor.slopes)
            else:
                Folder(self._workspace.spark, path).write_json(
                    "trees.json", regressor.to_json()
                )
        return path

    def load(self, name: str) -> DurationModel:
        """Load the latest version. Raise KeyError if unknown, or FileNotFoundError if never saved."""
        if not self.has(name):
            raise FileNotFoundError(
                f"No model {name!r} in {self._workspace.path}; train it first"
            )
        path, manifest = self.history(name).latest()
        folder = Folder(self._workspace.spark, path)

        def read_table(table: str, schema: str) -> DataFrame:
            return folder.spark.read.schema(schema).parquet(folder.path_of(table))

        features = FEATURE_SETS[manifest["feature_set"]]
        zones = (
            BusyZones(read_table("zones", BUSY_ZONES_SCHEMA))
            if folder.has("zones")
            else None
        )
        if "slopes" in manifest:
            model_params = (
                manifest["row_count"],
                manifest["intercept"],
                manifest["slopes"],
            )
            regressor = LinearModel(
                features, *model_params, read_table("effects", EFFECTS_SCHEMA)
            )
        else:
            regressor = BoostedTrees.from_json(folder.read_json("trees.json"))
        preparation = Preparation(features, manifest["fill_values"], zones)
        return DurationModel(preparation, regressor, manifest["origin"])

    def load_served(self) -> dict[str, DurationModel]:
        return {name: self.load(name) for name in SERVED_MODELS}


def score(
    trips_df: DataFrame,
    models: Mapping[str, DurationModel],
    external_lookups: Sequence[Lookup] = (),
    output_features: Sequence[str] = (),
) -> DataFrame:
    """Return the raw or processed trips unchanged, plus one prediction column per model.

    Consecutive models whose preprocessing was fitted on the same data share one feature derivation.
    ``output_features`` lists derived features to include, replacing input columns of the same name.
    """

    def get_training_key(prediction_col: str) -> Any:
        return models[prediction_col].origin.get("training_key", prediction_col)

    scored_df = trips_df
    for _, group in groupby(models, key=get_training_key):
        prediction_cols = list(group)
        passthrough = F.struct(
            *(name for name in scored_df.columns if name not in output_features)
        )
        processed_df = process_trips(scored_df.withColumn("_trip", passthrough))
        features_df = models[prediction_cols[0]].preparation.apply(
            processed_df, external_lookups
        )
        for prediction_col in prediction_cols:
            features_df = models[prediction_col].regressor.predict(
                features_df, prediction_col
            )
        scored_df = features_df.select("_trip.*", *output_features, *prediction_cols)
    return scored_df
