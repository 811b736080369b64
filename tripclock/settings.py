"""Tunable job parameters and TOML configuration loading."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass

from tripclock.schema import BOOSTED_MODEL, SERVED_MODELS

HUBER = "huber"
SQUARED = "squared_error"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the gradient-boosted tree model.

    Numeric features are discretized into ``bins`` equal-frequency bins, with extra bins where
    values are sparse. Categorical levels are never merged.
    """

    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 4
    loss: str = HUBER
    huber_quantile: float = 0.9
    progress_every: int = 25
    bins: int = 512

    def __post_init__(self) -> None:
        if self.loss not in (HUBER, SQUARED):
            raise ValueError(
                f"loss must be {HUBER!r} or {SQUARED!r}, not {self.loss!r}"
            )
        if not 1 <= self.max_depth <= 8:
            raise ValueError("max_depth must be between 1 and 8")
        if self.bins < 2:
            raise ValueError("bins must be at least 2")
        if not 0 < self.huber_quantile <= 1:
            raise ValueError("huber_quantile must lie above 0 and not above 1")
        if min(self.trees, self.progress_every) < 1 or self.learning_rate <= 0:
            raise ValueError("trees, progress_every and learning_rate must be positive")


@dataclass(frozen=True)
class Settings:
    """Parameters shared by cleaning, training, serving and monitoring."""

    seed: int = 42
    holdout_share: float = 0.2
    busy_zone_quantile: float = 0.9
    drift_ratio: float = 1.5
    default_model: str = BOOSTED_MODEL
    track_runs: bool = True
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        if not 0 < self.holdout_share < 1:
            raise ValueError("holdout_share must lie strictly between 0 and 1")
        if self.default_model not in SERVED_MODELS:
            raise ValueError(f"default_model must be one of {SERVED_MODELS}")


DEFAULTS = Settings()


@dataclass(frozen=True)
class Configuration:
    """Input directory, output directory and settings for a run."""

    data_dir: str | None = None
    out_dir: str | None = None
    settings: Settings = DEFAULTS

    @classmethod
    def from_toml(cls, path: str) -> Configuration:
        """Read the ``[paths]``, ``[settings]`` and ``[boosting]`` sections; all are optional."""
        with open(path, "rb") as file:
            sections = tomllib.load(file)
        unknown_sections = sorted(sections.keys() - {"paths", "settings", "boosting"})
        if unknown_sections:
            raise ValueError(f"Unknown sections in {path}: {unknown_sections}")
        boosting = BoostingSettings(**sections.get("boosting", {}))
        settings = Settings(**sections.get("settings", {}), boosting=boosting)
        return cls(**sections.get("paths", {}), settings=settings)
