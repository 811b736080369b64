"""Gradient-boosted regression trees with Huber or squared loss (Friedman, 2001).

MLlib's boosting has no Huber loss and cannot resume training, so trees are grown here from sparse
histograms that Spark aggregates over the cached training rows. Each tree takes one pass per level,
plus about two for its leaf values. Every category is a split candidate; numeric features are binned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.models.binning import Bins
from tripclock.models.blocks import VALUE_BITS, encode, update_residuals
from tripclock.models.feature_sets import FeatureSet
from tripclock.models.passes import Growth, TrainingRows, choose_task_count
from tripclock.models.trees import add_trees
from tripclock.operators.quantiles import column_quantiles
from tripclock.schema import TARGET
from tripclock.settings import HUBER, BoostingSettings

_MAX_GRADIENT_STEPS = 2**36


@dataclass
class BoostedTrees:
    """A boosted tree ensemble and the state needed to resume training."""

    settings: BoostingSettings
    bins: Bins
    fit_rows: int
    start: float
    trees: list[dict] = field(default_factory=list)

    @classmethod
    def begin(
        cls, train_df: DataFrame, features: FeatureSet, settings: BoostingSettings
    ) -> BoostedTrees:
        """Create an empty ensemble that predicts the median of the target."""
        target_stats = column_quantiles(train_df, [TARGET], [0.5])[TARGET]
        if not target_stats.count:
            raise ValueError("There is no row to fit the model on")
        bins = Bins.fit(train_df, features.numeric, features.categorical, settings.bins)
        return cls(settings, bins, target_stats.count, target_stats.quantile(0.5))

    def begin_again(self, settings: BoostingSettings) -> BoostedTrees:
        """Return a new empty ensemble for the same training data and bins."""
        return replace(self, settings=settings, trees=[])

    @property
    def is_finished(self) -> bool:
        return len(self.trees) >= self.settings.trees

    @property
    def growth(self) -> Growth:
        settings = self.settings
        # The sum of the quantized gradients over all rows must fit in 64 bits to stay exact.
        gradient_steps = min(_MAX_GRADIENT_STEPS, 2**62 >> self.fit_rows.bit_length())
        return self.trees, partial(
            add_trees,
            depth=settings.max_depth,
            learning_rate=settings.learning_rate,
            huber_quantile=settings.huber_quantile if settings.loss == HUBER else None,
            gradient_steps=gradient_steps,
            numeric_features=len(self.bins.edges),
        )

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        return df.withColumn(
            prediction_col, self.staged_predictions([len(self.trees)])[0]
        )

    def staged_predictions(self, tree_counts: Sequence[int]) -> Column:
        """Return an array of predictions from the first n trees, for each ascending count n."""
        edges = self.bins.edge_arrays
        base_score = self.start
        stages = [
            self.trees[start:end] for start, end in zip([0, *tree_counts], tree_counts)
        ]

        @F.arrow_udf("array<double>")
        def boosted_trees(*columns: pa.Array) -> pa.Array:
            block = encode(columns, edges)
            negated_scores = [np.full(len(columns[0]), -base_score)]
            for trees in stages:
                negated_scores.append(
                    update_residuals(block, negated_scores[-1], trees)
                )
            offsets = np.arange(len(columns[0]) + 1, dtype=np.int32) * len(stages)
            return pa.ListArray.from_arrays(
                offsets, -np.column_stack(negated_scores[1:]).ravel()
            )

        return boosted_trees(*self.bins.inputs())

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain (all 0 if there are no splits)."""
        gains = np.zeros(len(self.bins.features))
        for tree in self.trees:
            np.add.at(
                gains, [low >> VALUE_BITS for low, _ in tree["splits"]], tree["gains"]
            )
        return dict(zip(self.bins.features, (gains / (gains.sum() or 1)).tolist()))

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> BoostedTrees:
        nested_fields = {
            "settings": BoostingSettings(**data["settings"]),
            "bins": Bins(**data["bins"]),
        }
        return cls(**data | nested_fields)


def grow(
    rows: DataFrame,
    ensembles: Sequence[BoostedTrees],
    stop_after: int | None = None,
    after_pass: Callable[[], None] = lambda: None,
) -> None:
    """Train the ensembles until each is finished or has ``stop_after`` trees.

    They must be initialized on the same rows, because they share the encoded data and each pass.
    """
    first, tree_counts = ensembles[0], [
        ensemble.settings.trees for ensemble in ensembles
    ]
    if stop_after is not None:
        tree_counts = [min(count, stop_after) for count in tree_counts]
    input_df = rows.select(*first.bins.inputs(), F.col(TARGET).cast("double"))
    n_tasks = choose_task_count(rows.sparkSession, first.fit_rows, len(ensembles))
    training_rows = TrainingRows(input_df, n_tasks, first.bins.edge_arrays, first.start)
    training_rows.grow(
        [ensemble.growth for ensemble in ensembles], tree_counts, after_pass
    )
