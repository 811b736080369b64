"""Single-pass computation of means and cross-products for all column pairs.

With 22 columns, ``corr`` needs 231 aggregates and over a thousand buffer fields, too many for
whole-stage codegen. One matrix product per Arrow batch gives the same results.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.operators.tasks import merge_summaries, register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Moments:
    """Pairwise summary statistics, stored as square matrices.

    Entry [i, j] describes column i over the rows where both i and j are non-null. ``squares`` and
    ``products`` hold the sums of squares and cross-products of the deviations from ``means``.
    """

    weights: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> Moments:
        initial_values = (0.0, 0.0, 0.0, 0.0, np.inf, -np.inf)
        return cls(
            *(np.full((num_columns, num_columns), value) for value in initial_values)
        )

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> Moments:
        """Compute moments of a (columns, rows) array whose records share one missingness pattern."""
        present = ~np.isnan(values[:, 0])
        pair_mask = np.outer(present, present)
        means = values @ weights / weights.sum()
        deviations = np.nan_to_num(values - means[:, None], copy=False)
        products = (deviations * weights) @ deviations.T
        return cls(
            np.where(pair_mask, weights.sum(), 0.0),
            np.where(pair_mask, means[:, None], 0.0),
            np.where(pair_mask, products.diagonal()[:, None], 0.0),
            products,
            np.where(pair_mask, values.min(axis=1)[:, None], np.inf),
            np.where(pair_mask, values.max(axis=1)[:, None], -np.inf),
        )

    def merge(self, other: Moments) -> Moments:
        """Merge two summaries without catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
        weights = self.weights + other.weights
        weight_ratio = np.divide(
            other.weights, weights, out=np.zeros_like(weights), where=weights > 0
        )
        delta = other.means - self.means
        return Moments(
            weights,
            self.means + delta * weight_ratio,
            self.squares + other.squares + self.weights * weight_ratio * delta * delta,
            self.products
            + other.products
            + self.weights * weight_ratio * delta * delta.T,
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation, or None if either column is constant on shared rows."""
        if not (
            self.lows[i, j] < self.highs[i, j] and self.lows[j, i] < self.highs[j, i]
        ):
            return None
        denominator = np.sqrt(self.squares[i, j]) * np.sqrt(self.squares[j, i])
        return (
            float(np.clip(self.products[i, j] / denominator, -1, 1))
            if 0 < denominator < np.inf
            else None
        )


def pairwise_moments(
    frame: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Moments:
    """Compute pairwise moments of finite-or-null columns, with an optional ``weight`` column."""
    num_columns = len(columns)

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = Moments.empty(num_columns)
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            for group in _group_by_missing_pattern(values):
                acc = acc.merge(Moments.of(group[:-1], group[-1]))
        yield pa.record_batch({"moments": [pickle.dumps(vars(acc))]})

    inputs = [F.col(name) for name in columns] + [F.col(weight) if weight else F.lit(1)]
    numeric_df = frame.select(
        *(c.cast("double").alias(f"c{i}") for i, c in enumerate(inputs))
    )
    partials_rdd = numeric_df.mapInArrow(summarise_partition, "moments binary").rdd
    if not partials_rdd.getNumPartitions():
        return Moments.empty(num_columns)
    summaries_rdd = partials_rdd.map(lambda row: pickle.loads(row.moments))
    return Moments(
        **merge_summaries(
            summaries_rdd, lambda a, b: vars(Moments(**a).merge(Moments(**b)))
        )
    )


def _group_by_missing_pattern(values: np.ndarray) -> Iterator[np.ndarray]:
    while values.shape[1]:
        missing = np.isnan(values)
        same_pattern = (missing == missing[:, :1]).all(axis=0)
        yield values if same_pattern.all() else values[:, same_pattern]
        values = values[:, ~same_pattern]
