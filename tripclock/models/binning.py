"""Bin numeric features for boosted trees. No sampling is used, so the bins are deterministic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.operators.quantiles import Distribution, column_distributions

_MIN_SLICE_TO_SPLIT = 32
_TAIL_BINS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Bins:
    """Bin edges for each numeric feature, and the names of the unbinned categorical features."""

    edges: dict[str, list[float]]
    texts: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        n_bins: int,
    ) -> Bins:
        """Fit ``n_bins`` equal-frequency bins per numeric column, plus finer bins where sparse."""

        def find_oversized_slices(distribution: Distribution) -> list[int]:
            max_rows = max(distribution.count / n_bins, _MIN_SLICE_TO_SPLIT)
            return np.flatnonzero(distribution.rows > max_rows).tolist()

        distributions = column_distributions(
            df, numeric_cols, find_oversized_slices, slices_per_doubling=n_bins
        )
        edges = {
            name: _compute_bin_edges(dist, n_bins)
            for name, dist in distributions.items()
        }
        return cls(edges, list(categorical_cols))

    @property
    def features(self) -> list[str]:
        return [*self.edges, *self.texts]

    @property
    def edge_arrays(self) -> list[np.ndarray]:
        return list(map(np.array, self.edges.values()))

    def inputs(self) -> list[Column]:
        """Return the input columns for ``blocks.encode``."""
        hashed_cols = [F.xxhash64(name).alias(name) for name in self.texts]
        return [F.col(name).cast("double") for name in self.edges] + hashed_cols


def _compute_bin_edges(distribution: Distribution, n_bins: int) -> list[float]:
    midpoints = distribution.highs[:-1] / 2 + distribution.lows[1:] / 2
    if len(midpoints) < n_bins:
        return midpoints.tolist()
    # Cap each count at the size of one bin, so a very frequent value cannot consume several bins.
    cum_counts = np.minimum(distribution.rows, distribution.count / n_bins).cumsum()
    quantile_ranks = np.arange(1, n_bins) * (cum_counts[-1] / n_bins)
    # Bins shrink to single rows in both tails, and equal-width edges limit the range of any bin.
    tail_ranks = np.exp2(
        np.arange(0, np.log2(quantile_ranks[0]) + 2, 1 / _TAIL_BINS_PER_DOUBLING)
    )
    by_rank = np.searchsorted(
        cum_counts,
        np.concatenate([quantile_ranks, tail_ranks, cum_counts[-1] - tail_ranks]),
    )
    fractions = np.linspace(0, 1, n_bins // 4)
    by_value = np.searchsorted(
        midpoints, midpoints[0] * (1 - fractions) + midpoints[-1] * fractions
    )
    return midpoints[
        np.unique(np.concatenate([by_rank, by_value]).clip(max=len(midpoints) - 1))
    ].tolist()
