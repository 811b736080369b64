"""Friedman's gradient boosting algorithm, written as generators that yield aggregation queries.

Each tree is fitted to the residuals of all previous trees. The Huber threshold and the leaf medians
are exact: any residual bin that could contain one is refined until it has one distinct value.
"""

import math
from collections.abc import Callable, Generator, Sequence
from functools import partial

import numpy as np

from tripclock.models.questions import (
    BestSplitsQuery,
    TreeQuery,
    ResidualBinsQuery,
    can_cache_histogram,
    smaller_side,
    subtract_histogram,
)
from tripclock.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Means are rounded to this many bits relative to the threshold, to mask summation order effects.
_MEAN_BITS = 30


def add_trees(
    trees: list[dict],
    until: int,
    depth: int,
    learning_rate: float,
    huber_quantile: float | None,
    gradient_steps: int,
    numeric_features: int,
) -> Generator[TreeQuery, list, None]:
    """Extend ``trees`` in place, yielding each query and receiving one result per query part.

    A tree has ``splits``, their ``gains``, leaf ``values``, and the ``limit`` on the next tree's
    gradients. Under squared loss, which has no quantile, that is the largest absolute residual.
    """
    if trees:
        limit = trees[-1]["limit"]
    else:
        _, limit = yield from _fit_leaf_values([], 0.0, 0.0, huber_quantile)
    while len(trees) < until:
        make_query = partial(
            BestSplitsQuery,
            limit=limit,
            steps=gradient_steps,
            numeric_features=numeric_features,
        )
        splits, gains = yield from _choose_splits(depth, make_query)
        values, limit = yield from _fit_leaf_values(
            splits, limit, learning_rate, huber_quantile
        )
        trees.append(
            {"splits": splits, "gains": gains, "values": values, "limit": limit}
        )


def _choose_splits(
    depth: int, make_query: Callable[[list, list[int]], BestSplitsQuery]
) -> Generator[TreeQuery, list, tuple[list, list[float]]]:
    """Find a tree's splits and their gains, level by level.

    If a parent's histogram is cached, only its smaller child is aggregated. The sibling's histogram
    is derived exactly by subtraction.
    """
    splits, gains, parent_hists = [], [], {}
    for level in range(depth):
        query = make_query(
            list(splits), [leaf for leaf in range(2**level) if leaf not in parent_hists]
        )
        results = dict(zip(query.leaves, (yield query), strict=True))
        for leaf, parent_hist in parent_hists.items():
            results[leaf] = query.conclude(
                subtract_histogram(parent_hist, results[leaf ^ 1][2])
            )
        parent_hists = {}
        for leaf, (split, gain, histogram) in sorted(results.items()):
            splits.append(split)
            gains.append(gain)
            if histogram and can_cache_histogram(histogram, 2 ** (level + 1)):
                parent_hists[2 * leaf + 1 - smaller_side(histogram, split)] = histogram
    return splits, gains


def _fit_leaf_values(
    splits: list, limit: float, learning_rate: float, huber_quantile: float | None
) -> Generator[TreeQuery, list, tuple[list[float], float]]:
    """Compute the leaf values, then the next tree's gradient limit from the updated residuals."""
    (columns,) = yield ResidualBinsQuery(splits, limit)
    threshold = math.inf if huber_quantile is None else limit
    resolution = math.ldexp(1, max(math.frexp(limit)[1] - _MEAN_BITS, -1000))
    while True:
        bins = _BinnedResiduals(columns)
        steps, refine_for_steps = bins.leaf_steps(
            len(splits) + 1, threshold, resolution
        )
        values = steps * learning_rate
        next_limit, refine_for_limit = bins.size_quantile(values, huber_quantile or 1.0)
        to_refine = (refine_for_steps | refine_for_limit) & (bins.lows < bins.highs)
        if not to_refine.any():
            return values.tolist(), next_limit
        (refined,) = yield ResidualBinsQuery(
            splits,
            limit,
            [bins.leaves[to_refine], bins.lows[to_refine], bins.highs[to_refine]],
        )
        columns = [
            np.concatenate([old[~to_refine], new])
            for old, new in zip(bins.columns, refined)
        ]


class _BinnedResiduals:
    """Estimates statistics from binned residuals, flagging bins that could make them inexact."""

    def __init__(self, columns: Sequence[np.ndarray]):
        order = np.lexsort((columns[3], columns[0]))
        self.columns = [column[order] for column in columns]
        self.leaves, self.rows, self.sums, self.lows, self.highs = self.columns

    def leaf_steps(
        self, n_leaves: int, threshold: float, resolution: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate each leaf's median residual plus the mean of the clipped deviations from it."""
        counts = np.bincount(self.leaves, self.rows, n_leaves)
        medians = np.zeros(n_leaves)
        to_refine = np.zeros(len(self.rows), bool)
        if threshold < math.inf:
            ranks = (counts.cumsum() - counts + [(counts - 1) // 2, counts // 2]) * (
                counts > 0
            )
            median_bins = self.rows.cumsum().searchsorted(ranks, side="right")
            lower, upper = (
                (bounds[median_bins] / 2).sum(axis=0)
                for bounds in (self.lows, self.highs)
            )
            medians, to_refine[median_bins] = (lower / 2 + upper / 2) * (
                counts > 0
            ), True
            lower = lower[self.leaves]
            upper = upper[self.leaves]
            for offset in (-threshold, threshold):
                to_refine |= (self.highs >= lower + offset) & (
                    self.lows <= upper + offset
                )
        means = (self.sums / self.rows).clip(self.lows, self.highs)
        deviations = (means - medians[self.leaves]).clip(-threshold, threshold)
        mean_deviations = np.bincount(
            self.leaves, deviations * (self.rows / counts[self.leaves]), n_leaves
        )
        return medians + np.rint(mean_deviations / resolution) * resolution, to_refine

    def size_quantile(
        self, leaf_values: np.ndarray, q: float
    ) -> tuple[float, np.ndarray]:
        """Estimate a quantile of the absolute residuals after subtracting ``leaf_values``."""
        lows = self.lows - leaf_values[self.leaves]
        highs = self.highs - leaf_values[self.leaves]
        min_abs = np.maximum(lows, -highs).clip(min=0)
        max_abs = np.maximum(-lows, highs)
        position = q * (int(self.rows.sum()) - 1)

        def value_at_rank(bounds: np.ndarray, rank: int) -> float:
            order = np.argsort(bounds)
            return float(
                bounds[
                    order[self.rows[order].cumsum().searchsorted(rank, side="right")]
                ]
            )

        lower = value_at_rank(min_abs, math.floor(position))
        upper = value_at_rank(max_abs, math.ceil(position))
        if q == 1:
            return upper, np.zeros(len(lows), bool)
        return lower + (upper - lower) * (position % 1), (max_abs >= lower) & (
            min_abs <= upper
        )
