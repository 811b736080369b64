"""Aggregation queries run over the training rows in a boosting pass.

``measure`` aggregates a block into one summary per part: sorted keys and columns of statistics.
Summaries of the same part merge in any order, and ``conclude`` computes the result from the total.
A block's cached residuals lag by a few ``pending_trees``, which are applied before aggregating.
"""

from collections.abc import Callable, Sequence

import numpy as np

from tripclock.models.blocks import (
    NO_SPLIT,
    VALUE_BITS,
    Block,
    find_leaf_indices,
    select,
    chunk_slices,
    update_residuals,
)
from tripclock.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Summary = Sequence[np.ndarray]

# Residuals are first binned by sign and leading bits: 64 bins per power of two, covering eleven
# powers below their typical magnitude and five above. Out-of-range values go into the end bins.
_LEADING_BITS = 18
_SLICES_PER_SIGN = 1024
_SLICES_BELOW_USUAL = 704

# Refining a bin splits it into this many sub-bins, indexed by the low bits of their keys.
_PIECES_PER_CUT, _PIECE_BITS = 2**16, 17

# Maximum total number of histogram keys cached from one tree level for the next.
_MOST_KEPT_KEYS = 2**21


def merge(summaries: Sequence[Summary]) -> Summary:
    return (
        summaries[0]
        if len(summaries) == 1
        else _aggregate_by_key(*map(np.concatenate, zip(*summaries)))
    )


def _aggregate_by_key(keys: np.ndarray, *columns: np.ndarray) -> Summary:
    """Aggregate the count and sum columns by key, followed by the min and max columns if given."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    reducers = (np.add, np.add, np.minimum, np.maximum)
    return [
        keys[order[starts]],
        *(f.reduceat(c[order], starts) for f, c in zip(reducers, columns)),
    ]


def can_cache_histogram(histogram: Summary, num_leaves: int) -> bool:
    """Return whether the histogram fits the per-leaf cache budget for a level with ``num_leaves``."""
    return len(histogram[0]) * num_leaves <= _MOST_KEPT_KEYS


def subtract_histogram(parent: Summary, child: Summary) -> Summary:
    """Return the histogram of the rows that are in ``parent`` but not in ``child``."""
    keys = parent[0]
    counts = parent[1].copy()
    sums = parent[2].copy()
    indices = keys.searchsorted(child[0])
    counts[indices] -= child[1]
    sums[indices] -= child[2]
    return _drop_empty_bins(keys, counts, sums)


def smaller_side(histogram: Summary, split: Sequence[int]) -> int:
    """Return 1 if the split's right child has fewer rows than its left child, otherwise 0."""
    keys, counts, _ = histogram
    first_feature_end, start, end = keys.searchsorted(
        (1 << VALUE_BITS, split[0], split[1] + 1)
    )
    return int(2 * counts[start:end].sum() < counts[:first_feature_end].sum())


def _drop_empty_bins(keys: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> Summary:
    non_empty = np.flatnonzero(counts > 0)
    return [keys[non_empty], counts[non_empty], sums[non_empty]]


def _totals(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, values)
    return totals


def _build_histograms(
    block: Block,
    part_ids: np.ndarray,
    num_parts: int,
    gradient_fn: Callable[[slice], np.ndarray],
    steps: int,
) -> list[Summary]:
    """Build a histogram of keys, row counts and gradient sums for each part of the block."""
    by_code = _aggregate_by_code(block, part_ids, num_parts, gradient_fn, steps)
    by_key = []
    for column, keys, code_to_bin in block[0]:
        stats = by_code[column]
        if code_to_bin is not None:
            indices = np.add.outer(
                np.arange(num_parts) * len(keys), code_to_bin
            ).ravel()
            stats = [_totals(indices, stat, num_parts * len(keys)) for stat in stats]
        by_key.append([stat.reshape(num_parts, -1) for stat in stats])
    keys = np.concatenate([keys for _, keys, _ in block[0]])
    return [
        _drop_empty_bins(keys, *stats) for stats in zip(*map(np.hstack, zip(*by_key)))
    ]


def _aggregate_by_code(
    block: Block,
    part_ids: np.ndarray,
    num_parts: int,
    gradient_fn: Callable[[slice], np.ndarray],
    steps: int,
) -> list[np.ndarray]:
    """Compute row counts and gradient sums by part and code for each column.

    Each row is encoded as the complex number 1 + i * gradient, so one addition updates both values.
    The accumulator is flushed to integers before a sum can exceed a double's 53 bits of precision.
    """
    features, codes = block
    sizes = {
        column: len(keys if code_to_bin is None else code_to_bin)
        for column, keys, code_to_bin in features
    }
    end_offsets = np.cumsum([num_parts * sizes[column] for column in range(len(codes))])
    acc = np.zeros(end_offsets[-1], complex)
    totals = np.zeros(2 * end_offsets[-1], np.int64)
    tables = np.split(acc, end_offsets[:-1])
    chunks = chunk_slices(len(part_ids))
    if num_parts > 1:
        strides = [
            np.min_scalar_type(len(table)).type(len(table) // num_parts)
            for table in tables
        ]
        codes = [part_ids * stride + column for stride, column in zip(strides, codes)]
    increments = np.ones(chunks[0].stop if chunks else 0, complex)
    last_flush = 0
    for chunk in chunks:
        if (chunk.stop - last_flush) * steps > 2**53:
            totals += acc.view(np.float64).astype(np.int64)
            acc[:], last_flush = 0, chunk.start
        increments = increments[: len(part_ids) - chunk.start]
        increments.imag = gradient_fn(chunk)
        for table, indices in zip(tables, codes):
            np.add.at(table, indices[chunk].astype(np.intp), increments)
    totals += acc.view(np.float64).astype(np.int64)
    return np.split(totals.reshape(-1, 2).T, end_offsets[:-1], axis=1)


class BestSplitsQuery:
    """Finds the split that most reduces the squared error for each of the given ``leaves``.

    Gradients are residuals clipped at ``limit`` and quantised to ``steps`` integer steps per sign.
    Integer sums are exact, so the result is independent of row order and partitioning.
    """

    def __init__(
        self,
        splits: list,
        leaves: list[int],
        limit: float,
        steps: int,
        numeric_features: int,
    ):
        self.splits = splits
        self.leaves = leaves
        self.limit = limit
        self.steps = steps
        self.numeric_features = numeric_features

    @property
    def parts(self) -> int:
        return len(self.leaves)

    def measure(
        self, block: Block, residuals: np.ndarray, pending_trees: list
    ) -> list[Summary]:
        part_ids = leaf_ids = find_leaf_indices(block, self.splits)
        if self.parts <= len(self.splits):
            is_selected = np.zeros(len(leaf_ids), bool)
            for leaf in self.leaves:
                is_selected |= leaf_ids == leaf
            indices = np.flatnonzero(is_selected)
            block, residuals, leaf_ids = (
                select(block, indices),
                residuals.take(indices),
                leaf_ids.take(indices),
            )
            part_ids = np.zeros_like(leaf_ids)
            for leaf in self.leaves[1:]:
                part_ids += (leaf_ids >= leaf).view(np.uint8)
        residuals = update_residuals(block, residuals, pending_trees)

        def compute_gradients(chunk: slice) -> np.ndarray:
            scaled = residuals[chunk].clip(-self.limit, self.limit)
            scaled /= self.limit or 1
            scaled *= self.steps
            return np.rint(scaled, out=scaled)

        return _build_histograms(
            block, part_ids, self.parts, compute_gradients, self.steps
        )

    def conclude(self, summary: Summary) -> tuple[list[int], float, Summary | None]:
        """Return the best split, its gain and the histogram (None if too large to cache)."""
        return *self._best(summary), (
            summary if can_cache_histogram(summary, len(self.splits) + 1) else None
        )

    def _best(self, summary: Summary) -> tuple[list[int], float]:
        """Find the best split. Numeric bins up to a threshold, or one categorical level, go right."""
        keys, counts, sums = summary
        first_feature_end, numeric_end = keys.searchsorted(
            (1 << VALUE_BITS, self.numeric_features << VALUE_BITS)
        )
        feature_indices = keys[:numeric_end] >> VALUE_BITS

        def compute_split_totals(column: np.ndarray) -> tuple[np.ndarray, float]:
            right = column.astype(np.float64)
            total = column[:first_feature_end].sum()
            right[:numeric_end] = (
                column[:numeric_end].cumsum() - feature_indices * total
            )
            return right, float(total)

        (right_count, total_count), (right_sum, total_sum) = compute_split_totals(
            counts
        ), compute_split_totals(sums)
        scaled_diff = right_sum * total_count - total_sum * right_count
        gains = (
            scaled_diff
            * scaled_diff
            / np.maximum(right_count * (total_count - right_count) * total_count, 1)
        )
        if not gains.any():
            return NO_SPLIT, 0.0
        best_index = gains.argmax()
        low = high = int(keys[best_index])
        if best_index < numeric_end:
            low = low >> VALUE_BITS << VALUE_BITS
            high = (high + int(keys[best_index + 1]) - 1) // 2
        step_size = self.limit / self.steps
        return [low, high], float(gains[best_index]) * step_size * step_size


class ResidualBinsQuery:
    """Aggregates each leaf's residuals into ordered bins of (leaf, count, sum, min, max).

    Bins are narrow around ``usual``, the typical residual magnitude; this only saves refinements.
    ``cut`` lists bins to refine by leaf, min and max; if given, the result holds their sub-bins.
    """

    parts = 1

    def __init__(self, splits: list, usual: float, cut: Sequence[np.ndarray] = ()):
        self.splits = splits
        self.usual = usual
        self.cut = cut

    def measure(
        self, block: Block, residuals: np.ndarray, pending_trees: list
    ) -> list[Summary]:
        leaf_ids = find_leaf_indices(block, self.splits)
        residuals = update_residuals(block, residuals, pending_trees)
        num_bins = (len(self.splits) + 1) * 2 * _SLICES_PER_SIGN
        return [
            (self._finer if self.cut else self._first)(leaf_ids, residuals, num_bins)
        ]

    def _slice_keys(self, leaf_ids: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        shift = 64 - _LEADING_BITS
        magnitude_mask = 2 ** (_LEADING_BITS - 1) - 1
        keys = (residuals.view(np.int64) >> shift).astype(np.int32)
        keys &= magnitude_mask
        keys -= (
            int(np.float64(self.usual or 1).view(np.int64)) >> shift
        ) - _SLICES_BELOW_USUAL
        keys = keys.clip(0, _SLICES_PER_SIGN - 1)
        keys += (leaf_ids.astype(np.uint16) * 2 + (residuals < 0)) * np.int32(
            _SLICES_PER_SIGN
        )
        return keys.astype(np.intp)

    def _first(
        self, leaf_ids: np.ndarray, residuals: np.ndarray, num_bins: int
    ) -> Summary:
        # An unpickled array has its own copy of the dtype, which makes ufunc.at ten times slower.
        residuals = residuals.view(np.float64)
        totals = np.zeros(num_bins, complex)
        mins = np.full(num_bins, np.inf)
        maxs = np.full(num_bins, -np.inf)
        for chunk in chunk_slices(len(leaf_ids)):
            keys = self._slice_keys(leaf_ids[chunk], residuals[chunk])
            np.add.at(totals, keys, residuals[chunk] + 1j)
            np.minimum.at(mins, keys, residuals[chunk])
            np.maximum.at(maxs, keys, residuals[chunk])
        non_empty = np.flatnonzero(totals.imag > 0)
        return [
            non_empty,
            totals.imag[non_empty].astype(np.int64),
            totals.real[non_empty],
            mins[non_empty],
            maxs[non_empty],
        ]

    def _finer(
        self, leaf_ids: np.ndarray, residuals: np.ndarray, num_bins: int
    ) -> Summary:
        bin_leaves, mins, maxs = self.cut
        needs_refinement = np.zeros(num_bins, bool)
        is_candidate = np.empty(len(leaf_ids), bool)
        needs_refinement[self._slice_keys(bin_leaves, mins)] = True
        for chunk in chunk_slices(len(leaf_ids)):
            is_candidate[chunk] = needs_refinement.take(
                self._slice_keys(leaf_ids[chunk], residuals[chunk])
            )
        candidates = np.flatnonzero(is_candidate)
        leaf_ids = leaf_ids[candidates]
        residuals = residuals[candidates]
        # Complex numbers sort by their real part first, which here is the leaf index.
        indices = np.searchsorted(
            (bin_leaves + 1j * maxs)[:-1], leaf_ids + 1j * residuals
        )
        in_bin = (
            (bin_leaves[indices] == leaf_ids)
            & (mins[indices] <= residuals)
            & (residuals <= maxs[indices])
        )
        bin_ids = indices[in_bin]
        residuals = residuals[in_bin]
        sub_bins = (
            (residuals - mins[bin_ids]) / (maxs - mins)[bin_ids] * _PIECES_PER_CUT
        )
        keys = (bin_ids << _PIECE_BITS) + sub_bins.astype(np.int64)
        return _aggregate_by_key(
            keys, np.ones_like(keys), residuals, residuals, residuals
        )

    def conclude(self, summary: Summary) -> Summary:
        keys, *stats = summary
        bin_leaves = (
            self.cut[0][keys >> _PIECE_BITS]
            if self.cut
            else keys // (2 * _SLICES_PER_SIGN)
        )
        return [bin_leaves, *stats]


TreeQuery = BestSplitsQuery | ResidualBinsQuery
