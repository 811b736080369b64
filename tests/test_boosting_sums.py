"""Tests for the numerical correctness of boosting passes, using synthetic blocks."""

import numpy as np
import pyarrow as pa
import pytest

from tripclock.models.blocks import encode
from tripclock.models.questions import BestSplitsQuery, ResidualBinsQuery
from tripclock.models.trees import add_trees


def make_two_bin_block(num_rows):
    return encode([pa.array(np.arange(num_rows) % 2.0)], [np.array([0.5])])


def test_wide_range_residuals_fit_bounded_bin_count_without_sorting(monkeypatch):
    residuals = np.outer([-1, 1], np.logspace(-200, 200, 10_000)).ravel()
    block = make_two_bin_block(20_000)
    query = ResidualBinsQuery([], 1.0)
    with monkeypatch.context() as patched:
        patched.setattr(
            np, "argsort", lambda *_, **__: pytest.fail("The rows were sorted")
        )
        ((_, counts, _, lows, highs),) = query.measure(block, residuals, [])
    assert len(counts) <= 2048 and counts.sum() == 20_000
    expected = [
        ((low <= residuals) & (residuals <= high)).sum()
        for low, high in zip(lows, highs)
    ]
    assert counts.tolist() == expected


def test_leaf_values_are_exact_for_outlier_residuals():
    rng = np.random.default_rng(1)
    is_outlier = np.arange(5000) < 101
    block = encode([pa.array(is_outlier * 1.0)], [np.array([0.5])])
    residuals = np.where(
        is_outlier, 1e6 * rng.lognormal(size=5000), rng.normal(size=5000)
    )
    trees, result = [], None
    tree_builder = add_trees(trees, 1, 1, 1.0, 0.9, 2**36, 1)
    with pytest.raises(StopIteration):
        while query := tree_builder.send(result):
            result = list(map(query.conclude, query.measure(block, residuals, trees)))
    delta = np.quantile(abs(residuals), 0.9)
    for value, leaf in zip(
        trees[0]["values"], (residuals[is_outlier], residuals[~is_outlier]), strict=True
    ):
        median = np.median(leaf)
        assert value == pytest.approx(
            median + (leaf - median).clip(-delta, delta).mean(), abs=1e-8
        )


def test_gradient_sums_are_exact_beyond_double_precision():
    num_rows, steps = 2**19 + 6, 2**36
    residuals = np.full(num_rows, 1 - 1 / steps)
    ((_, counts, sums),) = BestSplitsQuery([], [0], 1.0, steps, 1).measure(
        make_two_bin_block(num_rows), residuals, []
    )
    assert counts.tolist() == [num_rows // 2] * 2
    assert sums.tolist() == [num_rows // 2 * (steps - 1)] * 2
