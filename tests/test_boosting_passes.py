"""Tests for boosting pass optimisations, which must not change training results."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle

from tripclock.models.blocks import (
    VALUE_BITS,
    bundle_features,
    find_leaf_indices,
    encode,
)
from tripclock.models.boosting import BoostedTrees, grow
from tripclock.models.feature_sets import FeatureSet
from tripclock.models.passes import SUMMARY_LIMIT_KEY, choose_task_count
from tripclock.models.questions import BestSplitsQuery
from tripclock.models.trees import add_trees
from tripclock.operators.tasks import prepacked
from tripclock.schema import TARGET
from tripclock.session import temporary_options
from tripclock.settings import BoostingSettings


@pytest.fixture(scope="module")
def rows():
    """Return a synthetic block (day, weekday, month, distance, location) and its residuals."""
    rng, n = np.random.default_rng(7), 40_000
    day, km, location = (rng.integers(0, size, n) for size in (365, 700, 3000))
    numeric_cols = [day, day % 7, day // 31, km]
    block = encode(
        map(pa.array, [*numeric_cols, location]),
        [np.unique(x)[:-1] + 0.5 for x in numeric_cols],
    )
    return block, km + 300.0 * (day % 7 > 4) + 30 * (day // 31) + 20 * rng.standard_t(
        2, n
    )


def boost(block, residuals):
    """Train three trees and return them with the number of rows aggregated at each tree level."""
    trees, row_counts, result = [], [], None
    tree_builder = add_trees(trees, 3, 4, 0.5, 0.9, 2**36, 4)
    with pytest.raises(StopIteration):
        while query := tree_builder.send(result):
            if isinstance(query, BestSplitsQuery):
                row_counts.append(
                    np.isin(find_leaf_indices(block, query.splits), query.leaves).sum()
                )
            result = list(map(query.conclude, query.measure(block, residuals, trees)))
    return trees, np.reshape(row_counts, (3, 4))


def test_feature_bundling_does_not_change_trees(rows):
    block, residuals = rows
    assert len(bundle_features(block)[1]) == 3
    trees, _ = boost(bundle_features(block), residuals)
    assert trees == boost(block, residuals)[0]
    assert {1, 3} <= {low >> VALUE_BITS for tree in trees for low, _ in tree["splits"]}


def test_only_smaller_sibling_leaf_is_aggregated(rows, monkeypatch):
    trees, row_counts = boost(*rows)
    assert (row_counts[:, 0] == 40_000).all() and (row_counts[:, 1:] <= 20_000).all()
    monkeypatch.setattr("tripclock.models.questions._MOST_KEPT_KEYS", 0)
    full_scan_trees, row_counts = boost(*rows)
    assert (row_counts == 40_000).all() and full_scan_trees == trees


def test_small_summaries_of_many_rows_are_not_shuffled(spark, monkeypatch):
    df = spark.range(500_000).selectExpr(
        "double(id % 50) AS km", f"double(id % 990) {TARGET}"
    )
    ensemble = BoostedTrees.begin(
        df, FeatureSet("toy", ["km"]), BoostingSettings(trees=1)
    )
    monkeypatch.setattr(
        RDD, "partitionBy", lambda *_: pytest.fail("A pass was shuffled")
    )
    grow(df, [ensemble])
    assert ensemble.is_finished


def test_oversized_pass_retries_are_bounded_for_mixed_depth_ensembles(
    spark, monkeypatch
):
    df = spark.range(500).selectExpr(
        "double(id % 50) AS km", f"double(id % 99) {TARGET}"
    )
    base = BoostedTrees.begin(df, FeatureSet("toy", ["km"]), BoostingSettings())
    ensembles = [
        base.begin_again(BoostingSettings(trees=5, max_depth=n)) for n in (1, 2, 3)
    ]
    limit_exceeded, original_collect = [], RDD.collect

    def collect_spy(rdd):
        results = original_collect(rdd)
        limit_exceeded.append(None in results)
        return results

    monkeypatch.setattr(RDD, "collect", collect_spy)
    with temporary_options(spark, {SUMMARY_LIMIT_KEY: "0"}):
        grow(df, ensembles)
    assert (
        all(ensemble.is_finished for ensemble in ensembles)
        and 1 <= sum(limit_exceeded) <= 4
    )


def test_task_count_aligns_with_cores_and_scales_with_ensemble_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert choose_task_count(spark, cores * 6_000_000, 1) == 2 * cores
    assert choose_task_count(spark, 2**18, 1) == 1
    assert choose_task_count(spark, 2**18, 2 * cores) == cores


def test_prepacked_code_is_pickled_only_once(monkeypatch):
    packed = prepacked(BestSplitsQuery)
    dumps = cloudpickle.dumps
    monkeypatch.setattr(cloudpickle, "dumps", lambda _: pytest.fail("Pickled again"))
    assert prepacked(BestSplitsQuery) is packed
    assert (
        pickle.loads(dumps(packed))([], [0], 1.0, 8, 1).parts
        == packed([], [0], 1.0, 8, 1).parts
    )
