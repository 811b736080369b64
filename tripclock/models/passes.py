"""Distributed execution of gradient boosting passes on Spark.

Encoded rows are checkpointed once and never reshuffled. Each pass runs the next query of every
ensemble in training. Summaries are tree-aggregated on the executors with bounded fan-in and only
final results are collected, unless all summaries fit in the byte limit set by ``SUMMARY_LIMIT_KEY``.
"""

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.models.blocks import (
    bundle_features,
    encode,
    coalesce_batches,
    update_residuals,
)
from tripclock.models.questions import TreeQuery, Summary, merge
from tripclock.operators.joins import HotKeys
from tripclock.operators.tasks import prepacked, register_pickle_by_value
from tripclock.session import ensure_checkpoint_dir

register_pickle_by_value(__name__)

MIN_TASK_ROWS_KEY = "spark.tripclock.boostingTaskRows"
SUMMARY_LIMIT_KEY = "spark.tripclock.boostingSummaryBytes"

_DEFAULTS = {MIN_TASK_ROWS_KEY: 2**18, SUMMARY_LIMIT_KEY: 2**26}
_MAX_TASK_ROWS = 4_000_000
_FAN_IN = 16
_PASSES_PER_REFRESH = 18
_REFRESHES_PER_CHECKPOINT = 12

_FEW_LEVELS, _PIECES_PER_TASK = 4096, 64

# With more tasks, a level just below the hot key threshold would skew its partition.
_MAX_TASKS_BY_LEVEL = 64

# PySpark compresses RDDs at its other storage levels, so every pass would have to decompress them.
_DESERIALISED_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Just under the upper limit of glibc's dynamic mmap threshold.
_REUSED_BYTES = 31 * 2**20

# An ensemble's list of trees, and the generator function that extends it to a given length.
Growth = tuple[list[dict], Callable[[list[dict], int], Generator]]


def choose_task_count(spark: SparkSession, rows: int, ensembles: int) -> int:
    """Choose a task count that amortises per-task overhead, in full waves above the core count."""
    cores = spark.sparkContext.defaultParallelism
    min_task_rows = min(_get_int_conf(spark, MIN_TASK_ROWS_KEY), _MAX_TASK_ROWS)
    waves = math.ceil(rows / (cores * _MAX_TASK_ROWS))
    return min(cores * waves, math.ceil(rows * ensembles / min_task_rows))


def repartition_training_rows(
    rows: DataFrame, num_tasks: int, categorical_cols: Sequence[str]
) -> DataFrame:
    """Repartition evenly, co-locating each rare level of the highest-cardinality feature.

    A rare level then appears in one task's histograms, so a pass returns it once instead of once
    per task. Frequent levels are salted to avoid skew.
    """
    if categorical_cols and 1 < num_tasks <= _MAX_TASKS_BY_LEVEL:
        cardinality, partition_col = max(
            zip(
                rows.agg(*map(F.approx_count_distinct, categorical_cols)).first(),
                categorical_cols,
            )
        )
        if cardinality > _FEW_LEVELS:
            hot_keys = HotKeys.find(rows, [partition_col])
            salting = replace(
                hot_keys, ways=[_PIECES_PER_TASK * num_tasks] * len(hot_keys.ways)
            )
            salted_df = salting.scatter(
                rows, by=[*rows.columns, F.spark_partition_id()]
            )
            return salted_df.repartition(num_tasks, partition_col, hot_keys.salt).drop(
                hot_keys.salt
            )
    return rows.repartition(num_tasks)


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


class TrainingRows:
    """Blocks of encoded rows and their residuals, kept in an RDD to avoid per-pass query planning."""

    def __init__(
        self,
        rows: DataFrame,
        num_tasks: int,
        bin_edges: Sequence[np.ndarray],
        start: float,
    ):
        """``rows`` must contain the input columns for ``encode``, followed by the target."""
        spark, self._tasks = rows.sparkSession, num_tasks
        partitioned_df = repartition_training_rows(
            rows, num_tasks, rows.columns[len(bin_edges) : -1]
        )
        self._bytes_per_task = _get_int_conf(spark, SUMMARY_LIMIT_KEY) // num_tasks
        # Query types from passes whose summaries were too large to collect directly.
        self._too_large: set[type] = set()

        def serialise_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in coalesce_batches(batches):
                inputs = (column.combine_chunks() for column in table.columns[:-1])
                residuals = table.columns[-1].to_numpy() - start
                payload = pickle.dumps(
                    (bundle_features(encode(inputs, bin_edges)), residuals)
                )
                yield pa.record_batch({"packed": [payload]})

        ensure_checkpoint_dir(spark)
        packed_rdd = partitioned_df.mapInArrow(serialise_blocks, "packed binary").rdd
        self._blocks = packed_rdd.map(lambda row: pickle.loads(row[0]))
        self._blocks.persist(_DESERIALISED_STORAGE).checkpoint()
        self._blocks.count()
        self._blocks.unpersist()

    def grow(
        self,
        ensembles: Sequence[Growth],
        target_sizes: Sequence[int],
        after_pass: Callable,
    ) -> None:
        """Grow each ensemble to its target size. The trees do not depend on the partitioning.

        Residuals are cached with the rows and refreshed every few trees. They are also
        checkpointed periodically, so losing an executor only recomputes a few refreshes.
        """
        tree_lists = [trees for trees, _ in ensembles]
        generators = [
            extend(trees, size)
            for (trees, extend), size in zip(ensembles, target_sizes)
        ]
        state_rdd = self._blocks.mapValues(
            partial(_replicate_residuals, len(tree_lists))
        )
        results, applied_counts, cached_rdds = (
            dict.fromkeys(range(len(tree_lists))),
            [0] * len(tree_lists),
            [],
        )
        passes_since_refresh = _PASSES_PER_REFRESH
        refresh_count = 0
        tree_count = -1
        try:
            while queries := _next_queries(generators, results):
                tree_count, prev_tree_count = sum(map(len, tree_lists)), tree_count
                if (
                    passes_since_refresh >= _PASSES_PER_REFRESH
                    and tree_count > prev_tree_count
                ):
                    new_trees = [t[n:] for t, n in zip(tree_lists, applied_counts)]
                    state_rdd = state_rdd.map(
                        partial(prepacked(_update_residuals), new_trees)
                    )
                    cached_rdds.append(state_rdd.persist(_DESERIALISED_STORAGE))
                    applied_counts, passes_since_refresh, refresh_count = (
                        list(map(len, tree_lists)),
                        0,
                        refresh_count + 1,
                    )
                    if refresh_count % _REFRESHES_PER_CHECKPOINT == 0:
                        state_rdd.checkpoint()
                        self._too_large.clear()
                results = self._ask(
                    state_rdd,
                    queries,
                    [t[n:] for t, n in zip(tree_lists, applied_counts)],
                )
                passes_since_refresh += 1
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                after_pass()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _ask(
        self, state_rdd: RDD, questions: Mapping[int, TreeQuery], new_trees: list
    ) -> dict[int, list]:
        query_factories = {
            key: partial(prepacked(type(q)), **vars(q)) for key, q in questions.items()
        }
        summaries_rdd = state_rdd.mapPartitions(
            partial(prepacked(_compute_summaries), query_factories, new_trees)
        )
        query_types = set(map(type, questions.values()))
        if self._too_large.isdisjoint(query_types):
            collected = summaries_rdd.mapPartitions(
                partial(_collect_within_limit, self._bytes_per_task)
            ).collect()
            if None not in collected:
                return _group_by_ensemble(
                    _finalise_summaries(questions, chain.from_iterable(collected))
                )
            self._too_large |= query_types

        num_parts = sum(query.parts for query in questions.values())
        summaries_rdd = summaries_rdd.mapPartitionsWithIndex(_tag_with_task)
        num_groups = self._tasks
        while num_groups > 1:
            num_groups = math.ceil(num_groups / _FAN_IN)
            rekeyed_rdd = summaries_rdd.map(
                lambda item: ((item[0][0], item[0][1] // _FAN_IN), item[1])
            )
            num_partitions = min(num_parts * num_groups, self._tasks)
            summaries_rdd = rekeyed_rdd.partitionBy(num_partitions).mapPartitions(
                _merge_by_key
            )
        totals_rdd = summaries_rdd.map(lambda item: (item[0][0], item[1]))
        return _group_by_ensemble(
            totals_rdd.mapPartitions(partial(_finalise_summaries, questions)).collect()
        )


def _next_queries(
    generators: Sequence[Generator], results: Mapping
) -> dict[int, TreeQuery]:
    queries = {}
    for ensemble, result in results.items():
        try:
            queries[ensemble] = generators[ensemble].send(result)
        except StopIteration:
            continue
    return queries


def _replicate_residuals(times: int, residuals: np.ndarray) -> list[np.ndarray]:
    return [residuals] * times


def _update_residuals(new_trees: Sequence[list], stored: tuple) -> tuple:
    block, residuals = stored
    return block, [update_residuals(block, *pair) for pair in zip(residuals, new_trees)]


def _compute_summaries(
    recipes: Mapping[int, Callable[[], TreeQuery]],
    new_trees: list,
    stored: Iterable[tuple],
) -> Iterator:
    # Workers run GC after each task, and scanning their loaded modules takes longer than a pass.
    if not gc.get_freeze_count():
        gc.freeze()
    # Allocate and free a large array so the allocator reuses memory instead of mapping new pages.
    np.empty(_REUSED_BYTES, np.uint8)
    queries = {ensemble: factory() for ensemble, factory in recipes.items()}
    return _merge_by_key(
        ((ensemble, part), summary)
        for block, residuals in stored
        for ensemble, query in queries.items()
        for part, summary in enumerate(
            query.measure(block, residuals[ensemble], new_trees[ensemble])
        )
    )


def _collect_within_limit(
    most_bytes: int, summaries: Iterable[tuple]
) -> Iterator[list | None]:
    """Yield a task's summaries as a single list, or None if they exceed ``most_bytes``."""
    collected = list(summaries)
    total_bytes = sum(column.nbytes for _, summary in collected for column in summary)
    yield collected if total_bytes <= most_bytes else None


def _tag_with_task(task: int, summaries: Iterable[tuple]) -> Iterator[tuple]:
    return (((key, task), summary) for key, summary in summaries)


def _merge_by_key(
    summaries: Iterable[tuple[tuple, Summary]],
) -> Iterator[tuple[tuple, Summary]]:
    buffers = defaultdict(list)
    for key, summary in summaries:
        buffers[key].append(summary)
        if len(buffers[key]) == _FAN_IN:
            buffers[key] = [merge(buffers[key])]
    return ((key, merge(buffer)) for key, buffer in buffers.items())


def _finalise_summaries(
    questions: Mapping[int, TreeQuery], summaries: Iterable[tuple]
) -> Iterator[tuple]:
    return (
        (key, questions[key[0]].conclude(merged))
        for key, merged in _merge_by_key(summaries)
    )


def _group_by_ensemble(results: Iterable[tuple]) -> dict[int, list]:
    results_by_ensemble = defaultdict(list)
    for (ensemble, _), result in sorted(results, key=lambda item: item[0]):
        results_by_ensemble[ensemble].append(result)
    return results_by_ensemble
