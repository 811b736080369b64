"""Helpers to run NumPy code on executors, merge task results and run jobs concurrently."""

import math
import pickle
import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import RDD, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

_MERGE_FAN_IN = 64


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors don't need it installed.

    Tasks must refer to the module's functions and classes directly, not to the module itself.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _Prepickled:
    def __init__(self, code: Callable):
        self._code = code
        self._packed = cloudpickle.dumps(code)

    def __call__(self, *args, **kwargs):
        return self._code(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._packed,)


@cache
def prepacked(code: Callable) -> Callable:
    """Wrap a function or class so it is pickled once and reused across many short jobs."""
    return _Prepickled(code)


def merge_summaries(summaries: RDD, merge_fn: Callable[[T, T], T]) -> T:
    """Tree-reduce fixed-size partition summaries, limiting how many any one process receives."""
    depth = math.ceil(math.log(max(summaries.getNumPartitions(), 2), _MERGE_FAN_IN))
    return (
        summaries.reduce(merge_fn)
        if depth == 1
        else summaries.treeReduce(merge_fn, depth)
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent steps concurrently, so their Spark jobs can use otherwise idle cores.

    Waits for all steps to finish, then raises the first error if any failed.
    """
    if len(steps) < 2:
        return {key: step() for key, step in steps.items()}
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step))
            for step in steps.values()
        ]
    return {key: future.result() for key, future in zip(steps, futures)}
