"""Least-squares effects of categorical features that are crossed with a linear model's cells.

Cell means and numeric slopes can be eliminated exactly. This leaves one equation per level, solved
with the matrix-free conjugate gradient method. Each iteration makes one pass over the per-cell
counts of level combinations. The number of iterations is at most about the number of levels, and
far lower than that when there are many levels.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.operators.tasks import merge_summaries, register_pickle_by_value

register_pickle_by_value(__name__)

# A direction retaining less than this fraction of its variance is collinear with the other terms.
_ZERO_TOLERANCE = 1e-9

# Stop once further iterations would explain less than this fraction of the target's variance.
_CONVERGENCE_TOLERANCE = 1e-16


def fit_level_effects(
    groups_df: DataFrame,
    cell_cols: Sequence[str],
    categorical_cols: Sequence[str],
    deviation_cols: Sequence[str],
    cross_products: np.ndarray,
    solve_slopes: Callable[[np.ndarray], np.ndarray],
) -> tuple[list[tuple[str, str, float]], np.ndarray]:
    """Return (feature, level, effect) tuples and the effects' cross products with numeric columns.

    ``groups_df`` has one row per cell and level combination, with the row count in ``rows``.
    ``deviation_cols`` hold the summed deviations from the cell means: numeric columns, then target.
    ``cross_products`` are those of the deviations; ``solve_slopes`` solves their normal equations.
    """
    if not categorical_cols:
        return [], np.zeros(len(deviation_cols) - 1)
    key_cols = {name: F.xxhash64(F.lit(name), name) for name in categorical_cols}
    level_structs = (
        F.struct(
            key.alias("key"), F.lit(name).alias("feature"), F.col(name).alias("level")
        )
        for name, key in key_cols.items()
    )
    levels = (
        groups_df.select(F.inline(F.array(*level_structs)), "rows", *deviation_cols)
        .groupBy("key", "feature", "level")
        .sum("rows", *deviation_cols)
        .toArrow()
        .sort_by("key")
    )
    row_counts, *numeric_sums, target_sums = (
        column.to_numpy() for column in levels.columns[3:]
    )
    numeric_sums = np.array(numeric_sums)
    counts_rdd = _counts_by_cell(
        groups_df, cell_cols, list(key_cols.values()), levels["key"].to_numpy()
    )

    def matvec(effects: np.ndarray) -> np.ndarray:
        centred = merge_summaries(
            counts_rdd.map(lambda block: _centred_sums(*block, effects)), np.add
        )
        return centred - solve_slopes(numeric_sums @ effects) @ numeric_sums

    try:
        rhs = target_sums - solve_slopes(cross_products[:-1, -1]) @ numeric_sums
        effects = _conjugate_gradients(
            matvec, rhs, row_counts, _CONVERGENCE_TOLERANCE * cross_products[-1, -1]
        )
    finally:
        counts_rdd.unpersist()
    effect_rows = zip(
        levels["feature"].to_pylist(), levels["level"].to_pylist(), effects.tolist()
    )
    return list(effect_rows), numeric_sums @ effects


def _counts_by_cell(
    groups_df: DataFrame,
    cell_cols: Sequence[str],
    key_cols: list,
    sorted_keys: np.ndarray,
) -> RDD:
    """Repartition by cell and return each group's cell index, row count and level indices."""

    def serialise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"packed": [np.column_stack(batch.columns).tobytes()]}
            )

    def deserialise(packed_rows: Iterable) -> Iterator[tuple]:
        table = (
            np.frombuffer(b"".join(row[0] for row in packed_rows), np.int64)
            .reshape(-1, num_cols)
            .T
        )
        yield np.unique(table[0], return_inverse=True)[1], table[
            1
        ], sorted_keys.searchsorted(table[2:])

    num_cols = 2 + len(key_cols)
    hashed_df = groups_df.select(
        F.xxhash64(*cell_cols).alias("cell"), "rows", *key_cols
    ).repartition("cell")
    packed_rdd = hashed_df.mapInArrow(serialise, "packed binary").rdd
    return packed_rdd.mapPartitions(deserialise).persist(StorageLevel.MEMORY_AND_DISK)


def _centred_sums(
    cell_indices: np.ndarray,
    row_counts: np.ndarray,
    level_indices: np.ndarray,
    effects: np.ndarray,
) -> np.ndarray:
    """Centre each row's total effect on its cell mean and sum the results by level."""
    total_effects = effects[level_indices].sum(axis=0)
    cell_means = np.bincount(cell_indices, row_counts * total_effects) / np.bincount(
        cell_indices, row_counts
    )
    centred = row_counts * (total_effects - cell_means[cell_indices])
    return sum(np.bincount(indices, centred, len(effects)) for indices in level_indices)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve semidefinite ``matvec(x) = rhs``, preconditioned by the approximate ``diagonal``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    norm_sq = residual @ direction
    while norm_sq > tolerance:
        product = matvec(direction)
        if not direction @ product > _ZERO_TOLERANCE * (
            direction @ (direction * diagonal)
        ):
            break
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + direction * (norm_sq / prev_norm_sq)
    return solution
