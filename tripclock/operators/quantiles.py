"""Exact quantiles that never gather a column or a group in one place.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. Here, values are
counted in coarse ordered buckets instead, and only the buckets that hold a wanted rank are looked
at more closely. Quantile q of n sorted values lies at position q * (n - 1), counted from 0, and is
interpolated linearly. Nulls, NaN and infinities are left out.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclock.functions.numbers import reduce_precision
from tripclock.operators.frames import checkpoint_frame
from tripclock.operators.joins import join_null_safe

# Significant bits of the bucket keys. There are at most 2**21 coarse buckets (512 per doubling),
# 2**21 fine buckets in a coarse one, and 2**22 distinct doubles in a fine one.
_COARSE_BITS, _FINE_BITS = 10, 31

_BINS_PER_SPLIT = 16384
_SPLITS_PER_SCAN = 64


@dataclass(frozen=True)
class Distribution:
    """A column's values as ordered, disjoint slices: smallest value, largest value and rows."""

    lows: np.ndarray
    highs: np.ndarray
    rows: np.ndarray

    @property
    def count(self) -> int:
        return int(self.rows.sum())

    def slices_at(self, q: float) -> list[int]:
        """The slices that hold the values just below and just above a quantile's position."""
        position = q * (self.count - 1)
        ranks = [math.floor(position), math.ceil(position)] if self.count else []
        return np.searchsorted(np.cumsum(self.rows), ranks, side="right").tolist()

    def quantile(self, q: float) -> float | None:
        """The minimum (0), the maximum (1) or one of the quantiles asked for; None if empty."""
        if not self.count:
            return None
        if q in (0, 1):
            return float(self.highs[-1] if q else self.lows[0])
        around = self.slices_at(q)
        if (self.lows[around] != self.highs[around]).any():
            raise ValueError(f"Quantile {q} was not among those computed")
        below, above = self.lows[around].tolist()
        return below + (above - below) * (q * (self.count - 1) % 1)

    def with_cuts(self, cuts: Mapping[int, Distribution]) -> Distribution:
        """The same values, with some slices replaced by their finer parts."""
        kept = np.setdiff1d(np.arange(len(self.rows)), list(cuts))
        lows = np.concatenate([self.lows[kept], *(cut.lows for cut in cuts.values())])
        highs = np.concatenate(
            [self.highs[kept], *(cut.highs for cut in cuts.values())]
        )
        rows = np.concatenate([self.rows[kept], *(cut.rows for cut in cuts.values())])
        order = np.argsort(lows)
        return Distribution(lows[order], highs[order], rows[order])


def column_quantiles(
    frame: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> dict[str, Distribution]:
    """Exact quantiles of whole columns, all found in the same two or three scans."""
    return column_distributions(
        frame, columns, lambda found: [i for q in quantiles for i in found.slices_at(q)]
    )


def column_distributions(
    frame: DataFrame,
    columns: Sequence[str],
    too_coarse: Callable[[Distribution], Iterable[int]],
    slices_per_doubling: int = 2 ** (_COARSE_BITS - 1),
) -> dict[str, Distribution]:
    """Slice each column, then keep cutting the slices that ``too_coarse`` points at.

    Only per-slice counts are shuffled and collected, and their number does not depend on the
    number of rows. Each further scan narrows a slice by a factor of ``_SLICES_PER_CUT``.
    """
    if not columns:
        return {}
    values = {name: F.col(name).cast("double") for name in columns}
    bits = max(slices_per_doubling.bit_length(), _COARSE_BITS)
    coarse = _count_bins(
        frame, list(values.values()), reduce_precision(F.col("value"), bits)
    )
    found = dict(zip(values, coarse))
    while True:
        pending = [
            (name, index, float(column.lows[index]), float(column.highs[index]))
            for name, column in found.items()
            for index in sorted(set(too_coarse(column)))
            if column.lows[index] < column.highs[index]
        ][:_SPLITS_PER_SCAN]
        if not pending:
            return found
        inside = [
            F.when(values[n].between(low, high), values[n])
            for n, _, low, high in pending
        ]
        start = F.get(F.array(*(F.lit(low) for *_, low, _ in pending)), F.col("source"))
        width = F.get(
            F.array(*(F.lit(high - low) for *_, low, high in pending)), F.col("source")
        )
        finer = F.floor((F.col("value") - start) / width * _BINS_PER_SPLIT)
        cuts = {name: {} for name in found}
        for (name, index, *_), cut in zip(pending, _count_bins(frame, inside, finer)):
            cuts[name][index] = cut
        found = {name: column.with_cuts(cuts[name]) for name, column in found.items()}


def _count_bins(
    frame: DataFrame, sources: list[Column], key: Column
) -> list[Distribution]:
    counted = (
        frame.select(F.posexplode(F.array(*sources)).alias("source", "value"))
        .filter(F.abs("value") < math.inf)
        .groupBy("source", key.alias("slice"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("rows"),
        )
        .drop("slice")
        .toArrow()
        .sort_by("low")
    )
    source, lows, highs, rows = (column.to_numpy() for column in counted.columns)
    masks = (source == index for index in range(len(sources)))
    return [Distribution(lows[mask], highs[mask], rows[mask]) for mask in masks]


def grouped_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_as: str = "value_count",
    means: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """One row per group that has values: its keys, its size and the named exact quantiles.

    ``means`` names columns to average over the same rows, in the same scan.
    """
    positions = {
        name: (lambda n, q=q: (n - 1) * float(q)) for name, q in quantiles.items()
    }
    return grouped_order_statistics(frame, keys, value, positions, count_as, means)


def grouped_order_statistics(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, Callable[[Column], Column]],
    count_as: str = "value_count",
    means: Mapping[str, Column | str] | None = None,
    window_rows: int = 2**21,
) -> DataFrame:
    """Per group, the values at sorted positions that depend on the group's size.

    Works for any number of groups of any size. Equal values are counted before the shuffle, and a
    running sum over a group's distinct values then gives their ranks. If a group has more than
    ``window_rows`` of them, the sum runs over its coarse buckets instead, then over the fine
    buckets of those that hold a wanted rank, and only then over values.
    """
    averaged = dict(means or {})
    parts = {
        f"_{f.__name__}_{n}": f(c)
        for n, c in averaged.items()
        for f in (F.sum, F.count)
    }
    counts = checkpoint_frame(
        frame.withColumn("_value", F.col(value).cast("double"))
        .filter(F.abs("_value") < math.inf)
        .groupBy(*keys, "_value")
        .agg(
            F.count("*").alias("_rows"),
            *(part.alias(name) for name, part in parts.items()),
        )
    )
    levels = ["_value"]
    if counts.groupBy(*keys).count().filter(F.col("count") > window_rows).count():
        levels = ["_coarse", "_fine", "_value"]
        counts = counts.withColumn(
            "_fine", reduce_precision(F.col("_value"), _FINE_BITS)
        )
        counts = counts.withColumn(
            "_coarse", reduce_precision(F.col("_fine"), _COARSE_BITS)
        )

    rows = F.col("_rows")
    before = F.col("_before")
    group = Window.partitionBy(*keys)
    wanted = {name: position(F.col(count_as)) for name, position in positions.items()}
    holds = {
        name: [
            side(position).between(before, before + rows - 1)
            for side in (F.floor, F.ceil)
        ]
        for name, position in wanted.items()
    }
    per_group = {count_as: F.sum(rows).over(group), "_before": F.lit(0)} | {
        name: F.try_divide(
            F.sum(f"_sum_{name}").over(group), F.sum(f"_count_{name}").over(group)
        )
        for name in averaged
    }

    chosen = None
    for depth, level in enumerate(levels):
        parent, buckets = [*keys, *levels[:depth]], counts
        if level != "_value":
            totals = (F.sum(name).alias(name) for name in ("_rows", *parts))
            buckets = counts.groupBy(*parent, level).agg(*totals)
        if chosen is None:
            buckets = buckets.withColumns(per_group)
        else:
            buckets = join_null_safe(
                buckets, chosen.select(*parent, *per_group), parent
            )
        so_far = Window.partitionBy(*parent).orderBy(level)
        so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = buckets.withColumn("_before", before + F.sum(rows).over(so_far) - rows)
        chosen = placed.filter(reduce(operator.or_, chain(*holds.values())))

    def interpolated(name: str) -> Column:
        low, high = (F.max(F.when(held, F.col("_value"))) for held in holds[name])
        return (low + (high - low) * (wanted[name] % 1)).alias(name)

    carried = [F.max(name).alias(name) for name in averaged]
    return chosen.groupBy(*keys, count_as).agg(*map(interpolated, wanted), *carried)
