"""Exact least squares with one indicator variable per level, at any cardinality.

With tens of thousands of routes the normal equations are too large to solve directly, and MLlib's
iterative solver needs hundreds of passes. However, an indicator only fits the mean of its own
rows. Rows are therefore aggregated by cell (pickup zone and route), the few remaining coefficients
are estimated from within-cell variation, and each cell's fixed effect is its mean residual (Frisch
and Waugh, 1933; Lovell, 1963). This takes two passes over the data and keeps the cell effects in a
DataFrame. Features crossed with the cells are fitted from counts; see ``level_effects``.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import clip
from tripclock.models.feature_sets import FeatureSet
from tripclock.models.level_effects import fit_level_effects
from tripclock.operators.cleaning import fit_medians
from tripclock.operators.encoding import attach_level_values
from tripclock.operators.frames import checkpoint_frame, create_small_frame, union_all
from tripclock.operators.joins import Lookup
from tripclock.operators.moments import Moments, pairwise_moments
from tripclock.schema import TARGET, UNKNOWN

EFFECTS_SCHEMA = "feature string, level string, coefficient double"

# Relative deviations from a mean below this threshold are treated as rounding error in the mean.
_ROUNDING_ERROR = 1e-9

# Relative variance below which a linear combination of columns is treated as constant.
_ZERO_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """Linear model with ``slopes`` in seconds per unit and ``effects`` in seconds per seen level."""

    features: FeatureSet
    fit_rows: int
    intercept: float
    slopes: dict[str, float]
    effects: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet) -> LinearModel:
        """Fit the model. Requires at least one feature in ``features.many_levels``."""
        cell_cols = list(features.many_levels)
        slopes, crossed_effects_df, residuals_df, row_count = _fit_within_cells(
            df, features
        )

        # Unseen levels fall back to the intercept, so set it to the median cell residual.
        intercept = fit_medians(residuals_df, ["remainder"])["remainder"]
        cell_effects_df = residuals_df.withColumn(
            "coefficient", F.col("remainder") - intercept
        )
        return cls(
            features,
            row_count,
            intercept,
            dict(zip(features.numeric, slopes.tolist())),
            checkpoint_frame(
                union_all(
                    [
                        crossed_effects_df,
                        *_decompose_cell_effects(cell_effects_df, cell_cols),
                    ]
                )
            ),
        )

    def predict(self, features_df: DataFrame, prediction_col: str) -> DataFrame:
        """Add a prediction column whose values are always finite. Unseen levels contribute zero."""
        effect_cols = {name: f"_effect_{name}" for name in self.features.categorical}
        joined_df = attach_level_values(
            features_df, self.effects, "coefficient", effect_cols
        )
        prediction = _weighted_sum(
            self.intercept, self.slopes | dict.fromkeys(effect_cols.values(), 1.0)
        )
        finite_prediction = clip(prediction, -sys.float_info.max, sys.float_info.max)
        return joined_df.withColumn(prediction_col, finite_prediction).drop(
            *effect_cols.values()
        )


def _coalesce_to_zero(name: str) -> Column:
    # A feature is still null after imputation only if all of its values were missing.
    return F.coalesce(name, F.lit(0.0))


def _weighted_sum(constant: float, weights: dict[str, float]) -> Column:
    return sum(
        (_coalesce_to_zero(name) * weight for name, weight in weights.items()),
        F.lit(constant),
    )


def _fit_within_cells(
    df: DataFrame, features: FeatureSet
) -> tuple[np.ndarray, DataFrame, DataFrame, int]:
    """Return the slopes, crossed effects, mean residual per cell (``remainder``) and row count."""
    cell_cols = list(features.many_levels)
    crossed_cols = list(features.few_levels)
    value_cols = [f"x{i}" for i in range(len(features.numeric))] + [TARGET]
    design_df = df.select(
        *cell_cols, *crossed_cols, *map(_coalesce_to_zero, features.numeric), TARGET
    )
    design_df = design_df.toDF(*cell_cols, *crossed_cols, *value_cols)
    avg_exprs = (F.avg(name).alias(name) for name in value_cols)
    groups_df = checkpoint_frame(
        design_df.groupBy(*cell_cols, *crossed_cols).agg(
            F.count("*").alias("rows"), *avg_exprs
        )
    )

    def compute_cell_means(group_means_df: DataFrame) -> DataFrame:
        mean_exprs = (
            F.expr(f"sum({name} * rows) / sum(rows) AS mean_{name}")
            for name in value_cols
        )
        return checkpoint_frame(
            group_means_df.groupBy(*cell_cols).agg(
                F.sum("rows").alias("cell_rows"), *mean_exprs
            )
        )

    cell_means = Lookup.of(compute_cell_means(groups_df), cell_cols)
    deviations = {
        name: f"if(abs({name} - mean_{name}) > {_ROUNDING_ERROR} * abs({name}), {name} - mean_{name}, 0)"
        for name in value_cols
    }
    centred_df = cell_means.attach(design_df).selectExpr(
        *(f"{expr} AS {name}" for name, expr in deviations.items())
    )
    within = pairwise_moments(centred_df, value_cols)
    if not within.weights.any():
        raise ValueError("There is no row to fit the model on")

    varying_mask = _non_constant_mask(within)
    solve_slopes = partial(_solve_least_squares, within, varying_mask)
    deviation_sums = (f"rows * {expr} AS {name}" for name, expr in deviations.items())
    deviation_sums = cell_means.attach(groups_df).selectExpr(
        *cell_cols, *crossed_cols, "rows", *deviation_sums
    )
    effect_rows, effect_products = fit_level_effects(
        deviation_sums,
        cell_cols,
        crossed_cols,
        value_cols,
        within.products,
        solve_slopes,
    )
    slopes = solve_slopes(within.products[:-1, -1] - effect_products)

    effects_df = create_small_frame(df.sparkSession, effect_rows, EFFECTS_SCHEMA)
    effect_cols = {name: f"_effect_{name}" for name in crossed_cols}
    adjusted_target = _weighted_sum(
        0.0, {TARGET: 1.0} | dict.fromkeys(effect_cols.values(), -1.0)
    )
    cells_df = compute_cell_means(
        attach_level_values(
            groups_df, effects_df, "coefficient", effect_cols
        ).withColumn(TARGET, adjusted_target)
    )

    # The slope of a column that is constant within cells, such as a traffic flag, is unidentified.
    # Estimate it from between-cell variation, which also generalises to unseen routes.
    mean_cols = [f"mean_{name}" for name in value_cols]
    between = pairwise_moments(cells_df, mean_cols, weight="cell_rows")
    slopes += _solve_least_squares(
        between,
        _non_constant_mask(between) & ~varying_mask,
        between.products[:-1] @ [*-slopes, 1],
    )
    residual = _weighted_sum(0.0, dict(zip(mean_cols, [*(-slopes).tolist(), 1.0])))
    residuals_df = cells_df.select(*cell_cols, residual.alias("remainder"))
    return slopes, effects_df, residuals_df, int(within.weights[0, 0])


def _non_constant_mask(moments: Moments) -> np.ndarray:
    """Return a mask of columns that vary beyond rounding error, excluding the last (the target)."""
    mins, maxs, sum_squares = (
        m.diagonal() for m in (moments.lows, moments.highs, moments.products)
    )
    return (
        (maxs - mins > _ROUNDING_ERROR * abs(maxs))
        & (0 < sum_squares)
        & (sum_squares < np.inf)
    )[:-1]


def _solve_least_squares(
    moments: Moments, used: np.ndarray, target_products: np.ndarray
) -> np.ndarray:
    """Return least-squares slopes for the columns in the ``used`` mask, and 0 for the rest."""
    gram_matrix = moments.products[:-1, :-1][used][:, used]
    norms = np.sqrt(gram_matrix.diagonal())
    slopes = np.zeros(len(used))
    scaled_system = gram_matrix / norms / norms[:, None], target_products[used] / norms
    slopes[used] = np.linalg.lstsq(*scaled_system, rcond=_ZERO_TOLERANCE)[0] / norms
    return slopes


def _decompose_cell_effects(
    cell_effects_df: DataFrame, cell_cols: list[str]
) -> list[DataFrame]:
    """Decompose each cell's effect into an outer (zone) and an inner (route) coefficient.

    A zone's coefficient is roughly the mean over its routes and is the fallback for unseen routes.
    The ``unknown`` route has a single coefficient shared by all zones, so in a zone where it
    occurs, the zone's coefficient must absorb the rest of that cell's effect.
    """
    effect = F.col("coefficient")

    def select_effects(df: DataFrame, feature: str, coefficient: Column) -> DataFrame:
        return df.select(F.lit(feature), feature, coefficient).toDF(
            "feature", "level", "coefficient"
        )

    if len(cell_cols) == 1:
        return [select_effects(cell_effects_df, cell_cols[0], effect)]
    outer_col, inner_col = cell_cols
    is_unknown = F.col(inner_col) == UNKNOWN
    smoothed_mean = F.sum(F.when(~is_unknown, effect).otherwise(0.0)) / (
        F.count_if(~is_unknown) + 1
    )
    unknown_cell_effect = F.max(F.when(is_unknown, effect))
    groups_df = cell_effects_df.groupBy(outer_col).agg(
        smoothed_mean.alias("usual"), unknown_cell_effect.alias("pinned")
    )
    groups_df = checkpoint_frame(groups_df)
    unknown_coef = groups_df.agg(F.avg(F.col("pinned") - F.col("usual"))).first()[0]
    outer_effect = F.coalesce(F.col("pinned") - unknown_coef, "usual")
    outer_effects_df = groups_df.select(outer_col, outer_effect.alias("outer"))
    known_cells_df = Lookup.of(outer_effects_df, [outer_col]).attach(
        cell_effects_df.filter(~is_unknown)
    )
    unknown_rows = [] if unknown_coef is None else [(inner_col, UNKNOWN, unknown_coef)]
    return [
        select_effects(outer_effects_df, outer_col, F.col("outer")),
        select_effects(known_cells_df, inner_col, effect - F.col("outer")),
        create_small_frame(cell_effects_df.sparkSession, unknown_rows, EFFECTS_SCHEMA),
    ]
