"""Regression metrics for trip duration predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_or_null, has_multiple_values

METRICS = ("mae", "rmse", "r2")


def regression_metrics(
    frame: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count (``pairs``), ``mae``, ``rmse`` and ``r2`` for each group.

    Only rows with a finite actual and prediction are included. If all actuals are equal, R2 is 1
    for perfect predictions and 0 otherwise.
    """
    error = F.col(actual) - F.col(predicted)
    mse = F.avg(error * error)
    r2 = F.when(has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    return (
        frame.filter(
            F.isnotnull(finite_or_null(actual)) & F.isnotnull(finite_or_null(predicted))
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            r2.otherwise((mse == 0).cast("double")).alias("r2"),
        )
    )


def format_metrics() -> Column:
    """Format the metrics as ``MAE=1.234 | RMSE=2.346 | R2=0.876``, rendering nulls as ``nan``."""
    # format_number rounds the exact binary value, as Python does; Spark's "%.3f" does not.
    formatted = [
        F.expr(f"coalesce(format_number({name}, '0.000'), 'nan')") for name in METRICS
    ]
    return F.format_string("MAE=%s | RMSE=%s | R2=%s", *formatted)
