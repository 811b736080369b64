"""Helpers for adding intermediate columns without colliding with input column names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stash_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Rename the input columns to reserved temporary names and append ``working_columns``."""
    temp_names = (f"_aside_{index}" for index in range(len(df.columns)))
    return df.select("*", *working_columns.values()).toDF(*temp_names, *working_columns)


def restore_columns(
    stashed_df: DataFrame,
    original_df: DataFrame,
    new_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Restore the stashed columns and add ``new_columns``, replacing any with the same name."""
    new_columns = new_columns or {}
    original_columns = {
        name: F.col(f"_aside_{index}") for index, name in enumerate(original_df.columns)
    }
    retained_columns = {
        name: column
        for name, column in original_columns.items()
        if name.lower() not in new_columns
    }
    return stashed_df.select(
        *(
            column.alias(name)
            for name, column in (retained_columns | new_columns).items()
        )
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator that acts as an optimisation barrier.

    Catalyst would otherwise inline their expressions into downstream filters and lambdas, where
    they would be re-evaluated for every word.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))
