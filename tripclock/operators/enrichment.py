"""Enrich trips with external tables, such as weather and traffic."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_or_null
from tripclock.functions.parsing import parse_timestamp, parse_double
from tripclock.operators.frames import checkpoint_frame
from tripclock.operators.joins import Lookup, as_of_join, first_per_key
from tripclock.schema import EXTERNAL_FEATURES

# Supported join keys for external tables, with their types.
EXTERNAL_JOIN_KEYS = {
    "pickup_datetime": "timestamp_ntz",
    "pickup_zone": "string",
    "dropoff_zone": "string",
    "route_zone": "string",
}


def prepare_outside(
    table: DataFrame | None, trip_columns: Collection[str] = EXTERNAL_JOIN_KEYS
) -> Lookup | None:
    """Build a deduplicated lookup from an external table's join keys and supported features.

    For duplicate keys, keep the row with the lowest ``line_no``, or with the lowest feature values
    if there is no such column. Return None if the table is absent, is empty, shares no join key
    with the trips, or has no supported feature column.
    """
    keys = _shared_join_keys(table, trip_columns)
    features = [name for name in EXTERNAL_FEATURES if keys and name in table.columns]
    if not features or table.isEmpty():
        return None
    source_types = dict(table.dtypes)
    target_types = EXTERNAL_JOIN_KEYS | EXTERNAL_FEATURES
    cast_exprs = [
        _cast_column(name, source_types[name], target_types[name]).alias(name)
        for name in keys + features
    ]
    sort_key = F.col("line_no") if "line_no" in source_types else F.struct(*features)
    deduplicated = first_per_key(
        table.select(*cast_exprs, sort_key.alias("_order")), keys, "_order"
    )
    return Lookup.of(checkpoint_frame(deduplicated.drop("_order")), keys)


def prepare_lookups(tables: Iterable[DataFrame | None]) -> list[Lookup]:
    """Prepare lookups for reuse across trip DataFrames, skipping tables with nothing to join."""
    return [lookup for lookup in map(prepare_outside, tables) if lookup]


def join_external_tables(trips: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join each lookup to the trips in order, without adding or dropping rows."""
    for lookup in lookups:
        conflicts = (
            set(lookup.table.columns)
            .difference(lookup.keys)
            .intersection(trips.columns)
        )
        if conflicts:
            raise ValueError(
                f"Trips already have the columns {', '.join(sorted(conflicts))}"
            )
        trips = lookup.attach(trips)
    return trips


def enrich(trips: DataFrame, table: DataFrame | None) -> DataFrame:
    """Add an external table's features using a null-safe join on all shared join keys."""
    lookup = prepare_outside(table, trips.columns)
    return join_external_tables(trips, [lookup]) if lookup else trips


def mark_matches(
    trips: DataFrame, table: DataFrame | None, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the trip has a match in the external table."""
    keys = _shared_join_keys(table, trips.columns)
    if not keys:
        return trips.withColumn(flag_column, F.lit(False))
    source_types = dict(table.dtypes)
    distinct_keys = table.select(
        *(
            _cast_column(k, source_types[k], EXTERNAL_JOIN_KEYS[k]).alias(k)
            for k in keys
        )
    ).distinct()
    lookup = Lookup.of(
        checkpoint_frame(distinct_keys).withColumn(flag_column, F.lit(True)), keys
    )
    return lookup.attach(trips).withColumn(flag_column, F.isnotnull(flag_column))


def attach_latest_reading(trips: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Add the latest reading at or before each pickup, its ``reading_time`` and ``age_seconds``."""
    lookup = prepare_outside(weather, ["pickup_datetime"])
    if not lookup:
        return trips
    readings = lookup.table.withColumnRenamed("pickup_datetime", "reading_time")
    age = (F.col("pickup_datetime") - F.col("reading_time")).cast("bigint")
    joined = as_of_join(trips, "pickup_datetime", readings, "reading_time")
    return joined.withColumn("age_seconds", age)


def _shared_join_keys(
    table: DataFrame | None, trip_columns: Collection[str]
) -> list[str]:
    table_columns = [] if table is None else table.columns
    return [
        name
        for name in EXTERNAL_JOIN_KEYS
        if name in table_columns and name in trip_columns
    ]


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    column = F.col(name)
    if target_type == "double":
        return (
            parse_double(column)
            if source_type == "string"
            else finite_or_null(column.cast(target_type))
        )
    if target_type == "timestamp_ntz" and source_type == "string":
        return parse_timestamp(column)
    return column.cast(target_type)
