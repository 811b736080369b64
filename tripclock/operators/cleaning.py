"""Transform processed trips into model inputs: derive, enrich, clip, encode and impute.

The learned state (busy zones and imputation medians) is fitted once, on the training trips.
A trip's features therefore never depend on the other rows in its batch.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions.hashing import hash_columns
from tripclock.functions.numbers import clip, indicator
from tripclock.operators.enrichment import join_external_tables
from tripclock.operators.features import (
    add_calendar_features,
    add_interaction_features,
    add_location_features,
)
from tripclock.operators.frames import cached, add_codegen_barrier, conform_to_schema
from tripclock.operators.joins import Lookup
from tripclock.operators.quantiles import column_quantiles
from tripclock.operators.zones import BusyZones, find_busy_zones
from tripclock.schema import (
    CITY_LATITUDE_RANGE,
    CITY_LONGITUDE_RANGE,
    CLEANED_FEATURES,
    EXTERNAL_FEATURES,
    TRIP_SCHEMA,
    UNKNOWN,
)

# A hash of the raw row. It is preserved by cleaning, so every stage makes the same holdout split.
TRIP_KEY = "trip_key"

ALL_FEATURES = CLEANED_FEATURES | EXTERNAL_FEATURES

# The valid range of each feature. Bearing and Manhattan distance are always in range.
CLIP_BOUNDS = {
    "passenger_count": (1, 6),
    "pickup_latitude": CITY_LATITUDE_RANGE,
    "pickup_longitude": CITY_LONGITUDE_RANGE,
    "haversine_distance": (0.0, 100.0),
    "distance_hour_interaction": (0.0, 2400.0),
}

_YES_PATTERN = r"\A\p{IsWhite_Space}*+[Yy]\p{IsWhite_Space}*+\z"


def numeric_names(features: Mapping[str, str]) -> list[str]:
    return [name for name, dtype in features.items() if dtype != "string"]


def text_names(features: Mapping[str, str]) -> list[str]:
    return [name for name, dtype in features.items() if dtype == "string"]


def with_trip_key(processed: DataFrame) -> DataFrame:
    raw_columns = [name for name in TRIP_SCHEMA.names if name in processed.columns]
    return processed.withColumn(TRIP_KEY, hash_columns(raw_columns))


def clip_and_encode(trips: DataFrame) -> DataFrame:
    """Clip features to their valid ranges and encode ``store_and_fwd_flag`` as 1 (Y) or 0."""
    columns = set(trips.columns)
    return trips.withColumns(
        {n: expr for n, expr in _corrections().items() if n in columns}
    )


def derive_features(
    processed: DataFrame, zones: BusyZones | None = None, lookups: Sequence[Lookup] = ()
) -> DataFrame:
    """Add all features to processed trips, without imputation, and drop the dropoff columns.

    Features are derived before clipping, so a pickup outside the city keeps its own zone. Features
    that need ``zones`` or a lookup table are null if it is absent. Other columns pass through.
    """
    # Join tables keyed only by time first, so the rows are still narrow if the join shuffles.
    time_lookups = [lookup for lookup in lookups if lookup.keys == ["pickup_datetime"]]
    zone_lookups = [lookup for lookup in lookups if lookup.keys != ["pickup_datetime"]]
    trips = join_external_tables(processed.drop("dropoff_datetime"), time_lookups)
    trips = add_codegen_barrier(add_calendar_features(trips))
    trips = add_codegen_barrier(add_interaction_features(add_location_features(trips)))
    trips = clip_and_encode(
        join_external_tables(zones.flag(trips) if zones else trips, zone_lookups)
    )
    passthrough_schema = {
        name: dtype
        for name, dtype in trips.dtypes
        if name not in ALL_FEATURES and not name.startswith("dropoff_")
    }
    return conform_to_schema(trips, passthrough_schema | ALL_FEATURES)


def fit_medians(trips: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    quantiles = column_quantiles(trips, columns, [0.5])
    return {name: summary.quantile(0.5) for name, summary in quantiles.items()}


def fill_missing(
    trips: DataFrame, values: Mapping[str, float | str | None]
) -> DataFrame:
    """Replace nulls column by column, skipping absent columns and those without a fill value."""
    columns = set(trips.columns)
    fill_values = {
        name: value
        for name, value in values.items()
        if name in columns and value is not None
    }
    return trips.fillna(fill_values) if fill_values else trips


def fill_features(trips: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Impute numeric features with their medians and string features with ``unknown``."""
    return fill_missing(
        trips, {**medians, **dict.fromkeys(text_names(ALL_FEATURES), UNKNOWN)}
    )


def cleaned_columns(processed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return cleaned training columns that need no zones or lookups, fitting only their medians."""
    return _fill_with_own_medians(derive_features(processed).select(*columns))


@contextmanager
def cleaned_training_trips(
    processed: DataFrame, columns: Sequence[str], zone_quantile: float
) -> Iterator[DataFrame]:
    """Yield cleaned training columns, cached within the block. The fitted state is not saved."""
    zones = BusyZones(find_busy_zones(processed, zone_quantile))
    with cached(derive_features(processed, zones).select(*columns)) as trips:
        yield _fill_with_own_medians(trips)


def _fill_with_own_medians(trips: DataFrame) -> DataFrame:
    numeric_columns = [
        name for name in numeric_names(ALL_FEATURES) if name in trips.columns
    ]
    return fill_features(trips, fit_medians(trips, numeric_columns))


@dataclass(frozen=True)
class Cleaner:
    """Cleans trips using the busy zones and medians fitted on the training set."""

    zones: BusyZones
    medians: Mapping[str, float | None] = field(default_factory=dict)

    def apply(self, processed: DataFrame, lookups: Sequence[Lookup] = ()) -> DataFrame:
        return fill_features(
            derive_features(processed, self.zones, lookups), self.medians
        )


@cache
def _corrections() -> dict[str, Column]:
    clipped = {name: clip(F.col(name), *bounds) for name, bounds in CLIP_BOUNDS.items()}
    flag = F.col("store_and_fwd_flag")
    return clipped | {
        "store_and_fwd_flag": indicator((flag != "N") & flag.rlike(_YES_PATTERN))
    }
