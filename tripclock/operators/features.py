"""Row-level features derived only from a trip's own columns.

Each step adds the features whose input columns are present and passes other columns through, so the
same steps work for completed trips, in-progress trips and requests. No step reads the duration.
The expressions are built once per process, since each operator costs a call into the JVM.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripclock.functions import calendar, geo
from tripclock.functions.numbers import indicator
from tripclock.operators.frames import nullify_non_finite
from tripclock.schema import COORDINATE_COLUMNS

DATE_PARTS = ("hour", "day_of_week", "month", "day", "quarter")
CALENDAR_PARTS = (
    "hour",
    "day_of_week",
    "month",
    "season",
    "day_of_year",
    "week_of_year",
    "is_holiday",
    "part_of_day",
)

# Each interaction is the product of two features.
INTERACTIONS = {
    "distance_hour_interaction": ("haversine_distance", "pickup_hour"),
    "day_of_week_holiday_interaction": ("pickup_day_of_week", "pickup_is_holiday"),
}

_TIME_PARTS = {
    "hour": F.hour,
    "day_of_week": F.weekday,
    "month": F.month,
    "day": F.dayofmonth,
    "quarter": F.quarter,
    "season": calendar.season,
    "day_of_year": F.dayofyear,
    "week_of_year": F.weekofyear,
    "is_holiday": lambda time: indicator(calendar.is_holiday(time)),
    "part_of_day": calendar.part_of_day,
}


def process_trips(trips: DataFrame) -> DataFrame:
    """Replace non-finite values with nulls, then add distance and the pickup date parts."""
    return add_date_parts(add_distance(nullify_non_finite(trips)))


def add_distance(trips: DataFrame) -> DataFrame:
    """Add ``haversine_distance`` in km."""
    return (
        trips.withColumn("haversine_distance", _distance())
        if _has_coordinates(trips)
        else trips
    )


def add_date_parts(
    trips: DataFrame, time: str = "pickup_datetime", prefix: str = "pickup"
) -> DataFrame:
    """Add hour, day of week (Monday is 0), month, day and quarter from a timestamp column."""
    return _add_time_parts(trips, time, prefix, DATE_PARTS)


def add_calendar_features(trips: DataFrame) -> DataFrame:
    """Add the ``CALENDAR_PARTS`` of the pickup and dropoff timestamps."""
    for prefix in ("pickup", "dropoff"):
        trips = _add_time_parts(trips, f"{prefix}_datetime", prefix, CALENDAR_PARTS)
    return trips


def add_zones(trips: DataFrame) -> DataFrame:
    """Add ``pickup_zone``, ``dropoff_zone``, ``route_zone`` and ``same_zone``."""
    return (
        trips.withColumns(_zone_columns()).withColumns(_route_columns())
        if _has_coordinates(trips)
        else trips
    )


def add_location_features(trips: DataFrame) -> DataFrame:
    """Add ``manhattan_distance`` (in degrees), ``bearing``, and the zone columns."""
    return (
        add_zones(trips.withColumns(_manhattan_and_bearing_columns()))
        if _has_coordinates(trips)
        else trips
    )


def add_interaction_features(trips: DataFrame) -> DataFrame:
    columns = set(trips.columns)
    return trips.withColumns(
        {
            name: F.col(a) * F.col(b)
            for name, (a, b) in INTERACTIONS.items()
            if {a, b} <= columns
        }
    )


def _has_coordinates(trips: DataFrame) -> bool:
    return set(COORDINATE_COLUMNS) <= set(trips.columns)


def _add_time_parts(
    trips: DataFrame, time: str, prefix: str, parts: tuple[str, ...]
) -> DataFrame:
    if time not in trips.columns:
        return trips
    return trips.withColumns(
        {f"{prefix}_{part}": _time_part(time, part) for part in parts}
    )


@cache
def _time_part(time: str, part: str) -> Column:
    return _TIME_PARTS[part](F.col(time))


@cache
def _distance() -> Column:
    return geo.haversine_km(geo.trip_endpoint("pickup"), geo.trip_endpoint("dropoff"))


@cache
def _manhattan_and_bearing_columns() -> dict[str, Column]:
    endpoints = geo.trip_endpoint("pickup"), geo.trip_endpoint("dropoff")
    return {
        "manhattan_distance": geo.manhattan_degrees(*endpoints),
        "bearing": geo.bearing_degrees(*endpoints),
    }


@cache
def _zone_columns() -> dict[str, Column]:
    return {
        f"{prefix}_zone": geo.zone(geo.trip_endpoint(prefix))
        for prefix in ("pickup", "dropoff")
    }


@cache
def _route_columns() -> dict[str, Column]:
    pickup = F.col("pickup_zone")
    dropoff = F.col("dropoff_zone")
    return {
        "route_zone": geo.route(pickup, dropoff),
        "same_zone": (pickup == dropoff).cast("int"),
    }
