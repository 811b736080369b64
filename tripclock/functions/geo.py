"""Distance, bearing and grid zone expressions. Coordinates are in degrees, and finite or null."""

import sys
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripclock.functions.numbers import clip

EARTH_RADIUS_KM = 6371.0
CELLS_PER_DEGREE = 100.0

# Above this magnitude, Spark may format a double in scientific notation.
_PLAIN_NOTATION_LIMIT = 9e6


class Point(NamedTuple):
    latitude: Column
    longitude: Column


def trip_endpoint(prefix: str) -> Point:
    """Return the ``pickup`` or ``dropoff`` point of a trip."""
    return Point(F.col(f"{prefix}_latitude"), F.col(f"{prefix}_longitude"))


def haversine_km(start: Point, end: Point) -> Column:
    """Return the great-circle distance in kilometres, or null if any coordinate is null."""
    delta_lat, delta_lon = (F.radians(b) - F.radians(a) for a, b in zip(start, end))
    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    haversine = F.pow(F.sin(delta_lat / 2), 2) + cos_lat_product * F.pow(
        F.sin(delta_lon / 2), 2
    )
    return F.asin(F.sqrt(clip(haversine, 0.0, 1.0))) * (2 * EARTH_RADIUS_KM)


def manhattan_degrees(start: Point, end: Point) -> Column:
    """Return the Manhattan distance in degrees. The result is finite for any finite coordinates."""
    distance = F.abs(end.latitude - start.latitude) + F.abs(
        end.longitude - start.longitude
    )
    return clip(distance, 0.0, sys.float_info.max)


def bearing_degrees(start: Point, end: Point) -> Column:
    """Return the initial bearing, clockwise from north, in [0, 360). Identical points give 0."""
    start_lat = F.radians(start.latitude)
    end_lat = F.radians(end.latitude)
    delta_lon = F.radians(
        clip(end.longitude - start.longitude, -sys.float_info.max, sys.float_info.max)
    )
    east = F.sin(delta_lon) * F.cos(end_lat)
    north = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(delta_lon)
    return (F.degrees(F.atan2(east, north)) + 360.0) % 360.0


def zone(point: Point) -> Column:
    """Return a point's 0.01-degree grid cell, e.g. ``40.7_-74.0``; null if a coordinate is null."""
    return F.concat(
        _format_grid_cell(point.latitude),
        F.lit("_"),
        _format_grid_cell(point.longitude),
    )


def route(pickup_zone: Column | str, dropoff_zone: Column | str) -> Column:
    """Return the pickup-to-dropoff route key, or null if either zone is null."""
    return F.concat(pickup_zone, F.lit("_to_"), dropoff_zone)


def _format_grid_cell(degrees: Column) -> Column:
    # rint rounds the binary value. F.round and F.bround convert to a decimal string first, which
    # assigns points on a cell boundary to different cells.
    cell = F.rint(degrees * CELLS_PER_DEGREE) / CELLS_PER_DEGREE
    return F.when(F.abs(degrees) < _PLAIN_NOTATION_LIMIT, cell.cast("string")).when(
        F.isnotnull(degrees), F.regexp_replace(F.format_string("%.2f", cell), "0$", "")
    )
