"""Table schemas, column groups and domain constants for trip data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TARGET = "trip_duration"
UNKNOWN = "unknown"

TRIP_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("vendor_id", LongType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField(TARGET, DoubleType()),
    ]
)
UNLABELLED_TRIP_SCHEMA = StructType(
    [f for f in TRIP_SCHEMA if f.name not in ("dropoff_datetime", TARGET)]
)

COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Trip fields supplied in a prediction request.
REQUEST_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "pickup_datetime",
    *COORDINATE_COLUMNS,
    "store_and_fwd_flag",
)
REQUEST_PASSENGER_RANGE = (0, 9)
VALID_FLAGS = ("Y", "N")

# City bounding box in degrees; bounds are inclusive.
CITY_LATITUDE_RANGE = (40.5, 41.0)
CITY_LONGITUDE_RANGE = (-74.25, -73.7)

BOOSTED_MODEL = "gradient_boosting"
LINEAR_MODEL = "linear_regression"
SERVED_MODELS = (BOOSTED_MODEL, LINEAR_MODEL)

# Feature names and data types for the served models, in column order.
CLEANED_FEATURES = {
    "vendor_id": "double",
    "passenger_count": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "store_and_fwd_flag": "int",
    "haversine_distance": "double",
    "pickup_hour": "double",
    "pickup_day_of_week": "double",
    "pickup_month": "double",
    "pickup_day": "double",
    "pickup_quarter": "double",
    "pickup_season": "string",
    "pickup_day_of_year": "double",
    "pickup_week_of_year": "double",
    "pickup_is_holiday": "int",
    "pickup_part_of_day": "string",
    "manhattan_distance": "double",
    "bearing": "double",
    "pickup_zone": "string",
    "route_zone": "string",
    "same_zone": "double",
    "pickup_high_traffic": "int",
    "high_traffic_route": "int",
    "distance_hour_interaction": "double",
    "day_of_week_holiday_interaction": "double",
}

# Allowlist of weather and traffic columns that can be joined to a trip.
EXTERNAL_FEATURES = {
    "temperature": "double",
    "precipitation": "double",
    "wind_speed": "double",
    "weather_type": "string",
    "average_speed": "double",
    "traffic_congestion": "double",
}
