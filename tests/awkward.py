"""Copies of the sample tables with injected edge cases that commonly break jobs.

The edge cases are synthetic: nulls and non-finite values in every column that allows them,
duplicate rows, skew (one trip makes up a third of its table), and boundary times and coordinates.
"""

import random
from datetime import datetime

import pyarrow as pa

from tests.support import INF, NAN, SCHEMAS, Tables, read_arrow, make_trip

_NON_NULL_COLUMNS = {
    "trips_train": ["id"],
    "trips_test": ["id"],
    "trip_files": ["file_id", "file_path", "delivered_at"],
    "trip_lines": ["line_id", "received_at"],
    "trip_requests": ["request_id", "received_at", "body"],
    "weather": ["line_no"],
    "traffic": ["line_no"],
    "prediction_log": [
        "id",
        "logged_at",
        "batch_label",
        "model_used",
        "predicted_seconds",
    ],
    "training_runs": ["run_id", "run_name", "run_status", "started_at"],
    "run_metrics": ["run_id", "metric_name", "step", "metric_value", "logged_at"],
    "model_files": ["listing_id", "model_name", "source_path"],
}
_TABLES_ALLOWING_DUPLICATES = (
    "trips_train",
    "trips_test",
    "trip_requests",
    "run_metrics",
)

_EDGE_CASE_TRIPS = [
    make_trip(id="skipped hour", pickup_datetime=datetime(2021, 3, 14, 2, 30)),
    make_trip(id="doubled hour", pickup_datetime=datetime(2021, 11, 7, 1, 30)),
    make_trip(id="fraction", pickup_datetime=datetime(2021, 6, 18, 23, 59, 59, 999999)),
    make_trip(
        id="before the epoch",
        pickup_datetime=datetime(1969, 12, 31, 23, 59, 59, 500000),
    ),
    make_trip(id="observed new year", pickup_datetime=datetime(2021, 12, 31, 5)),
    make_trip(
        id="negative zero",
        pickup_latitude=-0.004,
        pickup_longitude=-0.0,
        dropoff_latitude=0.004,
    ),
    make_trip(id="cell border", pickup_latitude=40.005, pickup_longitude=-73.875),
    make_trip(
        id="city border",
        pickup_latitude=41.0,
        pickup_longitude=-74.25,
        dropoff_longitude=-73.7,
    ),
    make_trip(id='"quoted", \r\nover\rlines', store_and_fwd_flag="\u2003y\u3000"),
    make_trip(
        id="",
        vendor_id=2**40,
        passenger_count=-(2**31),
        store_and_fwd_flag="\U0001f695",
    ),
]


def write_edge_case_copy(source_dir, output_dir):
    tables, rng = Tables(output_dir), random.Random(7)
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        source = read_arrow(source_dir, name)
        rows = source.to_pylist()
        hot_key_row = dict(rows[len(rows) // 2])
        for row in rows:
            for field in source.schema:
                if pa.types.is_floating(field.type) and rng.random() < 0.03:
                    row[field.name] = rng.choice([NAN, INF, -INF])
                elif field.name not in non_null_columns and rng.random() < 0.04:
                    row[field.name] = None
        if name.startswith("trips_"):
            rows += _EDGE_CASE_TRIPS
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [hot_key_row] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        for part in range(3):
            tables.add(name, pa.Table.from_pylist(rows[part::3], source.schema))
    return tables.dir


def write_empty_tables(output_dir):
    tables = Tables(output_dir)
    for name in SCHEMAS:
        tables.add(name, [])
    return tables.dir
