"""Helpers for building small input tables and comparing results regardless of row order."""

import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tripclock.schema import REQUEST_COLUMNS, TRIP_SCHEMA, UNLABELLED_TRIP_SCHEMA

NAN, INF = math.nan, math.inf

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_ENTRIES_TYPE = pa.list_(pa.struct({"entry_key": _TEXT, "entry_value": _TEXT}))

SCHEMAS = {
    "trips_train": to_arrow_schema(TRIP_SCHEMA),
    "trips_test": to_arrow_schema(UNLABELLED_TRIP_SCHEMA),
    "trip_files": pa.schema(
        {
            "file_id": _LONG,
            "file_path": _TEXT,
            "delivered_at": _TIME,
            "file_bytes": pa.binary(),
        }
    ),
    "trip_lines": pa.schema(
        {"line_id": _LONG, "received_at": _TIME, "line_text": _TEXT}
    ),
    "trip_requests": pa.schema(
        {"request_id": _LONG, "received_at": _TIME, "body": _TEXT}
    ),
    "weather": pa.schema(
        {
            "line_no": _LONG,
            "pickup_datetime": _TEXT,
            "weather_type": _TEXT,
            "station": _TEXT,
        }
        | dict.fromkeys(["temperature", "precipitation", "wind_speed"], _DOUBLE)
    ),
    "traffic": pa.schema(
        {"line_no": _LONG, "pickup_zone": _TEXT, "dropoff_zone": _TEXT, "remark": _TEXT}
        | dict.fromkeys(
            ["average_speed", "traffic_congestion", "trip_duration"], _DOUBLE
        )
    ),
    "prediction_log": pa.schema(
        {"id": _LONG, "logged_at": _TIME, "batch_label": _TEXT, "model_used": _TEXT}
        | dict.fromkeys(["predicted_seconds", "actual_seconds"], _DOUBLE)
        | {
            name: to_arrow_schema(TRIP_SCHEMA).field(name).type
            for name in REQUEST_COLUMNS
        }
    ),
    "training_runs": pa.schema(
        {"run_id": _LONG, "run_name": _TEXT, "run_status": _TEXT}
        | {
            "started_at": _TIME,
            "ended_at": _TIME,
            "params": _ENTRIES_TYPE,
            "run_tags": _ENTRIES_TYPE,
        }
    ),
    "run_metrics": pa.schema(
        {"run_id": _LONG, "metric_name": _TEXT, "step": pa.int32()}
        | {"metric_value": _DOUBLE, "logged_at": _TIME}
    ),
    "model_files": pa.schema(
        {"listing_id": _LONG, "model_name": _TEXT, "source_path": _TEXT}
        | {"size_bytes": _LONG, "saved_at": _TIME}
    ),
}


def make_trip(**overrides):
    """Return a default trip record (Monday morning, about 3 km) with ``overrides`` applied."""
    defaults = {
        "id": "t1",
        "vendor_id": 1,
        "pickup_datetime": datetime(2016, 3, 14, 9, 30),
        "dropoff_datetime": datetime(2016, 3, 14, 9, 42),
        "passenger_count": 1,
        "pickup_longitude": -73.9855,
        "pickup_latitude": 40.758,
        "dropoff_longitude": -73.9654,
        "dropoff_latitude": 40.7829,
        "store_and_fwd_flag": "N",
        "trip_duration": 720.0,
    }
    return defaults | overrides


def make_table_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the schema of the named input table."""
    table = pa.Table.from_pylist(list(rows), SCHEMAS[table_name])
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_trips_df(spark, *rows):
    return make_table_df(spark, "trips_train", rows)


class Tables:
    """A directory of test tables. Each ``add`` call appends one Parquet file to a table."""

    def __init__(self, data_dir):
        self.dir = str(data_dir)

    def add(self, name, rows):
        table = (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(rows, SCHEMAS[name])
        )
        table_dir = Path(self.dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        pq.write_table(table, table_dir / f".{file_name}")
        (table_dir / f".{file_name}").rename(table_dir / file_name)
        return self

    def copy(self, source_dir, *names):
        for name in names:
            self.add(name, read_arrow(source_dir, name))
        return self


def read_arrow(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_sql(data_dir, sql):
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as dicts, in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(table.to_pylist(), key=_order)


def collect_column(result, column):
    return [row[column] for row in collect_rows(result)]


def assert_same_rows(actual, expected):
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = (
        sorted(expected, key=_order)
        if isinstance(expected, list)
        else collect_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert list(row) == list(expected_row)
        mismatches = {
            c: (row[c], expected_row[c])
            for c in row
            if not _values_match(row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _normalised_schema(actual) == _normalised_schema(expected)
    assert_same_rows(actual, expected)


def _normalised_schema(table):
    return [
        (field.name, re.sub(r"\w+: | not null", "", str(field.type)))
        for field in table.schema
    ]


def _order(row):
    exact_key = [
        repr(None if isinstance(value, float) else value) for value in row.values()
    ]
    float_key = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else ""
        for value in row.values()
    ]
    return exact_key, float_key


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
