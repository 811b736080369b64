"""Test files, feeds and requests against pure-Python parsers. Malformed inputs are synthetic."""

import csv
import gzip
import io
import json
import math
import random
import re
import zipfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_table_df,
    collect_rows,
    make_trip,
)
from tripclock.schema import (
    COORDINATE_COLUMNS,
    REQUEST_COLUMNS,
    SERVED_MODELS,
    TRIP_SCHEMA,
    UNLABELLED_TRIP_SCHEMA,
)
from tripclock.sources.deliveries import parse_deliveries
from tripclock.sources.inputs import read_trips
from tripclock.sources.stored_trips import TripStore
from tripclock.sources.zip_files import read_zipped_csv, write_zipped_csv

HEADER = ",".join(TRIP_SCHEMA.names)

NUMBER_STRINGS = [
    *[
        "2",
        " 2 ",
        "+2",
        "-0",
        "2.",
        "2.0",
        ".5",
        "1.5",
        "20e-1",
        "1E2",
        "0e99999999999",
        "007",
    ],
    *[
        "2147483648",
        "9223372036854775807",
        "9223372036854775807.0",
        "-9223372036854775808",
    ],
    *[
        "9223372036854775808",
        "1.00000000000000000000000000001",
        "1e999",
        "1e-999",
        "1e19",
    ],
    *["", " ", ".", "-", "e5", "two", "NaN", "-inf", "12d", "0x10", "1_0", "1,5"],
    *["\t2", "2\n", "２"],
]
TIMESTAMP_STRINGS = [
    *[
        "2021-02-28 23:59:59",
        "2020-02-29 00:00:00",
        "2021-03-14 02:30:00",
        "0001-01-01 00:00:00",
    ],
    *[
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ],
    *[
        "2021-01-01T00:00:00",
        "2021-1-1 0:0:0",
        "2021-01-01",
        " 2021-01-01 00:00:00",
        "",
    ],
]


def reference_parse_value(name, text):
    if not text or name in ("id", "store_and_fwd_flag"):
        return text or None
    if name.endswith("datetime"):
        return (
            reference_parse_timestamp(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text)
            else None
        )
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    if name not in ("vendor_id", "passenger_count"):
        return float(text) if math.isfinite(float(text)) else None
    value = Decimal(text)
    limit = 2**63 if name == "vendor_id" else 2**31
    return int(value) if -limit <= value < limit and value == int(value) else None


def reference_parse_timestamp(text):
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def make_csv_line(**overrides):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(make_trip(**overrides).values())
    return buffer.getvalue().removesuffix("\r\n")


def make_zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_file_rows(*files):
    return [
        {"file_id": file_id, "file_path": path, "file_bytes": content}
        for file_id, (path, content) in enumerate(files, 10)
    ]


def reference_load(files):
    for file in files:
        content = file["file_bytes"] or b""
        try:
            if file["file_path"].endswith(".zip"):
                archive = zipfile.ZipFile(io.BytesIO(content))
                (member,) = [
                    name for name in archive.namelist() if name.endswith(".csv")
                ]
                content = archive.read(member)
            header, *lines = re.split("\r?\n", content.decode("utf-8-sig"))
        except (zipfile.BadZipFile, ValueError):
            continue
        columns = next(csv.reader([header]), [])
        for line_no, line in enumerate(lines, 2):
            try:
                raw_values = dict(
                    zip(columns, next(csv.reader([line], strict=True), []), strict=True)
                )
            except (csv.Error, ValueError):
                continue
            row = {
                name: reference_parse_value(name, raw_values.get(name))
                for name in TRIP_SCHEMA.names
            }
            if all(
                row[name] or not raw_values.get(name)
                for name in row
                if name.endswith("datetime")
            ):
                yield {"file_id": file["file_id"], "line_no": line_no, **row}


def test_large_file_is_parsed_in_blocks_across_partitions(spark):
    text = "\r\n".join(
        [HEADER, *(make_csv_line(id=f"é{n}") if n % 7 else "" for n in range(500))]
    )
    files = make_file_rows(
        ("a.csv", text.encode()), ("b.zip", make_zip_bytes({"b.csv": text}))
    )
    parsed_df = parse_deliveries(
        make_table_df(spark, "trip_files", files), block_bytes=1000
    )
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 2
    assert_same_rows(
        parsed_df.select("file_id", "line_no", *TRIP_SCHEMA.names),
        list(reference_load(files)),
    )


def test_read_trips_supports_zip_and_csv(spark, tmp_path):
    members = {"train.csv": f"{HEADER}\n{make_csv_line()}"}
    (tmp_path / "trips_train.zip").write_bytes(make_zip_bytes(members))
    unlabelled_trip = {name: make_trip()[name] for name in UNLABELLED_TRIP_SCHEMA.names}
    csv_row = dict(sorted((unlabelled_trip | {"passenger_count": "two"}).items()))
    text = "\r\n".join(
        ",".join(map(str, fields)) for fields in (csv_row, csv_row.values())
    )
    (tmp_path / "trips_test.csv").write_text(text)
    trip_dfs = read_trips(spark, str(tmp_path))
    assert collect_rows(trip_dfs["train"]) == [make_trip()]
    assert (
        read_trips(spark, str(tmp_path))["train"].inputFiles()
        == trip_dfs["train"].inputFiles()
    )
    assert collect_rows(trip_dfs["test"]) == [
        unlabelled_trip | {"passenger_count": None}
    ]

    (tmp_path / "trips_test.csv").write_text(text.replace("03-14", "02-30"))
    with pytest.raises(Exception, match="Unreadable pickup_datetime"):
        read_trips(spark, str(tmp_path))["test"].collect()

    (tmp_path / "trips_train.zip").write_bytes(
        make_zip_bytes(members | {"other.csv": ""})
    )
    with pytest.raises(ValueError, match="trips_train.zip: member_count"):
        read_trips(spark, str(tmp_path))


def test_upsert_is_incremental_and_atomic(spark, workspace):
    def make_updates_df(*updates):
        trips = [
            make_trip(id=trip_id, vendor_id=line_id) for trip_id, line_id in updates
        ]
        return make_table_df(spark, "trips_train", trips).selectExpr(
            "*", "vendor_id AS line_id"
        )

    def collect_changes():
        return sorted(
            map(tuple, store.read().select("id", "change", "line_id").collect())
        )

    def count_rows_on_disk():
        files = Path(workspace.path).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    store = TripStore(workspace)
    store.create(
        make_table_df(
            spark, "trips_train", [make_trip(id=trip_id) for trip_id in "aabb"]
        )
    )
    assert collect_changes() == [(trip_id, "kept", None) for trip_id in "aabb"]
    store.update(make_updates_df(("a", 5), ("c", 6)))
    store.update(make_updates_df(("a", 4), ("c", 7), ("c", 7)))
    expected = [
        ("a", "updated", 5),
        ("b", "kept", None),
        ("b", "kept", None),
        ("c", "inserted", 7),
    ]
    assert (collect_changes(), count_rows_on_disk()) == (expected, 4 + 2 + 2)

    version = store.version()
    with pytest.raises(Exception, match="feed broke"):
        store.update(
            make_updates_df(("b", 9)).filter(
                "assert_true(line_id < 0, 'feed broke') IS NULL"
            )
        )
    assert (collect_changes(), store.version()) == (expected, version)


def make_export_edge_cases():
    rng = random.Random(2)
    chars = ',"\\\r\n\t #\0\ufeff\u2028\x85é\U0001f695x'
    strings = ["".join(rng.choices(chars, k=rng.randint(1, 4))) for _ in range(3000)]
    rows = [
        make_trip(id=a, store_and_fwd_flag=b)
        for a, b in zip(strings, ["id", "null", *strings])
    ]
    rows += [
        make_trip(trip_duration=value) for value in (0.1 + 0.2, 5e-324, 2e23, -1.7e308)
    ]
    rows += [
        make_trip(pickup_datetime=datetime(y, 3, 14, 2, 30, 0, 1200))
        for y in (5, 1582, 2021)
    ]
    return rows


def test_zipped_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    rows = make_export_edge_cases()
    for name, input_rows in {"full": rows, "empty": []}.items():
        df = make_table_df(spark, "trips_train", input_rows)
        write_zipped_csv(df, tmp_path / name, "trips.csv", member_bytes=20_000)
        reloaded_df = read_zipped_csv(spark, str(tmp_path / name), df.schema)
        assert sorted(map(repr, collect_rows(reloaded_df))) == sorted(
            map(repr, input_rows)
        )

    ids = []
    for path in tmp_path.glob("*/*.zip"):
        with zipfile.ZipFile(path) as archive:
            assert archive.namelist() == ["trips.csv"] and archive.testzip() is None
            text = archive.read("trips.csv").decode()
        assert text.startswith(HEADER) and len(text) < 21_000
        ids += [row["id"] for row in csv.DictReader(io.StringIO(text, newline=""))]
    assert sorted(ids) == sorted(row["id"] for row in rows)


def reference_parse_request(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(
            body, parse_constant=reject_constant, parse_float=str, parse_int=str
        )
    except (TypeError, ValueError):
        payload = None
    values = dict.fromkeys([*REQUEST_COLUMNS, "algorithm"])
    if not isinstance(payload, dict):
        return ["body"], values
    raw_values = {name: str(value) for name, value in payload.items()}
    for name in ("vendor_id", "passenger_count", *COORDINATE_COLUMNS):
        values[name] = reference_parse_value(name, raw_values.get(name))
    if values["passenger_count"] not in range(10):
        values["passenger_count"] = None
    iso_pattern = (
        r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?"
    )
    if match := re.fullmatch(iso_pattern, raw_values.get("pickup_datetime", "")):
        values["pickup_datetime"] = reference_parse_timestamp(match[1])
    if (flag := payload.get("store_and_fwd_flag", "N")) in ("Y", "N"):
        values["store_and_fwd_flag"] = flag
    if (algorithm := payload.get("algorithm")) in (None, *SERVED_MODELS):
        values["algorithm"] = algorithm or "gradient_boosting"
    errors = sorted(name for name, value in values.items() if value is None)
    return errors, dict.fromkeys(values) if errors else values
