"""DuckDB SQL reference queries for the ingest jobs."""

from tripclock.plans.shared_sql import (
    COORDINATES,
    REQUEST_FIELDS,
    REQUESTS_CTES,
    TRIPS_CTE,
    parse_timestamp_sql,
    parse_decimal_sql,
    expand_template,
    parse_integer_sql,
)

_CONVERSIONS = {
    "id": "nullif(raw_id, '')",
    "vendor_id": parse_integer_sql("raw_vendor_id", "BIGINT"),
    "pickup_datetime": parse_timestamp_sql("raw_pickup_datetime"),
    "dropoff_datetime": parse_timestamp_sql("raw_dropoff_datetime"),
    "passenger_count": parse_integer_sql("raw_passenger_count", "INT"),
    **{name: parse_decimal_sql(f"raw_{name}") for name in COORDINATES},
    "store_and_fwd_flag": "nullif(raw_store_and_fwd_flag, '')",
    "trip_duration": parse_decimal_sql("raw_trip_duration"),
}
_COLUMNS = ", ".join(_CONVERSIONS)
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'

_LINES_CTE = f"""fields AS (
    SELECT line_id, list_transform(regexp_extract_all(',' || line_text, ',{_FIELD_PATTERN}', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS f,
        CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{10}}') THEN 'malformed'
            WHEN regexp_matches(line_text, '^(id|"id"),') THEN 'header'
            WHEN regexp_matches(line_text, '^("")?,') THEN 'no_id' ELSE 'ok' END AS status
    FROM trip_lines),
lines AS (
    SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in _CONVERSIONS.items())}
    FROM (
        SELECT line_id, status, {
    ", ".join(f"if(status = 'ok', f[{i}], NULL) AS raw_{name}" for i, name in enumerate(_CONVERSIONS, 1))
}
        FROM fields))"""

STAGE_RAW_FILES = """
WITH firsts AS (
    SELECT file_path, min(file_id) AS first_id, arg_min(file_bytes, file_id) AS staged
    FROM trip_files WHERE file_bytes IS NOT NULL GROUP BY file_path)
SELECT file_path, if(first_id IS NULL, 'no_source', 'staged') AS status, first_id AS file_id,
    octet_length(staged) AS size_bytes, md5(staged) AS md5,
    count(file_bytes) FILTER (f.file_id > first_id) AS skipped,
    count(*) FILTER (file_bytes <> staged) AS changed
FROM trip_files f LEFT JOIN firsts USING (file_path)
GROUP BY file_path, first_id, staged"""

PARSE_TRIP_LINES = f"WITH {_LINES_CTE} SELECT line_id, status, {_COLUMNS} FROM lines"

LINE_PARSE_FAILURES = f"WITH {_LINES_CTE} " + expand_template(
    """SELECT '@' AS column_name, count(*) AS records, count(*) FILTER (raw_@ = '') AS empty_fields,
        count(*) FILTER (bad) AS unreadable_fields, min(line_id) FILTER (bad) AS first_line_id,
        arg_min(raw_@, line_id) FILTER (bad) AS first_text, unreadable_fields = 0 AS strict_ok
    FROM (SELECT *, raw_@ <> '' AND @ IS NULL AS bad FROM lines WHERE status = 'ok')""",
    [name for name in _CONVERSIONS if name not in ("id", "store_and_fwd_flag")],
    " UNION ALL ",
)

UPSERT_TRIP_LINES = f"""
WITH {TRIPS_CTE}, {_LINES_CTE},
newest AS (FROM lines WHERE status = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY id))
SELECT {_COLUMNS}, 'kept' AS change, NULL::BIGINT AS line_id FROM train ANTI JOIN newest USING (id)
UNION ALL
SELECT {_COLUMNS}, if(id IN (SELECT id FROM train), 'updated', 'inserted'), line_id FROM newest"""

VALIDATE_REQUESTS = f"""
WITH {REQUESTS_CTES}
SELECT request_id, is_valid, errors,
    {expand_template("if(is_valid, @, NULL) AS @", [*REQUEST_FIELDS, "store_and_fwd_flag"])},
    if(is_valid, algorithm, NULL) AS model_used
FROM requests"""

EXPORT_TRIPS_CSV = f"""
WITH {TRIPS_CTE}
SELECT * REPLACE ({expand_template("nullif(@, '') AS @", ["id", "store_and_fwd_flag"])}) FROM readable"""
