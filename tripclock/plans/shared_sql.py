"""Shared DuckDB SQL expressions and common table expressions (CTEs)."""

COORDINATES = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]

FEATURES = """vendor_id, passenger_count, pickup_longitude, pickup_latitude, store_and_fwd_flag,
    haversine_distance, pickup_hour, pickup_day_of_week, pickup_month, pickup_day, pickup_quarter,
    pickup_season, pickup_day_of_year, pickup_week_of_year, pickup_is_holiday, pickup_part_of_day,
    manhattan_distance, bearing, pickup_zone, route_zone, same_zone, pickup_high_traffic,
    high_traffic_route, distance_hour_interaction, day_of_week_holiday_interaction"""
EXTERNAL_FEATURES = "temperature, precipitation, wind_speed, weather_type, average_speed, traffic_congestion"

STRING_COLUMNS = [
    "pickup_season",
    "pickup_part_of_day",
    "pickup_zone",
    "route_zone",
    "weather_type",
]
FLAG_COLUMNS = [
    "store_and_fwd_flag",
    "pickup_is_holiday",
    "pickup_high_traffic",
    "high_traffic_route",
]


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def get_numeric_columns(columns: str) -> list[str]:
    return [
        name
        for name in map(str.strip, columns.split(","))
        if name not in STRING_COLUMNS
    ]


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def zone(prefix: str) -> str:
    cell_template = """CASE WHEN round_even(@ * 100, 0) = 0 THEN if(signbit(@), '-0.0', '0.0')
        ELSE (round_even(@ * 100, 0) / 100)::VARCHAR END"""
    return expand_template(
        cell_template, [f"{prefix}_latitude", f"{prefix}_longitude"], " || '_' || "
    )


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST({expr} AS TIMESTAMP) END"""


def parse_decimal_sql(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = finite_or_null_sql(f"TRY_CAST(trim({expr}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {value} END"


def parse_integer_sql(expr: str, sql_type: str) -> str:
    return f"CASE WHEN ({parse_decimal_sql(expr)}) % 1 = 0 THEN TRY_CAST(trim({expr}) AS {sql_type}) END"


def calendar_features_sql(prefix: str) -> str:
    def is_fixed_holiday_sql(day: str) -> str:
        return f"""(strftime({day}, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
            OR strftime({day}, '%m-%d') = '06-19' AND year({day}) >= 2021)"""

    ts = f"{prefix}_datetime"
    nth_weekday = f"[month({ts}), isodow({ts}), (day({ts}) + 6) // 7]"
    return f"""hour({ts})::INT AS {prefix}_hour, (isodow({ts}) - 1)::INT AS {prefix}_day_of_week,
        month({ts})::INT AS {prefix}_month,
        CASE WHEN month({ts}) IN (12, 1, 2) THEN 'winter' WHEN month({ts}) <= 5 THEN 'spring'
            WHEN month({ts}) <= 8 THEN 'summer' WHEN month({ts}) <= 11 THEN 'autumn'
        END AS {prefix}_season,
        dayofyear({ts})::INT AS {prefix}_day_of_year, weekofyear({ts})::INT AS {prefix}_week_of_year,
        if({ts} IS NOT NULL AND (
            {nth_weekday} IN ([2, 1, 3], [9, 1, 1], [10, 1, 2], [11, 4, 4])
            OR {nth_weekday} = [1, 1, 3] AND year({ts}) >= 1986
            OR month({ts}) = 5 AND isodow({ts}) = 1 AND month({ts}::DATE + 7) = 6
            OR isodow({ts}) <= 5 AND {is_fixed_holiday_sql(ts)}
            OR isodow({ts}) = 5 AND {is_fixed_holiday_sql(f"{ts}::DATE + 1")}
            OR isodow({ts}) = 1 AND {is_fixed_holiday_sql(f"{ts}::DATE - 1")}), 1, 0) AS {prefix}_is_holiday,
        CASE WHEN hour({ts}) < 6 THEN 'night' WHEN hour({ts}) < 12 THEN 'morning'
            WHEN hour({ts}) < 18 THEN 'afternoon' WHEN hour({ts}) < 24 THEN 'evening'
        END AS {prefix}_part_of_day"""


def derive_features_sql(source: str, cte_name: str) -> str:
    """Build a CTE with the columns of ``source`` plus all features that require no fitting."""
    return f"""{cte_name} AS (
    SELECT *, pickup_zone || '_to_' || dropoff_zone AS route_zone,
        (pickup_zone = dropoff_zone)::INT AS same_zone,
        haversine_distance * pickup_hour AS distance_hour_interaction,
        pickup_day_of_week * pickup_is_holiday AS day_of_week_holiday_interaction
    FROM (
        SELECT *, {calendar_features_sql("pickup")},
            day(pickup_datetime)::INT AS pickup_day,
            quarter(pickup_datetime)::INT AS pickup_quarter,
            radians(pickup_latitude) AS a, radians(dropoff_latitude) AS b,
            radians(dropoff_longitude - pickup_longitude) AS turn,
            2 * 6371 * asin(sqrt(pow(sin((b - a) / 2), 2) + cos(a) * cos(b) * pow(sin(
                (radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2)))
                AS haversine_distance,
            abs(dropoff_latitude - pickup_latitude) + abs(dropoff_longitude - pickup_longitude)
                AS manhattan_distance,
            (degrees(atan2(sin(turn) * cos(b), cos(a) * sin(b) - sin(a) * cos(b) * cos(turn)))
                + 360) % 360 AS bearing,
            {zone("pickup")} AS pickup_zone, {zone("dropoff")} AS dropoff_zone
        FROM {source}))"""


def _clip_sql(column: str, lower: float, upper: float) -> str:
    return f"if({column} < {lower}, {lower}, if({column} > {upper}, {upper}, {column})) AS {column}"


CLIP_EXPRESSIONS = f"""{_clip_sql("passenger_count", 1, 6)}, {_clip_sql("pickup_latitude", 40.5, 41.0)},
    {_clip_sql("pickup_longitude", -74.25, -73.7)}, {_clip_sql("haversine_distance", 0, 100)},
    {_clip_sql("distance_hour_interaction", 0, 2400)},
    if(regexp_full_match(store_and_fwd_flag, '[\\s\\v\\x85\\pZ]*[Yy][\\s\\v\\x85\\pZ]*'), 1, 0)
        AS store_and_fwd_flag"""

BUSY_FLAGS = """if(pickup_zone IN (SELECT zone FROM busy), 1, 0) AS pickup_high_traffic,
    if(dropoff_zone IN (SELECT zone FROM busy), 1, 0) AS dropoff_high_traffic,
    if(pickup_zone IN (SELECT zone FROM busy) OR dropoff_zone IN (SELECT zone FROM busy), 1, 0)
        AS high_traffic_route"""

RAW_CTE = """raw AS (
    SELECT 'train' AS dataset, * FROM trips_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM trips_test)"""

TRIPS_CTE = f"""{RAW_CTE},
readable AS (
    SELECT * REPLACE ({expand_template(finite_or_null_sql("@") + " AS @", [*COORDINATES, "trip_duration"])}) FROM raw),
{derive_features_sql("readable", "trips")},
train AS (FROM trips WHERE dataset = 'train'),
test AS (FROM trips WHERE dataset = 'test'),
visited AS (
    SELECT zone, count(*) AS visits
    FROM (SELECT unnest([pickup_zone, dropoff_zone]) AS zone FROM train)
    WHERE zone IS NOT NULL GROUP BY zone),
busy AS (
    SELECT *, quantile_cont(visits, 0.9) OVER () AS threshold FROM visited
    QUALIFY visits >= threshold - 1e-9)"""

EXTERNAL_ROWS_CTE = f"""readings AS (
    SELECT {parse_timestamp_sql("pickup_datetime")} AS reading_time, line_no AS reading_no,
        {expand_template(finite_or_null_sql("@") + " AS @", ["temperature", "precipitation", "wind_speed"])}, weather_type
    FROM weather QUALIFY row_number() OVER (PARTITION BY reading_time ORDER BY line_no) = 1),
roads AS (
    SELECT pickup_zone AS road_from, dropoff_zone AS road_to, line_no AS road_no,
        {expand_template(finite_or_null_sql("@") + " AS @", ["average_speed", "traffic_congestion"])}
    FROM traffic
    QUALIFY row_number() OVER (PARTITION BY pickup_zone, dropoff_zone ORDER BY line_no) = 1)"""

ENRICHED_CTE = f"""{TRIPS_CTE}, {EXTERNAL_ROWS_CTE},
enriched AS (
    FROM trips
    LEFT JOIN readings ON pickup_datetime IS NOT DISTINCT FROM reading_time
    LEFT JOIN roads ON pickup_zone IS NOT DISTINCT FROM road_from
        AND dropoff_zone IS NOT DISTINCT FROM road_to)"""

_IMPUTED_COLUMNS = [
    name
    for name in get_numeric_columns(f"{FEATURES}, {EXTERNAL_FEATURES}")
    if name not in FLAG_COLUMNS
]

CLEANED_CTES = f"""{ENRICHED_CTE},
unfilled AS (SELECT * REPLACE ({CLIP_EXPRESSIONS}), {BUSY_FLAGS} FROM enriched),
medians AS (SELECT {expand_template("median(@::DOUBLE) AS @", _IMPUTED_COLUMNS)} FROM unfilled WHERE dataset = 'train'),
cleaned AS (
    SELECT * REPLACE (
        {expand_template("coalesce(@, (SELECT medians.@ FROM medians)) AS @", _IMPUTED_COLUMNS)},
        {expand_template("coalesce(@, 'unknown') AS @", STRING_COLUMNS)})
    FROM unfilled),
cleaned_train AS (FROM cleaned WHERE dataset = 'train')"""

LOG_CTE = f"""log AS (
    SELECT *, abs(predicted_seconds - actual_seconds) AS absolute_error
    FROM (
        SELECT * REPLACE (
            {expand_template(finite_or_null_sql("@") + " AS @", ["predicted_seconds", "actual_seconds", *COORDINATES])})
        FROM prediction_log))"""

REQUEST_FIELDS = ["vendor_id", "passenger_count", "pickup_datetime", *COORDINATES]
_REQUEST_JSON_KEYS = [*REQUEST_FIELDS, "store_and_fwd_flag", "algorithm"]
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d)(?:(:\d\d)(\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?$"
)

REQUESTS_CTES = f"""bodies AS (
    SELECT DISTINCT request_id, received_at,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM trip_requests),
members AS (
    SELECT request_id, received_at, object, list_reverse(json_keys(object)) AS names,
        list_reverse(json_extract_string(object, '$.*')) AS texts,
        {expand_template("texts[list_position(names, '@')] AS raw_@", _REQUEST_JSON_KEYS)},
        regexp_extract(raw_pickup_datetime, '{_ISO_TIMESTAMP_PATTERN}', ['d', 'hm', 's', 'f']) AS t
    FROM bodies),
typed AS (
    SELECT request_id, received_at, object, {parse_integer_sql("raw_vendor_id", "BIGINT")} AS vendor_id,
        CASE WHEN ({parse_integer_sql("raw_passenger_count", "INT")}) BETWEEN 0 AND 9
            THEN {parse_integer_sql("raw_passenger_count", "INT")} END AS passenger_count,
        ({parse_timestamp_sql("(t.d || ' ' || t.hm || coalesce(nullif(t.s, ''), ':00'))")})
            + to_microseconds(rpad(coalesce(t.f, '')[2:7], 6, '0')::INT) AS pickup_datetime,
        {expand_template(parse_decimal_sql("raw_@") + " AS @", COORDINATES)},
        CASE WHEN NOT list_contains(names, 'store_and_fwd_flag') THEN 'N'
            WHEN raw_store_and_fwd_flag IN ('Y', 'N') THEN raw_store_and_fwd_flag
        END AS store_and_fwd_flag,
        CASE WHEN raw_algorithm IS NULL THEN 'gradient_boosting'
            WHEN raw_algorithm IN ('gradient_boosting', 'linear_regression') THEN raw_algorithm
        END AS algorithm
    FROM members),
requests AS (
    SELECT *, CASE WHEN object IS NULL THEN ['body']
        ELSE flatten([{expand_template("if(@ IS NULL, ['@'], [])", sorted(_REQUEST_JSON_KEYS))}]) END AS errors,
        len(errors) = 0 AS is_valid
    FROM typed),
{derive_features_sql("(FROM requests WHERE is_valid)", "valid")}"""
