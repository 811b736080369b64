"""DuckDB SQL equivalents of the profiling jobs that produce exact results."""

from itertools import combinations

from tripclock.plans.shared_sql import (
    CLEANED_CTES,
    COORDINATES,
    FEATURES,
    TRIPS_CTE,
    expand_template,
    get_numeric_columns,
)
from tripclock.schema import TRIP_SCHEMA, UNLABELLED_TRIP_SCHEMA

_MAIN_COLUMNS = [
    "passenger_count",
    "haversine_distance",
    "manhattan_distance",
    "bearing",
    "trip_duration",
]
_DESCRIBE_COLUMNS = ["vendor_id", "passenger_count", *COORDINATES, "haversine_distance"]

TIME_UNITS_CTE = """timed AS (
    SELECT unnest(['hour', 'day_of_week', 'month']) AS time_unit,
        unnest([pickup_hour, pickup_day_of_week, pickup_month]) AS unit_value, trip_duration
    FROM train WHERE pickup_datetime IS NOT NULL)"""


def _unpivot_sql(source: str, columns: list[str]) -> str:
    return expand_template(
        f"SELECT '@' AS column_name, @::DOUBLE AS x FROM {source}",
        columns,
        " UNION ALL ",
    )


def _describe_sql(dataset: str, columns: list[str]) -> str:
    template = f"""SELECT '{dataset}' AS dataset, '@' AS column_name, count(x) AS value_count,
        avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS p25,
        median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
    FROM (SELECT @::DOUBLE AS x FROM {dataset})"""
    return expand_template(template, columns, " UNION ALL ")


def _histograms_sql(source: str, columns: list[str], bins: int) -> str:
    return f"""long AS (FROM ({_unpivot_sql(source, columns)}) WHERE x IS NOT NULL),
ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM long GROUP BY column_name),
placed AS (
    SELECT column_name, least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1}) AS bin, x
    FROM long JOIN ranges USING (column_name)),
histograms AS (
    SELECT column_name, bin::INT AS bin, lo + bin * (hi - lo) / {bins} AS lower_edge,
        lo + (bin + 1) * (hi - lo) / {bins} AS upper_edge, count(x) AS trips
    FROM (SELECT *, unnest(range({bins})) AS bin FROM ranges)
    LEFT JOIN placed USING (column_name, bin) GROUP BY ALL)"""


def _boxplot_sql(stage: str, source: str, columns: list[str]) -> str:
    template = f"""SELECT '{stage}' AS stage, '@' AS column_name, count(x) AS value_count,
        min(a) AS q1, median(x) AS median, min(b) AS q3,
        min(x) FILTER (x >= a - 1.5 * (b - a)) AS lower_whisker,
        max(x) FILTER (x <= b + 1.5 * (b - a)) AS upper_whisker,
        count(*) FILTER (x < a - 1.5 * (b - a)) AS low_outliers,
        count(*) FILTER (x > b + 1.5 * (b - a)) AS high_outliers
    FROM (
        SELECT x, quantile_cont(x, 0.25) OVER () AS a, quantile_cont(x, 0.75) OVER () AS b
        FROM (SELECT @::DOUBLE AS x FROM {source}))"""
    return expand_template(template, columns, " UNION ALL ")


TRIP_COLUMN_INFO = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, {position} AS position, '{field.name}' AS column_name,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count(x) FILTER (typeof(x) <> 'DOUBLE' OR x::VARCHAR NOT LIKE '%nan') AS value_count
    FROM (SELECT {field.name} AS x FROM trips_{dataset})"""
    for dataset, schema in (("train", TRIP_SCHEMA), ("test", UNLABELLED_TRIP_SCHEMA))
    for position, field in enumerate(schema, 1)
)

DESCRIBE_TRIPS = f"""
WITH {TRIPS_CTE}
{_describe_sql("train", [*_DESCRIBE_COLUMNS, "trip_duration"])} UNION ALL {_describe_sql("test", _DESCRIBE_COLUMNS)}"""

RAW_VALUE_COUNTS = expand_template(
    """SELECT '@' AS column_name, @::VARCHAR AS value_text, count(*) AS trips
    FROM trips_train WHERE @ IS NOT NULL GROUP BY ALL""",
    ["passenger_count", "vendor_id", "store_and_fwd_flag"],
    " UNION ALL ",
)

CLEANED_CATEGORY_COUNTS = f"""
WITH {CLEANED_CTES}
SELECT *, count(*) AS trips
FROM (
    SELECT unnest(['vendor_id', 'store_and_fwd_flag', 'pickup_season', 'pickup_part_of_day'])
            AS column_name,
        unnest([printf('%.1f', vendor_id), store_and_fwd_flag::VARCHAR, pickup_season,
            pickup_part_of_day]) AS value_text
    FROM cleaned_train)
GROUP BY ALL"""

TRIPS_BY_TIME = f"""
WITH {TRIPS_CTE}, {TIME_UNITS_CTE} SELECT time_unit, unit_value, count(*) AS trips FROM timed GROUP BY ALL"""

MEDIAN_DURATION_BY_TIME = f"""
WITH {TRIPS_CTE}, {TIME_UNITS_CTE}
SELECT time_unit, unit_value, count(*) AS trips, median(trip_duration) AS median_seconds
FROM timed WHERE trip_duration IS NOT NULL GROUP BY ALL"""

DISTANCE_HISTOGRAM = f"""
WITH {TRIPS_CTE}, {_histograms_sql("train", ["haversine_distance"], 50)}
SELECT * EXCLUDE column_name FROM histograms"""

FEATURE_HISTOGRAMS = f"""
WITH {CLEANED_CTES}, {_histograms_sql("cleaned_train", [*_MAIN_COLUMNS, "distance_hour_interaction"], 40)}
FROM histograms"""

BOXPLOT_STATS = f"""
WITH {CLEANED_CTES}
{_boxplot_sql("processed", "train", _MAIN_COLUMNS[:2])} UNION ALL {_boxplot_sql("cleaned", "cleaned_train", _MAIN_COLUMNS)}"""

_PAIRS = ", ".join(
    f"""{{'column_a': '{a}', 'column_b': '{b}', 'pair_count': count({a} + {b}), 'correlation':
        if(min({a} + 0 * {b}) < max({a} + 0 * {b}) AND min({b} + 0 * {a}) < max({b} + 0 * {a}),
            corr({a}, {b}), NULL)}}"""
    for a, b in combinations(
        sorted([*get_numeric_columns(FEATURES), "trip_duration"]), 2
    )
)

CORRELATION_MATRIX = f"""
WITH {CLEANED_CTES}
SELECT unnest(pairs, recursive := true) FROM (SELECT [{_PAIRS}] AS pairs FROM cleaned_train)"""
