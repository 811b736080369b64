"""DuckDB SQL equivalents of the scaling and encoding jobs."""

from tripclock.plans.shared_sql import (
    COORDINATES,
    REQUESTS_CTES,
    TRIPS_CTE,
    expand_template,
)

_NUMERIC_COLUMNS = ["vendor_id", "passenger_count", *COORDINATES, "haversine_distance"]
_CATEGORICAL_COLUMNS = [
    "pickup_season",
    "pickup_part_of_day",
    "pickup_zone",
    "route_zone",
]
_NAMES = f"""[{expand_template("'@'", _CATEGORICAL_COLUMNS)}]"""
_LEVELS = f"""[{expand_template("coalesce(@, 'unknown')", _CATEGORICAL_COLUMNS)}]"""

_VOCABULARY_CTE = f"""{TRIPS_CTE},
labelled AS (FROM train WHERE trip_duration IS NOT NULL),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY list_position({_NAMES}, feature), level) - 1)::INT
            AS position,
        row_number() OVER (PARTITION BY feature ORDER BY trips DESC, level) = 1 AS is_most_frequent
    FROM (
        SELECT *, count(*) AS trips
        FROM (SELECT unnest({_NAMES}) AS feature, unnest({_LEVELS}) AS level FROM labelled)
        GROUP BY ALL))"""

_Z_SCORE = """(coalesce(@, (SELECT median(@::DOUBLE) FROM labelled)) - (SELECT favg(@) FROM filled))
    / (SELECT if(min(@) = max(@), 1, stddev_pop(@)) FROM filled) AS z_@"""

STANDARDISE_FEATURES = f"""
WITH {_VOCABULARY_CTE},
filled AS (SELECT {expand_template("coalesce(@, median(@::DOUBLE) OVER ()) AS @", _NUMERIC_COLUMNS)} FROM labelled)
SELECT id, {expand_template(_Z_SCORE, _NUMERIC_COLUMNS)} FROM test"""

CATEGORY_LEVELS = f"WITH {_VOCABULARY_CTE} FROM vocabulary"

_POSITION = """(
    SELECT position FROM vocabulary WHERE feature = '@' AND level = coalesce(@, 'unknown'))"""

ONE_HOT_ENCODE = f"""
WITH {_VOCABULARY_CTE}
SELECT id, (SELECT count(*) FROM vocabulary)::INT AS width,
    list_sort(list_distinct([{expand_template(_POSITION, _CATEGORICAL_COLUMNS)}])) AS active_positions
FROM test"""


def _unseen_rates_sql(source: str, table: str) -> str:
    template = f"""SELECT '{source}' AS source, '@' AS feature, count(*) AS row_count,
        count(DISTINCT found) AS levels, count(*) FILTER (unseen) AS unseen_rows,
        count(DISTINCT found) FILTER (unseen) AS unseen_levels,
        unseen_rows / nullif(row_count, 0) AS unseen_share
    FROM (
        SELECT found, found NOT IN (SELECT level FROM vocabulary WHERE feature = '@') AS unseen
        FROM (SELECT coalesce(@, 'unknown') AS found FROM {table}))"""
    return expand_template(template, _CATEGORICAL_COLUMNS, " UNION ALL ")


UNSEEN_LEVEL_RATES = f"""
WITH {_VOCABULARY_CTE}, {REQUESTS_CTES}
{_unseen_rates_sql("test", "test")} UNION ALL {_unseen_rates_sql("requests", "valid")}"""
