"""Calendar expressions over local timestamps, independent of the session time zone."""

import operator
from collections import defaultdict
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY, THURSDAY, FRIDAY = 0, 3, 4

RUSH_HOURS = (7, 8, 9, 17, 18, 19)

# Seasons are three-month buckets from December; parts of day are six-hour buckets from midnight.
SEASONS = ("winter", "spring", "summer", "autumn")
PARTS_OF_DAY = ("night", "morning", "afternoon", "evening")

# US federal holidays on a fixed date: month, day, first year.
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, None),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, None),
    "Veterans Day": (11, 11, None),
    "Christmas Day": (12, 25, None),
}

# US federal holidays on a fixed weekday: month, earliest possible day, weekday, first year.
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, MONDAY, 1986),
    "Washington's Birthday": (2, 15, MONDAY, None),
    "Memorial Day": (5, 25, MONDAY, None),
    "Labor Day": (9, 1, MONDAY, None),
    "Columbus Day": (10, 8, MONDAY, None),
    "Thanksgiving Day": (11, 22, THURSDAY, None),
}


def season(time: Column) -> Column:
    return _name_at(SEASONS, F.month(time) % 12 / 3)


def part_of_day(time: Column) -> Column:
    return _name_at(PARTS_OF_DAY, F.hour(time) / 6)


def is_rush_hour(time: Column | str) -> Column:
    return F.hour(time).isin(*RUSH_HOURS)


def year_month(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.substring_index(F.to_date(time).cast("string"), "-", 2)


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in ``date_trunc``."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def utc_now() -> Column:
    """Return the query start time in UTC as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + (F.current_timestamp() - F.timestamp_seconds(F.lit(0)))


def is_holiday(time: Column) -> Column:
    """Return whether the timestamp falls on an observed US federal holiday."""
    day_code = _day_code(F.month(time), F.dayofmonth(time), F.weekday(time))
    conditions = [
        (
            day_code.isin(*codes)
            if first_year is None
            else day_code.isin(*codes) & (F.year(time) >= first_year)
        )
        for first_year, codes in _observed_holiday_codes().items()
    ]
    return reduce(operator.or_, conditions)


def _observed_holiday_codes() -> dict[int | None, list[int]]:
    """Return the (month, day, weekday) codes of observed holidays, keyed by first effective year.

    A fixed date on a Saturday is observed on the Friday before, on a Sunday on the Monday after.
    """
    codes = defaultdict(list)
    for month, earliest_day, weekday, first_year in FLOATING_HOLIDAYS.values():
        codes[first_year] += [
            _day_code(month, earliest_day + offset, weekday) for offset in range(7)
        ]
    for month, day, first_year in FIXED_HOLIDAYS.values():
        shifts = [
            (-1, FRIDAY),
            (1, MONDAY),
            *((0, weekday) for weekday in range(FRIDAY + 1)),
        ]
        for shift, weekday in shifts:
            observed = date(2001, month, day) + timedelta(days=shift)
            codes[first_year].append(_day_code(observed.month, observed.day, weekday))
    return codes


def _day_code(month, day, weekday):
    return month * 1000 + day * 10 + weekday


def _name_at(names: tuple[str, ...], index: Column) -> Column:
    return F.get(F.array(*map(F.lit, names)), index.cast("int"))
