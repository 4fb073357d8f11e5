"""Calendar attributes derived from UTC timestamps."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofweek,
    dayofyear,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    trunc,
    weekday,
    when,
)

from caseflow.functions.columns import ColumnOrName, as_column

# First and last hour of the day shift, inclusive.
DAY_HOURS = (6, 17)

# Sentinel values that disable the time-of-day and week filters.
ALL_DAY = "all"
ALL_WEEKS = "All Weeks"

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)


def event_date(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def event_hour(time: ColumnOrName) -> Column:
    """Return the hour of the day, 0 to 23."""
    return hour(time)


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return event_date(time).cast("timestamp_ntz") + make_dt_interval(
        hours=event_hour(time)
    )


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(event_date(time), "month")


def weekday_number(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(event_date(time))


def is_weekend(time: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday_number(time) >= SATURDAY


def week_part(weekend_flag: ColumnOrName) -> Column:
    """Map the weekend flag to ``weekend`` or ``weekday``."""
    return when(as_column(weekend_flag), "weekend").otherwise("weekday")


def day_type(holiday_flag: ColumnOrName, weekend_flag: ColumnOrName) -> Column:
    """Map the flags to ``holiday``, ``weekend`` or ``weekday``, in that order of precedence."""
    return when(as_column(holiday_flag), "holiday").otherwise(week_part(weekend_flag))


def time_of_day(time: ColumnOrName, day_hours: tuple[int, int] = DAY_HOURS) -> Column:
    """Return ``day`` during the day shift and ``night`` otherwise."""
    return when(event_hour(time).between(*day_hours), "day").otherwise("night")


def day_name(time: ColumnOrName) -> Column:
    """Return the full weekday name, e.g. ``Monday``."""
    return date_format(event_date(time), "EEEE")


def day_label(time: ColumnOrName) -> Column:
    """Format a timestamp as weekday, day and month, e.g. ``Monday, 15-02``."""
    return date_format(event_date(time), "EEEE, dd-MM")


def year_week(time: ColumnOrName) -> Column:
    """Return the year and week label, e.g. ``2021 - Week 07``.

    Weeks start on Sunday; days before a year's first Sunday are in week 00.
    """
    day = event_date(time)
    week = floor((dayofyear(day) + 7 - dayofweek(day)) / 7)
    return concat(
        lpad(F.year(day).cast("string"), 4, "0"),
        lit(" - Week "),
        lpad(week.cast("string"), 2, "0"),
    )


def week_date_range(label: str) -> tuple[date, date]:
    """Return the start date (inclusive) and end date (exclusive) for a ``year_week`` label."""
    match = re.fullmatch(r"(\d{4}) - Week (\d\d)", label)
    if not match:
        raise ValueError(f"Not a week label like '2021 - Week 07': {label!r}")
    year, week = map(int, match.groups())
    year_start = date(year, 1, 1)
    next_sunday = year_start + timedelta(days=SUNDAY - year_start.weekday(), weeks=week)
    return max(next_sunday - timedelta(weeks=1), year_start), min(
        next_sunday, date(year + 1, 1, 1)
    )
