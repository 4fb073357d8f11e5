"""Public holidays of the United States and Massachusetts, as a predicate that needs no calendar table."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, date_add, dayofmonth, when

from caseflow.functions.calendar import FRIDAY, MONDAY, THURSDAY
from caseflow.functions.columns import ColumnOrName, as_column

LAST_OCCURRENCE = -1


class FixedHoliday(NamedTuple):
    """A holiday on the same date every year.

    A Saturday holiday is also observed on the preceding Friday, and a Sunday holiday on the following Monday.
    """

    name: str
    month: int
    day: int
    since: int = 1


class FloatingHoliday(NamedTuple):
    """A holiday on the ``nth`` occurrence of a weekday in a month; use ``LAST_OCCURRENCE`` for the last one."""

    name: str
    month: int
    weekday: int
    nth: int
    since: int = 1


FIXED_HOLIDAYS = (
    FixedHoliday("New Year's Day", 1, 1),
    FixedHoliday("Juneteenth", 6, 19, since=2021),
    FixedHoliday("Independence Day", 7, 4),
    FixedHoliday("Veterans Day", 11, 11),
    FixedHoliday("Christmas Day", 12, 25),
)

FLOATING_HOLIDAYS = (
    FloatingHoliday("Martin Luther King Jr. Day", 1, MONDAY, 3, since=1986),
    FloatingHoliday("Washington's Birthday", 2, MONDAY, 3),
    FloatingHoliday("Patriots' Day", 4, MONDAY, 3),
    FloatingHoliday("Memorial Day", 5, MONDAY, LAST_OCCURRENCE),
    FloatingHoliday("Labor Day", 9, MONDAY, 1),
    FloatingHoliday("Columbus Day", 10, MONDAY, 2),
    FloatingHoliday("Thanksgiving Day", 11, THURSDAY, 4),
)


def _is_fixed(day: Column) -> Column:
    year = F.year(day)
    month = F.month(day)
    day_of_month = dayofmonth(day)
    return reduce(
        or_,
        (
            (month == h.month) & (day_of_month == h.day) & (year >= h.since)
            for h in FIXED_HOLIDAYS
        ),
    )


def _is_floating(day: Column) -> Column:
    year = F.year(day)
    month = F.month(day)
    weekday = F.weekday(day)
    nth = ceil(dayofmonth(day) / 7)
    is_last = F.month(date_add(day, 7)) != month

    def matches_holiday(holiday: FloatingHoliday) -> Column:
        matches_week = is_last if holiday.nth == LAST_OCCURRENCE else nth == holiday.nth
        return (
            (weekday == holiday.weekday)
            & (month == holiday.month)
            & matches_week
            & (year >= holiday.since)
        )

    return reduce(or_, map(matches_holiday, FLOATING_HOLIDAYS))


def _is_evacuation_day(day: Column) -> Column:
    """Return true for 17 March and, when it falls on a weekend, for the following Monday."""
    day_of_month = dayofmonth(day)
    is_observed = (F.weekday(day) == MONDAY) & day_of_month.isin(18, 19)
    return (F.month(day) == 3) & ((day_of_month == 17) | is_observed)


def is_holiday(day: ColumnOrName) -> Column:
    """Return true if the date is a holiday, or the weekday on which a weekend holiday is observed."""
    day = as_column(day)
    weekday = F.weekday(day)
    shifted_date = date_add(
        day, when(weekday == FRIDAY, 1).when(weekday == MONDAY, -1).otherwise(0)
    )
    return (
        _is_fixed(day)
        | _is_fixed(shifted_date)
        | _is_floating(day)
        | _is_evacuation_day(day)
    )
