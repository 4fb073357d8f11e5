"""Timestamp parsing and duration arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone, so
daylight-saving transitions in that zone cannot affect the results.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    log1p,
    make_dt_interval,
    raise_error,
    regexp_extract,
    rint,
    substring,
    try_to_timestamp,
    unix_micros,
    when,
)

from caseflow.functions.columns import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000

# Wait times are reported to a hundredth of a minute. Integer ticks keep sums and equality comparisons exact.
TICKS_PER_MINUTE = 100

# The hospital's target for the maximum procedure duration and wait time.
TARGET_MINUTES = 60

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LOCAL_TIMESTAMP_PATTERN = (
    rf"(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?"
)
_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_LOCAL_TIMESTAMP_PATTERN})(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
)

# Fast path: nearly all timestamps match this and parse over twice as fast. The cast rejects invalid values.
_UTC_SECONDS_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:Z|\+00:00)?\z"


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def minutes_interval(minutes: int) -> Column:
    """Return an interval of ``minutes`` that can be added to a timestamp."""
    return make_dt_interval(mins=lit(minutes))


def instant_to_utc(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + _microsecond() * unix_micros(
        instant
    )


def _parse_iso(text: Column) -> Column:
    local_ts = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    has_offset = substring(text, -6, 1).isin("+", "-")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    fallback_ts = local_ts - when(has_offset, offset).otherwise(minutes_interval(0))
    fast_path_ts = substring(text, 1, 19).try_cast("timestamp_ntz")
    return when(text.rlike(_UTC_SECONDS_PATTERN), fast_path_ts).otherwise(fallback_ts)


def _parse_pattern(text: Column, fmt: str) -> Column:
    parsed_as_utc = try_to_timestamp(concat(text, lit(" Z")), lit(f"{fmt} X"))
    parsed_with_offset = try_to_timestamp(text, lit(fmt))
    return instant_to_utc(coalesce(parsed_as_utc, parsed_with_offset))


def parse_utc(
    text: ColumnOrName, strict: bool = False, fmt: str | None = None
) -> Column:
    """Parse a string into a UTC timestamp, assuming UTC if it has no time zone.

    Without ``fmt`` (a Spark datetime pattern), the input must be a valid ``yyyy-MM-ddTHH:mm:ss`` with a ``T`` or
    space separator, up to six fractional digits, and an optional ``Z`` or offset. Spark's built-in cast is too
    lenient: it fills in today's date for a time-only string. Invalid input returns null, or fails the job if
    ``strict`` is set and the input is non-empty.
    """
    text = as_column(text)
    parsed = _parse_iso(text) if fmt is None else _parse_pattern(text, fmt)
    if not strict:
        return parsed
    return coalesce(
        parsed, when(text != "", raise_error(concat(lit("Unreadable time: "), text)))
    )


def parse_exact_format(text: ColumnOrName, fmt: str) -> Column:
    """Parse a UTC timestamp with a numeric Spark pattern, requiring zero-padded fields and no surrounding text."""
    regex = re.sub("[yMdHmsS]", "[0-9]", re.escape(fmt.replace("'", "")))
    return when(
        as_column(text).rlike(rf"\A{regex}\z"), _parse_pattern(as_column(text), fmt)
    )


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``2021-03-04 09:15:00+00:00``, with fractional seconds only if non-zero."""
    return concat(as_column(timestamp).cast("string"), lit("+00:00"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in signed integer microseconds."""
    return call_function("div", as_column(end) - as_column(start), _microsecond())


def to_minutes(micros: ColumnOrName) -> Column:
    """Convert microseconds to fractional minutes."""
    return as_column(micros) / MICROS_PER_MINUTE


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in signed fractional minutes."""
    return to_minutes(micros_between(start, end))


def _zero_if_reversed(
    start: ColumnOrName, end: ColumnOrName, duration: Column
) -> Column:
    """Return ``duration``, or 0 if ``end`` is before ``start``. Unlike ``greatest``, this preserves nulls."""
    return when(as_column(end) < as_column(start), 0).otherwise(duration)


def event_duration_micros(
    start: ColumnOrName = "start_ts", end: ColumnOrName = "end_ts"
) -> Column:
    """Return the event duration in microseconds, or 0 if it ends before it starts."""
    return _zero_if_reversed(start, end, micros_between(start, end))


def event_duration_minutes(
    start: ColumnOrName = "start_ts", end: ColumnOrName = "end_ts"
) -> Column:
    """Return the event duration in unrounded minutes, or 0 if it ends before it starts."""
    return to_minutes(event_duration_micros(start, end))


def sum_micros(micros: ColumnOrName) -> Column:
    """Sum microseconds as a double, which is exact up to 285 years and cannot overflow."""
    return F.sum(as_column(micros).cast("double"))


def gap_ticks(end: ColumnOrName, next_start: ColumnOrName) -> Column:
    """Return the gap between two events in hundredths of a minute, rounded half-even; negative if they overlap."""
    return rint(
        micros_between(end, next_start) / (MICROS_PER_MINUTE // TICKS_PER_MINUTE)
    ).cast("long")


def wait_ticks(end: ColumnOrName, next_start: ColumnOrName) -> Column:
    """Return the wait time between two events in hundredths of a minute, or 0 if they overlap."""
    return _zero_if_reversed(end, next_start, gap_ticks(end, next_start))


def ticks_to_minutes(ticks: ColumnOrName) -> Column:
    """Convert ticks (hundredths of a minute) to minutes."""
    return as_column(ticks) / TICKS_PER_MINUTE


def waiting_gap(
    end: ColumnOrName, next_start: ColumnOrName, clip: bool = True
) -> Column:
    """Return the minutes between two events, to 2 decimals. Overlaps are 0, or negative if ``clip`` is false."""
    return ticks_to_minutes(
        wait_ticks(end, next_start) if clip else gap_ticks(end, next_start)
    )


def log_minutes(minutes: ColumnOrName) -> Column:
    """Return ln(1 + minutes), used to compare long-tailed wait times and durations."""
    return log1p(minutes)


def total_hours(minutes: ColumnOrName) -> Column:
    """Convert minutes to fractional hours."""
    return as_column(minutes) / 60.0
