"""Dashboard metrics for procedure duration by weekday, day and hour.

The metrics are derived from ``hourly_totals``, which has one row per clock hour regardless of the export's
size. The export is therefore scanned once, and each dashboard filter queries this small pre-aggregated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from caseflow.functions import calendar
from caseflow.functions.calendar import ALL_DAY, ALL_WEEKS
from caseflow.functions.times import (
    TARGET_MINUTES,
    event_duration_micros,
    event_duration_minutes,
    parse_utc,
    sum_micros,
    to_minutes,
)
from caseflow.operators.event_log import drop_incomplete
from caseflow.plans.lineage import with_pushdown_barrier

DAY_PARTS = (ALL_DAY, "day", "night")


def parse_arrivals(raw: DataFrame, fmt: str | None = None) -> DataFrame:
    """Parse ``start_ts`` and ``end_ts`` and keep rows where both are valid, even if the encounter is missing."""
    parsed = with_pushdown_barrier(
        raw,
        start_ts=parse_utc("start_text", fmt=fmt),
        end_ts=parse_utc("stop_text", fmt=fmt),
    )
    return drop_incomplete(parsed, ["start_ts", "end_ts"])


def with_arrival_labels(arrivals: DataFrame) -> DataFrame:
    """Return each arrival's duration and the calendar labels derived from its start time."""
    return arrivals.select(
        "row_id",
        "start_ts",
        event_duration_minutes().alias("duration_min"),
        calendar.event_date("start_ts").alias("arrival_date"),
        calendar.event_hour("start_ts").alias("arrival_hour"),
        calendar.time_of_day("start_ts").alias("time_of_day"),
        calendar.day_name("start_ts").alias("day_name"),
        calendar.day_label("start_ts").alias("day_label"),
        calendar.year_week("start_ts").alias("year_week"),
    )


def hourly_totals(arrivals: DataFrame) -> DataFrame:
    """Aggregate the arrival count and the total and maximum duration by ``start_ts`` truncated to the hour."""
    return arrivals.groupBy(calendar.hour_start("start_ts").alias("start_ts")).agg(
        count("*").alias("n_events"),
        sum_micros(event_duration_micros()).alias("micros"),
        F.max(event_duration_micros()).alias("max_micros"),
    )


def hourly_metrics(hourly: DataFrame, target_min: float = TARGET_MINUTES) -> DataFrame:
    """Return the event count and the mean and maximum duration per hour, flagging means above the target."""
    mean_min = to_minutes(col("micros") / col("n_events"))
    return hourly.select(
        col("start_ts").alias("hour_ts"),
        "n_events",
        mean_min.alias("mean_min"),
        to_minutes("max_micros").alias("max_min"),
        (mean_min > target_min).alias("over_target"),
    )


def filter_time_of_day(df: DataFrame, day_part: str) -> DataFrame:
    """Filter arrivals or hourly totals to those starting in ``day_part``, which must be one of ``DAY_PARTS``."""
    if day_part not in DAY_PARTS:
        raise ValueError(
            f"The time of day must be one of {', '.join(DAY_PARTS)}, not {day_part!r}"
        )
    return (
        df
        if day_part == ALL_DAY
        else df.filter(calendar.time_of_day("start_ts") == day_part)
    )


def filter_week(df: DataFrame, week: str = ALL_WEEKS) -> DataFrame:
    """Filter arrivals or hourly totals by week label, using a ``start_ts`` range for Parquet predicate pushdown."""
    if week == ALL_WEEKS:
        return df
    week_start, week_end = (
        lit(day).cast("timestamp_ntz") for day in calendar.week_date_range(week)
    )
    return df.filter((col("start_ts") >= week_start) & (col("start_ts") < week_end))


def _count_and_mean() -> tuple[Column, Column]:
    return F.sum("n_events").alias("n_events"), to_minutes(
        F.sum("micros") / F.sum("n_events")
    ).alias("mean_min")


def _weekday_columns() -> tuple[Column, Column]:
    return calendar.day_name("start_ts").alias("day_name"), calendar.weekday_number(
        "start_ts"
    ).alias("sort_order")


def order_by_weekday(daily: DataFrame) -> DataFrame:
    """Sort from Monday to Sunday, even though week labels use weeks that start on Sunday."""
    return daily.orderBy("sort_order")


def event_total(hourly: DataFrame) -> DataFrame:
    """Return a single row with the total ``n_events``."""
    return hourly.agg(coalesce(F.sum("n_events"), lit(0)).alias("n_events"))


def available_weeks(hourly: DataFrame) -> DataFrame:
    """Return the weeks present in the data, in order, with their ``n_events``."""
    by_week = hourly.groupBy(calendar.year_week("start_ts").alias("year_week"))
    return by_week.agg(F.sum("n_events").alias("n_events")).orderBy("year_week")


def busiest_week(hourly: DataFrame) -> str | None:
    """Return the label of the week with the most events (the earliest on a tie), or None if there are no events."""
    week = available_weeks(hourly).orderBy(desc("n_events"), "year_week").first()
    return week.year_week if week else None


def mean_by_weekday(hourly: DataFrame) -> DataFrame:
    """Compute the mean procedure duration per day of the week."""
    return order_by_weekday(hourly.groupBy(*_weekday_columns()).agg(*_count_and_mean()))


def mean_by_day(hourly: DataFrame, week: str) -> DataFrame:
    """Compute the mean procedure duration per date in ``week``, along with the week's ``total_events``."""
    labels = calendar.year_week("start_ts").alias("year_week"), calendar.day_label(
        "start_ts"
    ).alias("day_label")
    daily = (
        filter_week(hourly, week)
        .groupBy(*labels, *_weekday_columns())
        .agg(*_count_and_mean())
    )
    return order_by_weekday(
        daily.withColumn(
            "total_events", F.sum("n_events").over(Window.partitionBy("year_week"))
        )
    )


def mean_by_hour(hourly: DataFrame, target_min: float = TARGET_MINUTES) -> DataFrame:
    """Compute the mean procedure duration per hour of the day, flagging means above the target."""
    by_hour = hourly.groupBy(calendar.event_hour("start_ts").alias("arrival_hour")).agg(
        *_count_and_mean()
    )
    return by_hour.withColumn("over_target", col("mean_min") > target_min).orderBy(
        "arrival_hour"
    )


def _explode_selections(
    df: DataFrame, time_of_day: Column, year_week: Column
) -> DataFrame:
    """Explode each row into the four ``day_part`` and ``year_week`` filter combinations that match it."""
    with_day_part = df.withColumn("day_part", explode(array(lit(ALL_DAY), time_of_day)))
    return with_day_part.withColumn(
        "year_week", explode(array(lit(ALL_WEEKS), year_week))
    )


def all_figures(hourly: DataFrame, target_min: float = TARGET_MINUTES) -> DataFrame:
    """Compute total, daily and hourly metrics for every combination of time-of-day and week filters."""

    def figure_struct(name: str, bucket: Column, sort_order: Column) -> Column:
        return struct(
            lit(name).alias("figure"),
            bucket.alias("bucket"),
            sort_order.alias("sort_order"),
        )

    hour = calendar.event_hour("start_ts")
    is_all_weeks = col("year_week") == ALL_WEEKS
    day = when(is_all_weeks, calendar.day_name("start_ts")).otherwise(
        calendar.day_label("start_ts")
    )
    figures = array(
        figure_struct("total", lit("all"), lit(0)),
        figure_struct("day", day, calendar.weekday_number("start_ts")),
        figure_struct("hour", hour.cast("string"), hour),
    )
    return (
        _explode_selections(
            hourly, calendar.time_of_day("start_ts"), calendar.year_week("start_ts")
        )
        .select("*", inline(figures))
        .groupBy("day_part", "year_week", "figure", "bucket", "sort_order")
        .agg(*_count_and_mean())
        .withColumn("over_target", col("mean_min") > target_min)
    )


def estimate_encounters_by_filter(events: DataFrame, precision: int = 14) -> DataFrame:
    """Count events and estimate distinct cases for every combination of time-of-day and week filters.

    One HyperLogLog sketch of 2^``precision`` buckets (0.8% standard error at 14) is built per week and time
    of day. Broader filters use the union of those sketches.
    """
    shift = calendar.time_of_day("start_ts").alias("shift")
    week = calendar.year_week("start_ts").alias("week")
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("case_id"), precision)
    sketches = events.groupBy(shift, week).agg(
        count("*").alias("n_events"), sketch.alias("cases")
    )
    return (
        _explode_selections(sketches, col("shift"), col("week"))
        .groupBy("day_part", "year_week")
        .agg(
            F.sum("n_events").alias("n_events"),
            hll_sketch_estimate(hll_union_agg("cases")).alias("approx_cases"),
        )
    )
