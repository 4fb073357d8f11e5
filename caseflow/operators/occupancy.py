"""Occupancy and concurrency metrics.

A sweep-line algorithm avoids interval self-joins: each interval contributes +1 at its start and -1 at its end,
and a running sum over time gives the concurrency at every timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from caseflow.functions.calendar import event_date, hour_start
from caseflow.functions.columns import coalesce_zero
from caseflow.functions.times import (
    TARGET_MINUTES,
    micros_between,
    ticks_to_minutes,
    to_minutes,
)
from caseflow.operators.cases import get_positive_duration_cases
from caseflow.operators.event_log import drop_terminal_events, with_next_event
from caseflow.plans.lineage import materialize
from caseflow.plans.ordered_groups import OrderedGroups, lead, running_aggregate


def _explode_boundaries(start_column: str, end_column: str) -> Column:
    """Explode an interval into two (``instant``, ``change``) rows: +1 at its start and -1 at its end."""
    start_boundary = struct(col(start_column).alias("instant"), lit(1).alias("change"))
    end_boundary = struct(col(end_column).alias("instant"), lit(-1).alias("change"))
    return inline(array(start_boundary, end_boundary))


def _levels(
    boundaries: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``opened`` and ``closed`` counts, ``extra_aggs`` and the resulting concurrency ``level`` per timestamp."""
    boundary_counts = boundaries.groupBy(*group_keys, "instant").agg(
        count_if(col("change") > 0).alias("opened"),
        count_if(col("change") < 0).alias("closed"),
        *extra_aggs,
    )
    timeline = OrderedGroups.of(materialize(boundary_counts), group_keys, ["instant"])
    return timeline.with_columns(
        level=running_aggregate(F.sum, col("opened") - col("closed"))
    ).result


def _get_case_boundaries(events: DataFrame) -> DataFrame:
    return get_positive_duration_cases(events).select(
        _explode_boundaries("encounter_start", "encounter_end")
    )


def compute_hourly_census(events: DataFrame) -> DataFrame:
    """Compute arrivals, departures, and end-of-hour and peak census for each hour with an arrival or departure."""
    hour = hour_start("instant")
    previous_level = when(
        col("instant") > hour, col("level") - col("opened") + col("closed")
    )
    return (
        _levels(_get_case_boundaries(events), [])
        .groupBy(hour.alias("hour_ts"))
        .agg(
            F.sum("opened").alias("arrivals"),
            F.sum("closed").alias("departures"),
            max_by("level", "instant").alias("census"),
            F.max(greatest("level", previous_level)).alias("peak_census"),
        )
    )


def compute_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each activity's daily peak concurrency, measured at event starts, and when it is first reached."""
    boundaries = events.filter(col("end_ts") > col("start_ts")).select(
        "activity", _explode_boundaries("start_ts", "end_ts")
    )
    return (
        _levels(boundaries, ["activity"])
        .filter(col("opened") > 0)
        .groupBy("activity", event_date("instant").alias("start_date"))
        .agg(
            F.sum("opened").alias("n_started"),
            F.max("level").alias("peak_load"),
            min_by("instant", struct(-col("level"), "instant")).alias("peak_ts"),
        )
    )


def compute_daily_peak_queue(steps: DataFrame) -> DataFrame:
    """Compute queue arrivals, peak queue length on arrival and the time of that peak, per activity and day."""
    waits = drop_terminal_events(steps).select(
        col("next_activity").alias("activity"),
        col("end_ts").alias("start_ts"),
        col("next_start").alias("end_ts"),
    )
    return compute_daily_peak_concurrency(waits).withColumnsRenamed(
        {"n_started": "n_joined", "peak_load": "peak_queue"}
    )


def summarize_waits_by_occupancy(events: DataFrame) -> DataFrame:
    """Summarize wait times, including zeros, by the number of active cases when each wait begins."""
    waits = drop_terminal_events(with_next_event(events)).select(
        col("end_ts").alias("instant"), "wait_ticks"
    )
    occupancy = _levels(
        _get_case_boundaries(events).unionByName(waits, allowMissingColumns=True),
        [],
        count("wait_ticks").alias("n"),
        F.sum("wait_ticks").alias("ticks"),
        count_if(ticks_to_minutes("wait_ticks") > TARGET_MINUTES).alias("n_over"),
    )
    return (
        occupancy.filter(col("n") > 0)
        .groupBy(col("level").alias("crowd"))
        .agg(
            F.sum("n").alias("n"),
            ticks_to_minutes(F.sum("ticks") / F.sum("n")).alias("mean_wait_min"),
            (F.sum("n_over") / F.sum("n")).alias("over_60_share"),
        )
    )


def compute_time_under_care(events: DataFrame) -> DataFrame:
    """Break down each case's duration into busy (1+ active procedures), parallel (2+) and idle time."""
    has_positive_duration = col("end_ts") > col("start_ts")
    boundaries = events.select(
        "case_id",
        "seq",
        has_positive_duration.alias("runs"),
        _explode_boundaries("start_ts", "end_ts"),
    )
    timeline = OrderedGroups.of(
        boundaries, ["case_id"], ["instant", "seq", "change"]
    ).with_columns(
        next_instant=lead("instant"),
        level=running_aggregate(F.sum, when(col("runs"), col("change"))),
    )

    def sum_active_micros(min_concurrency: int) -> Column:
        return coalesce_zero(
            F.sum(
                when(
                    col("level") >= min_concurrency,
                    micros_between("instant", "next_instant"),
                )
            )
        )

    is_start = col("change") > 0
    duration = micros_between(
        F.min(when(is_start, col("instant"))), F.max(when(~is_start, col("instant")))
    )
    return (
        timeline.rows.groupBy("case_id")
        .agg(
            to_minutes(duration).alias("duration_min"),
            to_minutes(sum_active_micros(1)).alias("busy_min"),
            to_minutes(sum_active_micros(2)).alias("parallel_min"),
            to_minutes(duration - sum_active_micros(1)).alias("idle_min"),
            try_divide(sum_active_micros(1), duration).alias("busy_share"),
        )
        .filter(col("duration_min") > 0)
    )
