"""Case-level aggregations: event counts, durations and their distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    first,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from caseflow.functions.calendar import month_start
from caseflow.functions.times import log_minutes, minutes_between, total_hours
from caseflow.operators.event_log import EVENT_ORDER, partition_by_case
from caseflow.plans.lineage import materialize
from caseflow.plans.ordered_groups import group_aggregate
from caseflow.plans.quantiles import (
    FENCE_TOLERANCE,
    with_cumulative_counts,
    build_cumulative_histogram,
    tukey_fences,
    quantile,
    weighted_mean,
)

# Minimum number of events for a case to contain a transition.
MIN_DISCOVERY_EVENTS = 2

# Name of the case duration column in the feature table.
DURATION_COLUMN = "encounter_duration_minutes"


def count_events_per_case(events: DataFrame) -> DataFrame:
    """Return ``n_events`` per case."""
    return events.groupBy("case_id").agg(count("*").alias("n_events"))


def filter_case_size(
    events: DataFrame, min_events: int = MIN_DISCOVERY_EVENTS
) -> DataFrame:
    """Keep the events of cases that have at least ``min_events`` events."""
    with_case_size = (
        partition_by_case(events)
        .with_columns(_case_size=group_aggregate(F.sum, lit(1)))
        .result
    )
    return with_case_size.filter(col("_case_size") >= min_events).drop("_case_size")


def compute_case_bounds(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each case's earliest start, latest end, ``event_count``, signed ``duration_min`` and ``extra_aggs``."""
    start, end = F.min("start_ts"), F.max("end_ts")
    return events.groupBy("case_id").agg(
        start.alias("encounter_start"),
        end.alias("encounter_end"),
        count("*").alias("event_count"),
        minutes_between(start, end).alias("duration_min"),
        *extra_aggs,
    )


def filter_positive_duration(case_bounds: DataFrame) -> DataFrame:
    """Keep the cases that end after they start."""
    return case_bounds.filter(col("encounter_end") > col("encounter_start"))


def get_positive_duration_cases(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``compute_case_bounds`` rows for cases with a positive duration."""
    return filter_positive_duration(compute_case_bounds(events, *extra_aggs))


def summarize_cases(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``get_positive_duration_cases`` rows with feature table column names and ``total_hours``."""
    hours = total_hours(minutes_between(F.min("start_ts"), F.max("end_ts"))).alias(
        "total_hours"
    )
    return get_positive_duration_cases(events, hours, *extra_aggs).withColumnRenamed(
        "duration_min", DURATION_COLUMN
    )


def compute_case_size_distribution(events: DataFrame) -> DataFrame:
    """Count cases by size, with each size's share of all cases and of all events."""
    size = col("case_size")
    n_cases = col("n_cases")
    by_size = count_events_per_case(events).groupBy(col("n_events").alias("case_size"))
    size_counts = materialize(by_size.agg(count("*").alias("n_cases")))
    return size_counts.select(
        size,
        n_cases,
        (n_cases / size_counts.agg(F.sum(n_cases)).scalar()).alias("case_share"),
        (size * n_cases / size_counts.agg(F.sum(size * n_cases)).scalar()).alias(
            "event_share"
        ),
        (size >= MIN_DISCOVERY_EVENTS).alias("in_discovery"),
    )


def compute_monthly_throughput(events: DataFrame) -> DataFrame:
    """Compute case duration statistics by start month and first activity, with monthly and overall rollups."""
    cases = get_positive_duration_cases(
        events, min_by("activity", struct(*EVENT_ORDER)).alias("first_activity")
    )
    group_keys = ["month_start", "first_activity"]
    durations = cases.select(
        month_start("encounter_start").alias("month_start"),
        "first_activity",
        col("duration_min").alias("value"),
    )
    grouping_sets = [
        [*group_keys[:depth], "value"] for depth in range(len(group_keys) + 1)
    ]
    counts = durations.groupingSets(grouping_sets, *group_keys, "value").agg(
        count("*").alias("n")
    )
    return (
        with_cumulative_counts(counts, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n"),
            weighted_mean().alias("mean_min"),
            quantile(0.5).alias("median_min"),
            quantile(0.9).alias("p90_min"),
            F.max("value").alias("max_min"),
        )
    )


def find_duration_outliers(events: DataFrame) -> DataFrame:
    """Find cases whose log-scaled duration is outside the global Tukey fences, and report the fence in minutes."""
    cases = materialize(
        get_positive_duration_cases(events).select(
            "case_id", "event_count", "duration_min"
        )
    )
    fences = tukey_fences(
        quantile(0.25, log_minutes("value")), quantile(0.75, log_minutes("value"))
    )
    lower_fence, upper_fence = (
        lit(fence).cast("double")
        for fence in build_cumulative_histogram(cases, [], "duration_min")
        .agg(*fences)
        .first()
    )
    log_duration = log_minutes("duration_min")
    is_short = log_duration < lower_fence - FENCE_TOLERANCE
    return cases.filter(
        is_short | (log_duration > upper_fence + FENCE_TOLERANCE)
    ).withColumns(
        {
            "side": when(is_short, "short").otherwise("long"),
            "fence_min": expm1(when(is_short, lower_fence).otherwise(upper_fence)),
        }
    )


def compute_first_activity_delays(events: DataFrame) -> DataFrame:
    """Count the cases containing each activity and summarize the delay from case start to its first occurrence."""
    first_occurrences = events.groupBy("case_id", "activity").agg(
        F.min("start_ts").alias("start_ts")
    )
    # Each case now has only one row per distinct activity, so a plain window is safe even for long cases.
    case_window = Window.partitionBy("case_id").orderBy("start_ts", "activity")
    delays = first_occurrences.select(
        "activity",
        minutes_between(first("start_ts").over(case_window), "start_ts").alias("value"),
        (row_number().over(case_window) == 1).alias("opens_case"),
    )
    counts = delays.groupBy("activity", "value").agg(
        count("*").alias("n"), count_if("opens_case").alias("opened")
    )
    histogram = with_cumulative_counts(counts, ["activity"])
    per_activity = histogram.groupBy("activity").agg(
        F.sum("n").alias("n"),
        quantile(0.5).alias("median_min"),
        quantile(0.9).alias("p90_min"),
        weighted_mean(col("value") <= 60).alias("within_60_share"),
    )
    case_share = col("n") / histogram.agg(F.sum("opened")).scalar()
    return per_activity.select(
        "activity",
        "n",
        case_share.alias("case_share"),
        "median_min",
        "p90_min",
        "within_60_share",
    )
