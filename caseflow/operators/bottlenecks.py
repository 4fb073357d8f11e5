"""Bottleneck analysis: slow transitions, long service times and waiting time outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from caseflow.functions.calendar import event_date, time_of_day
from caseflow.functions.times import (
    TARGET_MINUTES,
    event_duration_micros,
    log_minutes,
    minutes_between,
    ticks_to_minutes,
    to_minutes,
)
from caseflow.operators.event_log import EDGE, drop_terminal_events
from caseflow.operators.waiting import filter_positive
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize
from caseflow.plans.ordered_groups import OrderedGroups, group_aggregate, position
from caseflow.plans.quantiles import (
    FENCE_TOLERANCE,
    with_cumulative_counts,
    build_cumulative_histogram,
    tukey_fences,
    quantile,
    weighted_mean,
)


def rank_bottlenecks(steps: DataFrame) -> DataFrame:
    """Rank edges by total waiting time, and report the median and p90 of their positive waits."""
    positive_wait = when(col("value") > 0, col("value"))
    counts = (
        drop_terminal_events(steps)
        .groupBy(*EDGE, col("wait_ticks").alias("value"))
        .agg(
            count("*").alias("occurrences"), count_if(col("wait_ticks") > 0).alias("n")
        )
    )
    edges = (
        with_cumulative_counts(counts, EDGE)
        .groupBy(*EDGE)
        .agg(
            F.sum("occurrences").alias("n"),
            F.sum("n").alias("n_waited"),
            ticks_to_minutes(F.sum(col("value") * col("n"))).alias("total_wait_min"),
            ticks_to_minutes(quantile(0.5, positive_wait)).alias("median_min"),
            ticks_to_minutes(quantile(0.9, positive_wait)).alias("p90_min"),
        )
    )
    edges = materialize(edges)
    by_wait_desc = OrderedGroups.of(
        edges.withColumn("negated", -col("total_wait_min")), [], ["negated", *EDGE]
    )
    ranked = by_wait_desc.with_columns(
        place=position(), place_in_tie=position("negated")
    ).result
    return ranked.select(
        *edges.columns, (col("place") - col("place_in_tie") + 1).alias("wait_rank")
    )


def summarize_service_times(events: DataFrame) -> DataFrame:
    """Compute service time statistics per activity. An event that ends before it starts counts as zero minutes."""
    counts = events.groupBy("activity", event_duration_micros().alias("value")).agg(
        count("*").alias("n"),
        count_if(col("end_ts") < col("start_ts")).alias("n_reversed"),
    )
    weighted_micros = col("value").cast("double") * col("n")
    squared_deviation = F.pow(
        col("value") - col("all_micros") / col("n_total"), 2
    ) * col("n")
    return (
        with_cumulative_counts(
            counts, ["activity"], all_micros=group_aggregate(F.sum, weighted_micros)
        )
        .groupBy("activity")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_reversed").alias("n_reversed"),
            to_minutes(F.sum(weighted_micros)).alias("total_min"),
            to_minutes(weighted_mean()).alias("mean_min"),
            to_minutes(
                sqrt(try_divide(F.sum(squared_deviation), F.sum("n") - 1))
            ).alias("stddev_min"),
            to_minutes(quantile(0.5)).alias("median_min"),
            to_minutes(quantile(0.95)).alias("p95_min"),
        )
    )


def find_wait_outliers(steps: DataFrame, min_waits: int = 20) -> DataFrame:
    """Find waits above their edge's upper Tukey fence on a log scale. Edges need at least ``min_waits`` positive waits."""
    waits = materialize(
        filter_positive(steps).select("seq", "case_id", *EDGE, "wait_ticks")
    )
    log_wait = log_minutes(ticks_to_minutes("value"))
    _, upper_fence = tukey_fences(quantile(0.25, log_wait), quantile(0.75, log_wait))
    histogram = build_cumulative_histogram(waits, EDGE, "wait_ticks").filter(
        col("n_total") >= min_waits
    )
    waiting_min = ticks_to_minutes("wait_ticks")
    return (
        join_lookup(
            waits, histogram.groupBy(*EDGE).agg(upper_fence.alias("fence")), EDGE
        )
        .filter(log_minutes(waiting_min) > col("fence") + FENCE_TOLERANCE)
        .select(
            "seq",
            "case_id",
            *EDGE,
            waiting_min.alias("waiting_min"),
            expm1("fence").alias("fence_min"),
        )
    )


def compute_breach_trend(
    events: DataFrame, target_min: float = TARGET_MINUTES
) -> DataFrame:
    """Compute the daily and rolling seven-day share of procedures exceeding the target duration, by time of day."""
    daily = events.groupBy(
        event_date("start_ts").alias("start_date"),
        time_of_day("start_ts").alias("time_of_day"),
    ).agg(
        count("*").alias("n_events"),
        count_if(minutes_between("start_ts", "end_ts") > target_min).alias("n_over"),
    )
    window_7d = (
        Window.partitionBy("time_of_day")
        .orderBy(unix_date("start_date"))
        .rangeBetween(-6, Window.currentRow)
    )
    return daily.withColumns(
        {
            "over_share": col("n_over") / col("n_events"),
            "over_share_7d": F.sum("n_over").over(window_7d)
            / F.sum("n_events").over(window_7d),
        }
    )
