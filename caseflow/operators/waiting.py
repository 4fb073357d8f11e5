"""Waiting times between consecutive procedures, segmented by time of day, weekend and holiday.

A wait runs from an event's end to the next event's start. It is classified by the UTC start of the earlier
event. Distribution statistics include only positive waits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    greatest,
    isnan,
    least,
    lit,
    percentile_approx,
    rint,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from caseflow.functions.calendar import (
    day_type,
    event_date,
    is_weekend,
    month_start,
    time_of_day,
    week_part,
)
from caseflow.functions.columns import coalesce_zero
from caseflow.functions.times import log_minutes, ticks_to_minutes, waiting_gap
from caseflow.operators.calendars import flag_holidays
from caseflow.operators.event_log import EDGE, drop_terminal_events
from caseflow.plans.joins import join_lookup, join_small_lookup
from caseflow.plans.lineage import materialize
from caseflow.plans.ordered_groups import group_aggregate, running_aggregate
from caseflow.plans.quantiles import (
    with_cumulative_counts,
    build_cumulative_histogram,
    tukey_fences,
    build_histogram,
    quantile,
    weighted_mean,
)

SEGMENT_COLUMNS = ["dimension", "segment"]
SEGMENTS = {
    "time_of_day": ("day", "night"),
    "week_part": ("weekday", "weekend"),
    "day_type": ("holiday", "weekend", "weekday"),
}
PERCENTILES = {"median": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def build_waiting_transitions(
    steps: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Return one row per pair of consecutive events, with the gap between them and the day type."""
    return flag_holidays(drop_terminal_events(steps), calendar).select(
        "seq",
        "case_id",
        *EDGE,
        "start_ts",
        "end_ts",
        "next_start",
        waiting_gap("end_ts", "next_start", clip=False).alias("raw_gap_min"),
        ticks_to_minutes("wait_ticks").alias("waiting_min"),
        "start_date",
        "is_holiday",
        is_weekend("start_date").alias("is_weekend"),
        day_type("is_holiday", is_weekend("start_date")).alias("day_type"),
    )


def filter_positive(df: DataFrame, column: str = "wait_ticks") -> DataFrame:
    """Keep rows where ``column`` is positive. Spark orders NaN above every number, so it is excluded explicitly."""
    positive = df.filter(col(column) > 0)
    return (
        positive
        if isinstance(df.schema[column].dataType, IntegralType)
        else positive.filter(~isnan(column))
    )


def compute_segment_wait_distribution(
    steps: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Build a cumulative histogram of waits, in ticks, for each of the ``SEGMENTS``; used by the reports below.

    Waits are aggregated first, so only the counts, not the raw rows, are replicated across the three dimensions.
    """
    weekend = is_weekend("start_date")
    labels = {
        "time_of_day": time_of_day("start_ts"),
        "week_part": week_part(weekend),
        "day_type": day_type("is_holiday", weekend),
    }
    counts = build_histogram(
        flag_holidays(filter_positive(steps), calendar).withColumns(labels),
        list(labels),
        "wait_ticks",
    )
    return build_cumulative_histogram(
        counts.unpivot(["value", "n"], list(labels), *SEGMENT_COLUMNS),
        SEGMENT_COLUMNS,
        "value",
        weight="n",
    )


def wait_summary(waits: DataFrame) -> DataFrame:
    """Return the count and ``PERCENTILES``, to 2 decimals, per segment of ``compute_segment_wait_distribution``.

    An empty segment has ``n`` = 0 and null percentiles.
    """
    percentiles = (
        ticks_to_minutes(rint(quantile(p))).alias(name)
        for name, p in PERCENTILES.items()
    )
    stats = waits.groupBy(*SEGMENT_COLUMNS).agg(F.sum("n").alias("n"), *percentiles)
    segment_keys = [
        struct(lit(name), lit(segment))
        for name, segments in SEGMENTS.items()
        for segment in segments
    ]
    segments = waits.sparkSession.tvf.inline(array(*segment_keys)).toDF(
        *SEGMENT_COLUMNS
    )
    return segments.join(stats, SEGMENT_COLUMNS, "left").withColumn(
        "n", coalesce_zero("n")
    )


def wait_box_stats(waits: DataFrame) -> DataFrame:
    """Compute box plot statistics from ``compute_segment_wait_distribution`` on a ln(1 + minutes) scale."""
    scaled = waits.withColumn("value", log_minutes(ticks_to_minutes("value")))
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    segment_quartiles = scaled.groupBy(*SEGMENT_COLUMNS).agg(
        *(quantile(p).alias(name) for name, p in quartiles.items())
    )
    value = col("value")
    lower_fence, upper_fence = tukey_fences(col("q1"), col("q3"))
    return (
        join_small_lookup(scaled, segment_quartiles, SEGMENT_COLUMNS)
        .groupBy(*SEGMENT_COLUMNS, *quartiles)
        .agg(
            F.sum("n").alias("n"),
            weighted_mean().alias("mean"),
            least(F.min(when(value >= lower_fence, value)), "q1").alias("whisker_lo"),
            greatest(F.max(when(value <= upper_fence, value)), "q3").alias(
                "whisker_hi"
            ),
            F.sum(
                when(value.between(lower_fence, upper_fence), 0).otherwise(col("n"))
            ).alias("n_outliers"),
        )
        .select(
            *SEGMENT_COLUMNS,
            "n",
            "mean",
            *quartiles,
            "whisker_lo",
            "whisker_hi",
            "n_outliers",
        )
    )


def wait_ecdf(waits: DataFrame) -> DataFrame:
    """Return the per-segment empirical CDF at each distinct wait in ``compute_segment_wait_distribution``."""
    ecdf = col("n_through") / col("n_total")
    return waits.select(
        *SEGMENT_COLUMNS,
        ticks_to_minutes("value").alias("waiting_min"),
        "n",
        ecdf.alias("ecdf"),
    )


def estimate_monthly_wait_percentiles(
    steps: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate ``PERCENTILES`` of waits by time of day, per month and for period ``all``.

    The quantile sketches are merged before the shuffle and have a relative rank error of at most 1/``accuracy``.
    """
    waits = filter_positive(steps).select(
        time_of_day("start_ts").alias("time_of_day"),
        month_start("start_ts").alias("month"),
        "wait_ticks",
    )
    estimates = waits.groupingSets(
        [["time_of_day", "month"], ["time_of_day"]], "time_of_day", "month"
    ).agg(
        count("*").alias("n"),
        percentile_approx("wait_ticks", list(PERCENTILES.values()), accuracy).alias(
            "ticks"
        ),
    )
    return estimates.select(
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("period"),
        "time_of_day",
        "n",
        *(
            ticks_to_minutes(col("ticks")[i]).alias(name)
            for i, name in enumerate(PERCENTILES)
        ),
    )


def compare_waits(steps: DataFrame, **conditions: Column) -> DataFrame:
    """For each named condition, compare the waits that satisfy it (group A) with the rest (group B).

    ``max_ecdf_gap`` is the Kolmogorov-Smirnov distance and ``prob_a_longer`` is the normalized Mann-Whitney U.
    Both are computed from cumulative counts, avoiding a cross join. They are null if either group is empty.
    """
    counts = build_histogram(
        filter_positive(steps).withColumns(conditions), list(conditions), "wait_ticks"
    )
    group_counts = (
        counts.unpivot(["value", "n"], list(conditions), "comparison", "is_a")
        .groupBy("comparison", "value")
        .agg(
            F.sum("n").alias("n"),
            F.sum(when(col("is_a"), col("n")).otherwise(0)).alias("a"),
        )
    )
    group_counts = with_cumulative_counts(
        group_counts,
        ["comparison"],
        a_through=running_aggregate(F.sum, "a"),
        a_total=group_aggregate(F.sum, "a"),
    )
    b, b_cumulative, b_total = (
        col(f"n{suffix}") - col(f"a{suffix}") for suffix in ("", "_through", "_total")
    )
    stats = group_counts.groupBy("comparison").agg(
        F.sum("a").alias("n_a"),
        F.sum(b).alias("n_b"),
        F.max(
            F.abs(
                try_divide("a_through", "a_total") - try_divide(b_cumulative, b_total)
            )
        ).alias("max_ecdf_gap"),
        try_divide(
            F.sum(col("a") * try_divide(b_cumulative - b / 2, b_total)), F.sum("a")
        ).alias("prob_a_longer"),
    )
    comparisons = steps.sparkSession.tvf.explode(lit(list(conditions))).toDF(
        "comparison"
    )
    return comparisons.join(stats, "comparison", "left").fillna(0, ["n_a", "n_b"])


def summarize_waits_by_occasion(
    steps: DataFrame, site_calendar: DataFrame
) -> DataFrame:
    """Summarize waits per ``occasion`` in the hospital's calendar, grouping unlisted dates as ``ordinary``."""
    dated = filter_positive(steps).withColumn("calendar_date", event_date("start_ts"))
    occasions = site_calendar.select(
        "calendar_date", coalesce("occasion", lit("unnamed")).alias("occasion")
    )
    daily = join_lookup(
        build_histogram(dated, ["calendar_date"], "wait_ticks"),
        occasions.distinct(),
        ["calendar_date"],
        "left",
    )
    labels = {
        "is_special": col("occasion").isNotNull(),
        "occasion": coalesce("occasion", lit("ordinary")),
    }
    daily = materialize(daily.withColumns(labels))
    group_cols = list(labels)
    stats = (
        build_cumulative_histogram(daily, group_cols, "value", weight="n")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            ticks_to_minutes(weighted_mean()).alias("mean_min"),
            ticks_to_minutes(quantile(0.5)).alias("median_min"),
        )
    )
    return (
        daily.groupBy(*group_cols)
        .agg(count_distinct("calendar_date").alias("n_days"))
        .join(stats, group_cols)
    )
