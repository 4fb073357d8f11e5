"""Rework analysis: procedures repeated within a case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from caseflow.functions.times import event_duration_micros, sum_micros, to_minutes
from caseflow.operators.event_log import partition_by_case, with_next_event
from caseflow.plans.ordered_groups import lead, position, running_aggregate


def summarize_rework(events: DataFrame) -> DataFrame:
    """Summarize rework per activity: affected cases, repeat counts and total rework minutes."""
    occurrence = col("occurrence")
    return (
        with_next_event(events, occurrence=position("activity"))
        .groupBy("activity")
        .agg(
            count_if(occurrence == 1).alias("n_cases"),
            count_if(occurrence == 2).alias("n_rework_cases"),
            count_if(occurrence > 1).alias("n_rework_events"),
            count_if(col("next_activity") == col("activity")).alias("n_immediate"),
            to_minutes(
                sum_micros(when(occurrence > 1, event_duration_micros()).otherwise(0))
            ).alias("rework_min"),
        )
    )


def collapse_runs(events: DataFrame) -> DataFrame:
    """Merge each run of consecutive events with the same activity into a single numbered step."""
    run_end_flag = (~col("activity").eqNullSafe(col("next_activity"))).cast("long")
    events_with_next = partition_by_case(events).with_columns(
        next_activity=lead("activity")
    )
    steps = events_with_next.with_columns(
        runs_ended=running_aggregate(F.sum, run_end_flag)
    ).rows
    return steps.groupBy(
        "case_id", (col("runs_ended") - run_end_flag + 1).alias("step_no"), "activity"
    ).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        count("*").alias("n_events"),
    )
