"""Point-in-time features and targets per event, for models that make predictions on in-progress cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caseflow.functions.calendar import event_hour, weekday_number
from caseflow.functions.times import minutes_between, waiting_gap
from caseflow.operators.event_log import partition_by_case
from caseflow.plans.ordered_groups import (
    lag,
    lead,
    group_aggregate,
    position,
    running_aggregate,
)


def build_history_features(events: DataFrame) -> DataFrame:
    """Build per-event history features and the targets ``next_activity``, ``waiting_min`` and ``remaining_min``.

    Only the three target columns depend on future events.
    """
    histories = partition_by_case(events).with_columns(
        prev_activity=lag("activity"),
        prev_end=lag("end_ts"),
        next_activity=lead("activity"),
        next_start=lead("start_ts"),
        step_no=position(),
        occurrence=position("activity"),
        encounter_start=running_aggregate(F.min, "start_ts"),
        encounter_end=group_aggregate(F.max, "end_ts"),
    )
    return histories.result.select(
        "seq",
        "case_id",
        "encounter_start",
        "step_no",
        "activity",
        "prev_activity",
        waiting_gap("prev_end", "start_ts").alias("prev_wait_min"),
        minutes_between("encounter_start", "start_ts").alias("elapsed_min"),
        (col("occurrence") - 1).alias("n_same_before"),
        weekday_number("start_ts").alias("weekday_no"),
        event_hour("start_ts").alias("start_hour"),
        "next_activity",
        waiting_gap("end_ts", "next_start").alias("waiting_min"),
        minutes_between("end_ts", "encounter_end").alias("remaining_min"),
    )
