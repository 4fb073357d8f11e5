"""Patient visit sequencing and return visit detection across encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from caseflow.functions.text import is_missing
from caseflow.functions.times import (
    micros_between,
    minutes_between,
    minutes_interval,
    total_hours,
)
from caseflow.operators.cases import get_positive_duration_cases
from caseflow.operators.cleaning import parse_raw
from caseflow.operators.event_log import drop_incomplete
from caseflow.plans.lineage import materialize
from caseflow.plans.ordered_groups import OrderedGroups, position, running_aggregate

_VISIT_COLUMNS = ("case_id", "patient", "visit_no", "encounter_start", "encounter_end")


def build_patient_visits(raw: DataFrame) -> DataFrame:
    """Return positive-duration cases with exactly one ``patient``; ``visit_no`` is ordered by start and case ID."""
    patient = when(~is_missing("patient"), col("patient"))
    unique_patient = when(F.min(patient) == F.max(patient), F.min(patient)).alias(
        "patient"
    )
    cases = get_positive_duration_cases(
        drop_incomplete(parse_raw(raw)), unique_patient
    ).filter(col("patient").isNotNull())
    ordered_cases = OrderedGroups.of(
        materialize(cases), ["patient"], ["encounter_start", "case_id"]
    )
    return ordered_cases.with_columns(visit_no=position()).result.select(
        *_VISIT_COLUMNS
    )


def with_return_visits(visits: DataFrame, within_hours: int = 72) -> DataFrame:
    """Add ``return_case_id``, ``gap_hours`` and ``returned`` from the patient's first visit at or after each end.

    Start and end times are scanned in descending order with a running minimum of the start, avoiding a self-join.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    endpoints = (
        struct(
            micros_between(ts_col, epoch).alias("age"),
            lit(ts_col == "encounter_end").alias("is_end"),
        )
        for ts_col in ("encounter_start", "encounter_end")
    )
    exploded = materialize(visits).select("*", inline(array(*endpoints)))
    visit_start = when(~col("is_end"), struct("encounter_start", "case_id"))
    by_time_desc = OrderedGroups.of(
        exploded, ["patient"], ["age", "is_end", "visit_no"]
    )
    with_next_visit = by_time_desc.with_columns(
        next=running_aggregate(F.min, visit_start)
    )
    end = col("encounter_end")
    next_start = col("next.encounter_start")
    return with_next_visit.result.filter("is_end").select(
        *_VISIT_COLUMNS,
        col("next.case_id").alias("return_case_id"),
        total_hours(minutes_between(end, next_start)).alias("gap_hours"),
        coalesce(
            next_start <= end + minutes_interval(60 * within_hours), lit(False)
        ).alias("returned"),
    )
