"""Shared views of the journey log, used as input by most reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.activities import group_events
from caseflow.operators.event_log import (
    drop_incomplete,
    normalize_events,
    with_next_event,
)
from caseflow.sources.tables import read_table


def read_complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log and drop incomplete rows, leaving activity names unchanged."""
    return drop_incomplete(read_table(spark, data_dir, "journey_log"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events with trimmed, lowercase activity names."""
    return normalize_events(read_table(spark, data_dir, "journey_log"))


def read_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events with trimmed activity names in their original case, as used by the duration model."""
    return normalize_events(read_table(spark, data_dir, "journey_log"), lower=False)


def steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``events`` with columns describing the next event in the encounter."""
    return with_next_event(events(spark, data_dir))


def read_grouped_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read steps with activities mapped to clinical categories where a rule matches."""
    return with_next_event(group_events(read_complete_events(spark, data_dir)))
