"""Procedure frequency, case coverage, and grouping by category or team."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    row_number,
    split,
    substring,
    transform,
)

from caseflow.functions.columns import ceil_fraction
from caseflow.functions.grouping import CLINICAL_RULES, ActivityRule, group_activity
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize

DEFAULT_TOP_K = 50

# Blocking key length: a rule is only checked against names that contain this prefix of its term.
_ANCHOR_LENGTH = 3


def activity_counts(events: DataFrame) -> DataFrame:
    """Count the events per activity as ``n_events``."""
    return events.groupBy("activity").agg(count("*").alias("n_events"))


def top_activities(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most frequent activities from ``activity_counts``, breaking ties by ascending name."""
    return counts.orderBy(desc("n_events"), "activity").limit(k)


def filter_activities(events: DataFrame, activities: DataFrame) -> DataFrame:
    """Keep only the events whose activity appears in ``activities``."""
    return join_lookup(events, activities.select("activity"), ["activity"], "left_semi")


def activity_coverage(events: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` activities with their rank, event and case counts, and cumulative share of all events."""
    counts = materialize(
        events.groupBy("activity").agg(
            count("*").alias("n_events"), count_distinct("case_id").alias("n_cases")
        )
    )
    rank_window = Window.orderBy(desc("n_events"), "activity")
    return top_activities(counts, k).select(
        "activity",
        row_number().over(rank_window).alias("activity_rank"),
        "n_events",
        "n_cases",
        (
            F.sum("n_events").over(rank_window) / counts.agg(F.sum("n_events")).scalar()
        ).alias("cumulative_share"),
    )


def common_activities(
    events: DataFrame, min_share: float, min_cases: int = 1
) -> DataFrame:
    """Return the activities that occur in at least ``min_share`` of all cases, with ``n_cases`` and ``all_cases``."""
    # Also emit each event with a null activity, so that the null group holds the total case count.
    case_activities = events.select(
        "case_id", explode(array("activity", lit(None))).alias("activity")
    ).distinct()
    case_counts = materialize(
        case_activities.groupBy("activity").agg(count("*").alias("n_cases"))
    )
    total_cases = (
        case_counts.filter(col("activity").isNull()).select("n_cases").scalar()
    )
    activities = case_counts.filter(col("activity").isNotNull()).withColumn(
        "all_cases", total_cases
    )
    return activities.filter(
        col("n_cases")
        >= greatest(ceil_fraction("all_cases", min_share), lit(min_cases))
    )


def activity_groups(
    event_log: DataFrame, rules: Sequence[ActivityRule] = CLINICAL_RULES
) -> DataFrame:
    """Return each distinct activity name with its ``group_name`` and ``n_rows``, evaluating rules once per name."""
    counts = (
        event_log.filter(col("activity").isNotNull())
        .groupBy("activity")
        .agg(count("*").alias("n_rows"))
    )
    return counts.select(
        "activity", group_activity("activity", rules).alias("group_name"), "n_rows"
    )


def match_rule_table(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each activity containing a rule's ``term`` to its ``group_name``; the lowest ``rule_id`` takes precedence.

    An equi-join on short substrings produces candidate pairs, which are then checked against the full term. This
    avoids a cross join, so neither table has to be small.
    """
    chars = col("letters")

    def build_ngrams(length: int):
        return transform(
            chars, lambda _, start: array_join(F.slice(chars, start + 1, length), "")
        )

    blocking_keys = array_distinct(
        concat(lit([""]), *map(build_ngrams, range(1, _ANCHOR_LENGTH + 1)))
    )
    activities = (
        events.select("activity")
        .distinct()
        .withColumn("letters", split("activity", ""))
    )
    return (
        activities.select("activity", explode(blocking_keys).alias("anchor"))
        .join(rules, col("anchor") == substring("term", 1, _ANCHOR_LENGTH))
        .filter(col("activity").contains(col("term")))
        .groupBy("activity")
        .agg(min_by("group_name", "rule_id").alias("group_name"))
    )


def relabel_activities(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each activity with its ``group_name`` from ``groups``, if it has one. Events are never merged."""
    joined_df = join_lookup(
        events, groups.select("activity", "group_name"), ["activity"], "left"
    )
    return joined_df.withColumn("activity", coalesce("group_name", "activity")).drop(
        "group_name"
    )


def group_events(
    events: DataFrame, rules: Sequence[ActivityRule] = CLINICAL_RULES
) -> DataFrame:
    """Relabel each event with its category, falling back to its normalised name if no rule matches."""
    return relabel_activities(events, activity_groups(events, rules))
