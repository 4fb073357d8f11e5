"""Event log schema and event ordering within a case.

The operators share three kinds of DataFrame:

- a *log* has ``seq``, ``case_id``, ``activity``, ``start_ts`` and ``end_ts``, possibly with nulls;
- *events* are the complete rows of a log, usually with normalized activity names (``normalize_events``);
- *steps* are events enriched with columns from the next event in the case (``with_next_event``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import StringType, TimestampType

from caseflow.functions.text import normalize_activity
from caseflow.functions.times import instant_to_utc, parse_utc, wait_ticks
from caseflow.plans.ordered_groups import FirstRow, WindowAggregate, OrderedGroups, lead

EVENT_COLUMNS = ("case_id", "activity", "start_ts", "end_ts")
LOG_COLUMNS = ("seq", *EVENT_COLUMNS)
EVENT_ORDER = ("start_ts", "end_ts", "seq")
EDGE = ("activity", "next_activity")


def to_event_log(
    df: DataFrame,
    case_col: str,
    activity_col: str,
    start_col: str,
    end_col: str,
    seq_col: str,
) -> DataFrame:
    """Map ``df`` to the log schema. Times may be strings or timestamps; ``seq_col`` must be unique and sortable."""

    def to_utc(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            return parse_utc(name)
        return (
            instant_to_utc(name)
            if isinstance(data_type, TimestampType)
            else col(name).cast("timestamp_ntz")
        )

    return df.select(
        col(seq_col).alias("seq"),
        col(case_col).cast("string").alias("case_id"),
        col(activity_col).cast("string").alias("activity"),
        to_utc(start_col).alias("start_ts"),
        to_utc(end_col).alias("end_ts"),
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def normalize_events(log: DataFrame, lower: bool = True) -> DataFrame:
    """Drop incomplete rows and trim activity names, lowercasing them unless ``lower`` is false."""
    return drop_incomplete(log).withColumn(
        "activity", normalize_activity("activity", lower)
    )


def order_events(log: DataFrame) -> DataFrame:
    """Sort globally by case, start, end and ``seq``. Only sinks need this."""
    return log.orderBy("case_id", *EVENT_ORDER)


def partition_by_case(events: DataFrame) -> OrderedGroups:
    """Partition and order events by case for window functions, splitting very long cases across tasks."""
    return OrderedGroups.of(events, ["case_id"], EVENT_ORDER)


def with_next_event(events: DataFrame, **window_aggs: WindowAggregate) -> DataFrame:
    """Build steps by adding ``is_first``, ``next_activity``, ``next_start``, ``wait_ticks`` and any ``window_aggs``.

    The next-event columns are null for the last event of a case. Steps keep the ``OrderedGroups`` slice number,
    which ``count_with_groups`` uses to count distinct cases. Materialize the result to reuse it across reports.
    """
    steps = partition_by_case(events).with_columns(
        is_first=FirstRow(),
        next_activity=lead("activity"),
        next_start=lead("start_ts"),
        **window_aggs,
    )
    return steps.rows.withColumn("wait_ticks", wait_ticks("end_ts", "next_start"))


def drop_terminal_events(steps: DataFrame) -> DataFrame:
    """Keep the steps that have a next event, so a case with k events yields k-1 transitions."""
    return steps.filter(col("next_start").isNotNull())


def moves(steps: DataFrame) -> DataFrame:
    """Expand each case's k steps into k+1 ``from_name``/``to_name`` transitions. Null marks the case start or end."""
    outgoing = struct(
        col("activity").alias("from_name"), col("next_activity").alias("to_name")
    )
    entry = struct(
        lit(None).cast("string").alias("from_name"), col("activity").alias("to_name")
    )
    return steps.select(
        "*",
        inline(
            when(col("is_first"), array(entry, outgoing)).otherwise(array(outgoing))
        ),
    )
