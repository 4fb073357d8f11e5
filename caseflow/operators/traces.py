"""Split traces (each case's ordered list of activities) into chunks to keep row size bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, size, sort_array, struct

from caseflow.functions.columns import int_divide
from caseflow.operators.event_log import partition_by_case
from caseflow.plans.ordered_groups import group_aggregate, position

CHUNK_LENGTH_SETTING = "spark.caseflow.pieceLength"
DEFAULT_CHUNK_LENGTH = 1024

# Number of adjacent chunk summaries merged at a time at each level of the tree aggregation.
FAN_IN = 64


def chunk_traces(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Split each trace every ``spark.caseflow.pieceLength`` events. Identical traces produce identical chunks.

    Columns: ``case_id``, the case's ``n_events``, 0-based ``piece_no``, the chunk's 1-based ``first_step``,
    its activity ``names``, and ``extra_aggs`` computed over its events. Nearly all cases fit in a single chunk.
    """
    chunk_length = int(
        events.sparkSession.conf.get(CHUNK_LENGTH_SETTING, str(DEFAULT_CHUNK_LENGTH))
    )
    numbered_events = (
        partition_by_case(events)
        .with_columns(step_no=position(), n_events=group_aggregate(F.sum, lit(1)))
        .rows
    )
    return numbered_events.groupBy(
        "case_id",
        "n_events",
        int_divide(col("step_no") - 1, chunk_length).alias("piece_no"),
    ).agg(
        F.min("step_no").alias("first_step"),
        sort_array(collect_list(struct("step_no", "activity")))["activity"].alias(
            "names"
        ),
        *extra_aggs,
    )


def is_whole_trace() -> Column:
    """Return a predicate matching ``chunk_traces`` rows that contain an entire trace."""
    return size("names") == col("n_events")


def count_merge_levels(chunks: DataFrame) -> int:
    """Count the ``FAN_IN``-way merge levels needed to reduce the longest case to a single summary."""
    max_chunk_index = chunks.agg(F.max("piece_no")).first()[0] or 0
    levels = 0
    while max_chunk_index:
        max_chunk_index = max_chunk_index // FAN_IN
        levels = levels + 1
    return levels


def parent_chunk_index() -> Column:
    """Return a chunk summary's ``piece_no`` at the next merge level."""
    return int_divide("piece_no", FAN_IN).alias("piece_no")
