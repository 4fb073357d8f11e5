"""Frequent pattern mining across cases: contiguous subpaths, itemsets and sequential patterns."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    product,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from caseflow.functions.columns import coalesce_zero, ceil_fraction
from caseflow.functions.times import micros_between, to_minutes
from caseflow.operators.activities import common_activities
from caseflow.operators.event_log import EVENT_ORDER, partition_by_case
from caseflow.operators.traces import is_whole_trace, chunk_traces
from caseflow.plans.joins import (
    LookupTable,
    join_lookup,
    materialize_with_broadcast_hint,
)
from caseflow.plans.lineage import materialize, repartition_if_few_files
from caseflow.plans.ordered_groups import SLICE, count_with_groups, lead

# Minimum support count: a pattern seen in only one case is never frequent, even in a small log.
MIN_CASES = 2

# Maximum subsequence length preserved by ``_compress_long_traces``.
MAX_SEQUENCE_LENGTH = 4

# Target events per task, regardless of log size, because each task counts several subpaths per event in memory.
EVENTS_PER_TASK = 2**18


def mine_frequent_subpaths(
    events: DataFrame, lengths: range = range(3, 6), min_support: float = 0.01
) -> DataFrame:
    """Find contiguous subpaths in at least ``min_support`` of cases, with their mean start-to-start duration.

    Activities are integer-encoded for counting. Those with too few events to reach minimum support get no code.
    """
    case_sizes = events.groupBy("case_id").count()
    total_cases, total_events = case_sizes.agg(
        count("*"), coalesce_zero(F.sum("count"))
    ).first()
    min_cases = greatest(
        ceil_fraction(lit(total_cases).cast("long"), min_support), lit(MIN_CASES)
    )
    candidates = events.groupBy("activity").count().filter(col("count") >= min_cases)
    activity_codes = LookupTable(
        candidates.select("activity", monotonically_increasing_id().alias("code")),
        ["activity"],
    )
    encoded_events = materialize(
        activity_codes.join(
            events.select("case_id", "activity", *EVENT_ORDER), "left"
        ).drop("activity")
    )

    n_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_events / EVENTS_PER_TASK),
    )
    lead_columns = {
        f"{column}_{i}": lead(column, i)
        for i in range(1, max(lengths))
        for column in ("code", "start_ts")
    }
    windowed_events = (
        partition_by_case(encoded_events)
        .in_partitions(n_partitions)
        .with_columns(**lead_columns)
        .rows
    )

    def build_subpath(length: int) -> Column:
        codes = [col("code"), *(col(f"code_{i}") for i in range(1, length))]
        is_candidate = reduce(and_, (code.isNotNull() for code in codes))
        micros = when(
            is_candidate, micros_between("start_ts", f"start_ts_{length - 1}")
        )
        return struct(array(*codes).alias("codes"), micros.alias("micros"))

    subpaths = windowed_events.select(
        "case_id", SLICE, inline(array(*map(build_subpath, lengths)))
    ).filter(col("micros").isNotNull())
    subpath_counts = count_with_groups(
        subpaths, "case_id", ["codes"], micros=col("micros").cast("double")
    )
    subpath_items = subpath_counts.filter(col("n_groups") >= min_cases).select(
        "*", posexplode("codes").alias("place", "code")
    )
    mean_minutes = to_minutes(col("micros") / col("n"))
    return (
        subpath_items.join(activity_codes.table, "code")
        .groupBy(
            "codes",
            "n",
            col("n_groups").alias("n_cases"),
            mean_minutes.alias("mean_min"),
        )
        .agg(
            sort_array(collect_list(struct("place", "activity")))["activity"].alias(
                "subpath"
            )
        )
        .select("subpath", "n", "n_cases", "mean_min")
    )


def _encode_frequent_activities(events: DataFrame, min_support: float) -> DataFrame:
    """Assign ``common_activities`` a 0-based ``code`` in name order. Only these can occur in a frequent pattern."""
    frequent_activities = common_activities(events, min_support, MIN_CASES)
    return materialize_with_broadcast_hint(
        frequent_activities.withColumn(
            "code", row_number().over(Window.orderBy("activity")) - 1
        )
    )


def _run_prefix_span(
    sequences: DataFrame, activity_codes: DataFrame, min_support: float, max_length: int
) -> DataFrame:
    """Mine frequent subsequences of ``codes`` with PrefixSpan. ``sequences`` has one row per case.

    Identical sequences are deduplicated and weighted by count. Each iteration extends only the previous
    iteration's frequent patterns, within each partition, so only the counts are shuffled.
    """
    weighted_sequences = repartition_if_few_files(
        materialize(sequences.groupBy("codes").agg(count("*").alias("weight")))
    )
    total_cases = activity_codes.agg(F.max("all_cases")).first()[0] or 0
    min_cases = greatest(ceil_fraction(lit(total_cases), min_support), lit(MIN_CASES))
    matches = weighted_sequences.select(
        "weight",
        array().cast("array<int>").alias("pattern"),
        col("codes").alias("rest"),
    )
    frequent_patterns = []
    for length in range(1, max_length + 1):
        matches = matches.withColumn("code", explode(array_distinct("rest")))
        matches = matches.withColumn("pattern", concat("pattern", array("code")))
        if length > 1:
            counts = matches.groupBy("pattern").agg(F.sum("weight").alias("n_cases"))
            frequent_patterns.append(
                materialize_with_broadcast_hint(
                    counts.filter(col("n_cases") >= min_cases)
                )
            )
            matches = matches.join(frequent_patterns[-1], "pattern", "left_semi")
        suffix_start = array_position("rest", col("code")).cast("int") + 1
        matches = matches.withColumn(
            "rest", F.slice("rest", suffix_start, size("rest"))
        )

    pattern_items = reduce(DataFrame.union, frequent_patterns).select(
        "*", posexplode("pattern").alias("place", "code")
    )
    support = col("n_cases") / lit(total_cases)
    return (
        pattern_items.join(
            activity_codes.select(
                "code", "activity", (col("n_cases") / col("all_cases")).alias("share")
            ),
            "code",
        )
        .groupBy("pattern", "n_cases")
        .agg(
            sort_array(collect_list(struct("place", "activity")))["activity"].alias(
                "activities"
            ),
            (support / product("share")).alias("lift"),
        )
        .select("activities", "n_cases", support.alias("support"), "lift")
    )


def mine_frequent_itemsets(
    events: DataFrame, min_support: float = 0.02, max_size: int = 4
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` activities in at least ``min_support`` of cases, with support and lift."""
    if max_size < 2:
        raise ValueError("A set has at least 2 names")
    activity_codes = _encode_frequent_activities(events, min_support)
    baskets = (
        events.join(activity_codes, "activity")
        .groupBy("case_id")
        .agg(sort_array(collect_set("code")).alias("codes"))
    )
    return _run_prefix_span(baskets, activity_codes, min_support, max_size)


def _compress_long_traces(chunks: DataFrame) -> DataFrame:
    """Compress each long trace into a ``codes`` array with exactly the same subsequences of up to four activities.

    A trace contains a, b, c, d if the first b after its first a precedes the last c before its last d. After
    splitting the trace after each activity's first occurrence and before its last, only an activity's first and last
    occurrence in each segment matter. Output size is bounded by the number of distinct activities, not events.
    """
    step = col("first_step") + col("offset")
    occurrences = posexplode("names").alias("offset", "code")
    boundaries = (
        chunks.select("case_id", "first_step", occurrences)
        .groupBy("case_id", "code")
        .agg(array(F.min(step) + 1, F.max(step)).alias("cuts"))
        .groupBy("case_id")
        .agg(flatten(collect_list("cuts")).alias("cuts"))
    )
    first_step = col("first_step")
    last_step = col("first_step") + size("names") - 1
    chunks_with_boundaries = join_lookup(chunks, boundaries, ["case_id"]).withColumns(
        {
            "cuts_before": size(
                F.filter("cuts", lambda boundary: boundary < first_step)
            ),
            "cuts": F.filter(
                "cuts", lambda boundary: boundary.between(first_step, last_step)
            ),
        }
    )
    segment_id = col("cuts_before") + size(
        F.filter("cuts", lambda boundary: boundary <= step)
    )
    return (
        chunks_with_boundaries.select(
            "case_id", "first_step", "cuts_before", "cuts", occurrences
        )
        .select("case_id", "code", segment_id.alias("stretch"), step.alias("step"))
        .groupBy("case_id", "code", "stretch")
        .agg(array_distinct(array(F.min("step"), F.max("step"))).alias("steps"))
        .select("case_id", explode("steps").alias("step"), "code")
        .groupBy("case_id")
        .agg(sort_array(collect_list(struct("step", "code")))["code"].alias("codes"))
    )


def mine_frequent_sequences(
    events: DataFrame, min_support: float = 0.02, max_length: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Find sequences of 2 to ``max_length`` activities in at least ``min_support`` of cases, allowing gaps."""
    if not 2 <= max_length <= MAX_SEQUENCE_LENGTH:
        raise ValueError(f"A sequence has 2 to {MAX_SEQUENCE_LENGTH} names")
    activity_codes = _encode_frequent_activities(events, min_support)
    chunks = materialize(
        chunk_traces(
            events.join(activity_codes, "activity").withColumn("activity", col("code"))
        )
    )
    short_traces = chunks.filter(is_whole_trace()).select(col("names").alias("codes"))
    compressed_traces = _compress_long_traces(chunks.filter(~is_whole_trace())).select(
        "codes"
    )
    return _run_prefix_span(
        short_traces.union(compressed_traces), activity_codes, min_support, max_length
    ).drop("lift")
