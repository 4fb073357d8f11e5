"""Process variants: groups of cases with identical traces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    col,
    collect_list,
    conv,
    count,
    flatten,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
)

from caseflow.functions.columns import ceil_fraction
from caseflow.functions.times import event_duration_minutes
from caseflow.operators.traces import chunk_traces
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize, with_pushdown_barrier
from caseflow.plans.ordered_groups import (
    OrderedGroups,
    group_aggregate,
    position,
    running_aggregate,
)

_HEX_DIGITS_PER_LONG = 15


def _compute_trace_signatures(chunks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per case with a fixed-size ``signature`` of its full trace, plus ``extra_aggs``.

    Each chunk is hashed with its index using SHA-256, and the first 240 bits of the hashes are XORed. XOR is
    order-independent, so a long trace is never collected into one task. JSON keeps name boundaries unambiguous.
    """
    hashed = with_pushdown_barrier(
        chunks, digest=sha2(to_json(struct("piece_no", "names")), 256)
    )
    hex_words = (
        substring("digest", 1 + i * _HEX_DIGITS_PER_LONG, _HEX_DIGITS_PER_LONG)
        for i in range(4)
    )
    signature = array(*(bit_xor(conv(word, 16, 10).cast("long")) for word in hex_words))
    return hashed.groupBy("case_id", "n_events").agg(
        signature.alias("signature"), *extra_aggs
    )


def find_frequent_variants(events: DataFrame, min_cases: int = 2) -> DataFrame:
    """Return the variants with at least ``min_cases`` cases, with their share of all cases and mean duration."""
    chunks = materialize(
        chunk_traces(
            events, F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
        )
    )
    cases = _compute_trace_signatures(
        chunks,
        event_duration_minutes(F.min("start_ts"), F.max("end_ts")).alias(
            "duration_min"
        ),
    )
    variants = cases.groupBy("signature").agg(
        F.min("case_id").alias("case_id"),
        count("*").alias("n_cases"),
        avg("duration_min").alias("mean_min"),
    )
    total_cases = chunks.filter(col("piece_no") == 0).agg(count("*")).scalar()
    return (
        join_lookup(
            chunks,
            variants.filter(col("n_cases") >= min_cases).drop("signature"),
            ["case_id"],
        )
        .groupBy(col("case_id").alias("first_case_id"))
        .agg(
            flatten(
                sort_array(collect_list(struct("piece_no", "names")))["names"]
            ).alias("path"),
            F.max("n_cases").alias("n_cases"),
            (F.max("n_cases") / total_cases).alias("case_share"),
            F.max("mean_min").alias("mean_duration_min"),
        )
    )


def tag_variants(events: DataFrame, mainstream_share: float = 0.8) -> DataFrame:
    """Tag each case with its variant; the largest variants covering ``mainstream_share`` of cases are mainstream."""
    cases = materialize(_compute_trace_signatures(chunk_traces(events)))
    variants = cases.groupBy("signature").agg(
        F.min("case_id").alias("variant_id"), count("*").alias("variant_size")
    )
    size = col("variant_size")
    by_size_desc = OrderedGroups.of(
        materialize(variants).withColumn("negated", -size),
        [],
        ["negated", "variant_id"],
    )
    ranked = by_size_desc.with_columns(
        variant_rank=position(),
        covered=running_aggregate(F.sum, size),
        all_cases=group_aggregate(F.sum, size),
    ).result
    is_mainstream = col("covered") - size < ceil_fraction("all_cases", mainstream_share)
    tags = ranked.select(
        "signature",
        "variant_id",
        size,
        "variant_rank",
        is_mainstream.alias("is_mainstream"),
    )
    return join_lookup(cases, tags, ["signature"]).drop("signature")
