"""Deduplicate passages within and across documents, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from caseflow.functions.columns import eval_once, unique_column_name
from caseflow.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    left_join_on_key,
    document_key,
    alias_columns,
    text_or_empty,
    word_count,
)
from caseflow.llm.window_exchange import (
    BLOCK_SCHEMA,
    REPEAT_SCHEMA,
    WindowExchange,
    repeats_in,
)
from caseflow.plans.lineage import materialize, storing_only_result

_INTERVALS_TYPE = "array<struct<start:int,end:int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_out_bits: int = 13,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position; different texts with the same id are ordered by hash.
    Duplicates are detected on the original input, so the first occurrence is kept. ``removed`` lists the merged
    intervals that were removed, as 0-based word positions with exclusive ends. ``n_words`` is the original word count
    and ``n_removed`` the number removed. Remaining words keep their trailing whitespace, and texts with nothing to
    remove are unchanged.

    Null text becomes an empty string, and text shorter than a window is unchanged. Duplicate rows count as one
    document and are not deduplicated against each other. Empty input produces empty output.

    Windows are compared by 64-bit Rabin-Karp hashes: with n windows, each has a false positive probability below
    n / 2**64. A task writes to at most ``2**fan_out_bits`` buckets per shuffle.
    """
    if window < 1 or not 1 <= fan_out_bits <= 16:
        raise ValueError(
            "A window needs at least one word, and fan_out_bits must be from 1 to 16"
        )
    text = text_or_empty(text_col)
    join_key = document_key(id_col, text_col)

    # The variant is shuffled with every window, so set it to 0, which compresses well, when the id is already unique.
    count_col = unique_column_name("n_rows", docs)
    duplicate_ids = (
        docs.groupBy(join_key["doc"].alias("doc"))
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > 1)
    )
    docs = left_join_on_key(
        docs, materialize(duplicate_ids), {"doc": join_key["doc"]}, hot_keys=True
    )
    join_key["variant"] = when(col(count_col) > 1, join_key["variant"]).otherwise(
        lit(0)
    )

    intervals = _find_repeated_intervals(
        docs.select(*alias_columns(join_key), text.alias("text")), window, fan_out_bits
    )
    removed = coalesce("removed", array().cast(_INTERVALS_TYPE))
    return (
        left_join_on_key(docs, intervals, join_key)
        .drop(count_col)
        .withColumns(
            {
                text_col: when(
                    size(removed) > 0, _remove_word_intervals(text, removed)
                ).otherwise(text),
                "removed": removed,
                "n_words": word_count(text),
                "n_removed": aggregate(
                    removed,
                    lit(0).cast("long"),
                    lambda acc, x: acc + x["end"] - x["start"],
                ),
            }
        )
    )


@storing_only_result
def _find_repeated_intervals(
    texts: DataFrame, window: int, fan_out_bits: int
) -> DataFrame:
    """Return the ``removed`` intervals for each document that has words to remove."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exchange = WindowExchange.sized_for(
        text_bytes, 4 * n_partitions, window, fan_out_bits
    )

    # Sort within partitions so that a retried task emits identical blocks.
    blocks = texts.sortWithinPartitions("doc", "variant").mapInArrow(
        exchange.send, BLOCK_SCHEMA
    )
    for hop in range(1, exchange.hops):
        blocks = _shuffle_blocks(blocks, exchange, hop)
    repeats = blocks.groupBy("bucket").applyInArrow(repeats_in, REPEAT_SCHEMA)
    starts_df = repeats.groupBy("doc", "variant").agg(
        sort_array(flatten(collect_list("starts"))).alias("starts")
    )
    return starts_df.select(
        "doc",
        "variant",
        eval_once(col("starts"), lambda starts: _merge_windows(starts, window)).alias(
            "removed"
        ),
    )


def _shuffle_blocks(blocks: DataFrame, exchange: WindowExchange, hop: int) -> DataFrame:
    return blocks.groupBy("bucket").applyInArrow(
        lambda bucket: exchange.forward(bucket, hop), BLOCK_SCHEMA
    )


def _merge_windows(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be sorted."""

    def has_gap(start: Column, neighbour_idx: Column) -> Column:
        return coalesce(F.abs(start - get(starts, neighbour_idx)) > window, lit(True))

    first_starts = F.filter(starts, lambda start, index: has_gap(start, index - 1))
    last_starts = F.filter(starts, lambda start, index: has_gap(start, index + 1))
    return zip_with(
        first_starts, last_starts, lambda first, last: struct(first, last + window)
    ).cast(_INTERVALS_TYPE)


def _remove_word_intervals(text: Column, intervals: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        starts = concat(array(lit(0)), intervals["end"])
        ends = concat(intervals["start"], array(size(words)))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    return array_join(
        eval_once(
            regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
            get_remaining_words,
        ),
        "",
    )
