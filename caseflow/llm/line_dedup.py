"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and licence lines."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    translate,
    xxhash64,
)

from caseflow.llm.documents import (
    WHITESPACE_CHARS,
    left_join_on_key,
    document_key,
    alias_columns,
    text_or_empty,
    remove_positions,
)
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import (
    materialize,
    storing_only_result,
    with_pushdown_barrier,
)

_LINE_HASH_COLS = ["hash", "check"]


def remove_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from every document the lines whose key occurs in at least ``min_documents`` documents.

    Text is split on line feeds. A line's key is the line with whitespace trimmed and A-Z lowercased. Lines whose key
    is shorter than ``min_length`` code points are always kept. The output text contains the remaining lines, unchanged
    and in order. ``n_lines`` is the original line count, and ``dropped_lines`` lists the zero-based positions removed.

    A null or empty text counts as one empty line and becomes an empty string, as does a text with every line removed.
    No rows are dropped. A line repeated within a document or across duplicate rows counts once. Empty input produces
    empty output.

    Only 96-bit line hashes are aggregated and joined. Texts are shuffled at most once, to join the positions to drop.
    """
    key = document_key(id_col, text_col)
    lines = split(text_or_empty(text_col), "\n")
    exploded = docs.select(
        *alias_columns(key), posexplode(lines).alias("position", "line")
    )
    dropped_positions = coalesce("dropped_lines", array().cast("array<int>"))
    return left_join_on_key(
        docs, _find_common_line_positions(exploded, min_documents, min_length), key
    ).withColumns(
        {
            text_col: array_join(remove_positions(lines, dropped_positions), "\n"),
            "dropped_lines": dropped_positions,
            "n_lines": size(lines).cast("long"),
        }
    )


def line_key(line: Column) -> Column:
    """Normalize a line for comparison by trimming whitespace and lowercasing ASCII letters."""
    return translate(
        btrim(line, lit(WHITESPACE_CHARS)), ascii_uppercase, ascii_lowercase
    )


@storing_only_result
def _find_common_line_positions(
    lines: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the sorted positions of common lines as ``dropped_lines``, for each document that has any."""
    keyed = with_pushdown_barrier(lines, key=line_key(col("line"))).filter(
        length("key") >= min_length
    )
    hashed = materialize(
        keyed.select(
            "doc",
            "variant",
            "position",
            xxhash64("key").alias("hash"),
            F.hash("key").alias("check"),
        )
    )
    doc_counts = hashed.groupBy(_LINE_HASH_COLS).agg(
        count_distinct("doc", "variant").alias("n_documents")
    )
    common_hashes = doc_counts.filter(col("n_documents") >= min_documents).select(
        _LINE_HASH_COLS
    )
    positions = sort_array(collect_set("position")).alias("dropped_lines")
    return (
        join_lookup(hashed, common_hashes, _LINE_HASH_COLS, "left_semi")
        .groupBy("doc", "variant")
        .agg(positions)
    )
