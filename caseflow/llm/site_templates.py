"""Extract the main text of web pages by removing boilerplate repeated across a site."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    lit,
    lower,
    regexp_extract,
    sequence,
    sort_array,
    xxhash64,
)

from caseflow.llm.documents import (
    left_join_on_key,
    alias_columns,
    make_text_udf,
    text_or_empty,
    remove_positions,
)
from caseflow.llm.page_outline import outline
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize, storing_only_result

_SUBTREE_ARROW_TYPE = pa.struct(
    [
        ("subtree", pa.int64()),
        ("first", pa.int32()),
        ("end", pa.int32()),
        ("in_core", pa.bool_()),
    ]
)
_STRUCTURE_ARROW_TYPE = pa.struct(
    [("subtrees", pa.list_(_SUBTREE_ARROW_TYPE)), ("story", pa.int64())]
)
_STRUCTURE_TYPE = "struct<subtrees:array<struct<subtree:long,first:int,end:int,in_core:boolean>>,story:long>"

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without user info or port, or an empty string if the URL is null or has none."""
    return regexp_extract(lower(coalesce(url, lit(""))), _HOST_PATTERN, 1)


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    core_share: float = 0.5,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add ``text`` (content blocks joined by blank lines) and ``template_blocks`` (0-based indices of removed blocks).

    Each DOM subtree is hashed by its tags and text and counted per host. It is removed as part of the site template
    if it appears on at least ``min_pages`` of the host's pages. Because articles also quote each other, a subtree in
    a page's core content must appear on an additional ``core_share`` of the host's pages. Duplicate pages count once.
    Boilerplate that varies between pages, such as ads and user comments, is detected from its markup; see ``outline``.

    Null, empty or boilerplate-only pages produce empty text. A page without a host has no template. Duplicate rows
    get the same result, and empty input produces empty output.

    Hashes are pre-aggregated before the shuffle, so a large host is spread across all tasks. Pages are parsed twice,
    which is cheaper than materializing their blocks.
    """
    html = text_or_empty(html_col)
    host = extract_host(col(url_col))
    join_key = {"host": xxhash64(host), "page": xxhash64(html)}
    structure = make_text_udf(_parse_structures, _STRUCTURE_TYPE)(html).alias(
        "structure"
    )
    structures = (
        pages.filter(host != "")
        .select(*alias_columns(join_key), structure)
        .select(*join_key, "structure.*")
    )
    template_blocks = _find_template_blocks(structures, min_pages, core_share)

    parsed = pages.withColumn("text", make_text_udf(_blocks, "array<string>")(html))
    positions = coalesce("template_blocks", array().cast("array<int>"))
    text = array_join(remove_positions(col("text"), positions), "\n\n")
    return left_join_on_key(parsed, template_blocks, join_key).withColumns(
        {"text": text, "template_blocks": positions}
    )


def _parse_structures(pages: pa.Array) -> pa.Array:
    return pa.array(
        [(page.subtrees, page.story) for page in map(outline, pages.to_pylist())],
        _STRUCTURE_ARROW_TYPE,
    )


def _blocks(pages: pa.Array) -> pa.Array:
    return pa.array(
        [outline(html).blocks for html in pages.to_pylist()], pa.list_(pa.string())
    )


@storing_only_result
def _find_template_blocks(
    structures: DataFrame, min_pages: int, core_share: float
) -> DataFrame:
    """Return the ``template_blocks`` indices for each page that has any."""
    structures = materialize(structures)
    subtrees = structures.select("host", "page", "story", inline("subtrees"))
    host_counts = structures.groupBy("host").agg(
        count_distinct("story").alias("host_pages")
    )
    subtree_counts = subtrees.groupBy("host", "subtree").agg(
        count_distinct("story").alias("n_pages")
    )

    frequent_subtrees = join_lookup(
        subtrees,
        subtree_counts.filter(col("n_pages") >= min_pages),
        ["host", "subtree"],
    )
    is_site_wide = col("n_pages") >= min_pages + core_share * col("host_pages")
    templates = join_lookup(frequent_subtrees, host_counts, ["host"]).filter(
        ~col("in_core") | is_site_wide
    )
    blocks = templates.select(
        "host", "page", explode(sequence("first", col("end") - 1)).alias("block")
    )
    return blocks.groupBy("host", "page").agg(
        sort_array(collect_set("block")).alias("template_blocks")
    )
