"""Near-duplicate detection using a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further work.
2. Each run buckets the nodes by tokens sampled from their sets, then recursively splits large buckets using new
   samples. Similar sets are likely to share a sampled token at every level, while dissimilar sets separate quickly.
3. A bucket becomes a *leaf* once it is small, or so homogeneous that splitting would not save comparisons. Leaves are
   compared by brute force in bounded-size tiles: sketches filter candidates, which are then verified on the texts.
4. Tiles emit link counts and spanning stars, from which the clusters are derived. Pairs are never materialized.

When only the clusters are needed, most tiles of a large leaf are skipped because their members are already connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_position,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    shiftright,
    signum,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from caseflow.functions.columns import eval_once, coalesce_zero, unique_column_name
from caseflow.llm.documents import (
    NULL_ID_SENTINEL,
    left_join_on_key,
    document_key,
    alias_columns,
    make_text_udf,
    text_or_empty,
)
from caseflow.llm.shingle_sets import (
    CANDIDATE_SCHEMA,
    LINK_SCHEMA,
    SKETCH_TOKENS,
    SUMMARY_TYPE,
    Shingler,
    link_tiles,
    screen_tiles,
)
from caseflow.plans.components import connected_components
from caseflow.plans.joins import LookupTable, join_lookup
from caseflow.plans.lineage import materialize, storing_only_result

_SET_KEY_COLS = ["fingerprint", "check"]
_DOCUMENT_KEY_COLS = ["doc", "variant"]

# Approximate number of members sampled to estimate the mean similarity of a large bucket.
_NUM_PROBES = 24

# Approximate upper bound on the number of shingles in one text block.
_BLOCK_SHINGLES = 2**19

# Takes the members' block assignments and an array column of partner blocks, and returns the materialized links.
_CompareFn = Callable[[DataFrame, Column], DataFrame]


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and recall settings for the Jaccard join.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. Runs are repeated until a link at the threshold is found with probability about ``recall``. More
    similar pairs have higher recall, and there are no false positives. Buckets of up to ``small_bucket`` nodes are not
    split, and a task compares two blocks of roughly that size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    small_bucket: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.small_bucket) >= 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], the recall in (0, 1), and sizes at least 1"
            )

    @property
    def branches(self) -> int:
        """Number of tokens sampled per split, chosen so that a linked pair shares at least 1.5 on average."""
        return math.ceil(1.5 / self.threshold)

    @property
    def runs(self) -> int:
        """Number of runs needed to reach the target recall.

        A pair's shared paths form a branching process whose extinction probability bounds the miss rate of one run.
        """
        extinction_prob = 0.0
        for _ in range(200):
            extinction_prob = (
                1 - self.threshold + self.threshold * extinction_prob
            ) ** self.branches
        return (
            math.ceil(math.log((1 - self.recall) / 2, extinction_prob))
            if extinction_prob
            else 1
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch positions for a candidate pair.

        This filter uses half of the false negative budget; ``runs`` uses the other half.
        """
        n, p = SKETCH_TOKENS, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= (1 - self.recall) / 2 for prob in cdf)


def find_near_duplicates(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_links`` (the number of other rows linked to each row), ``class_id`` and ``is_representative``.

    A cluster is a connected component of linked documents. Its representative is the document with the smallest id,
    which becomes the ``class_id``. Ties between different texts with that id are broken by the smallest hash.

    A text shorter than one shingle is linked only to texts with the same words, so null, empty and blank texts are
    duplicates of each other. Duplicate rows are linked to each other. ``class_id`` is null if every id in the cluster
    is null. Empty input produces empty output.

    Exact link counts take time quadratic in the size of a group of distinct but similar texts. That work is
    distributed across bounded-size tasks, regardless of group size.
    """
    key = document_key(id_col, text_col)
    duplicates = _cluster_duplicates(
        docs.select(*alias_columns(key), text_or_empty(text_col).alias("text")),
        join,
        _find_all_links,
    )
    return left_join_on_key(
        docs, duplicates.dropDuplicates(_DOCUMENT_KEY_COLS), key
    ).withColumns(
        {
            "class_id": nullif(coalesce("class_id", key["doc"]), lit(NULL_ID_SENTINEL)),
            "n_links": coalesce_zero("n_links"),
            "is_representative": coalesce("is_representative", lit(True)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, preserving the input schema.

    If several rows share the representative's id and text, keep the first when ordered by the other columns as JSON.

    Links are not counted, so a large group of near-duplicates takes linear time if nearly all of it is one cluster.
    """
    key = document_key(id_col, text_col)
    find_links = partial(_find_spanning_links, block_size=join.small_bucket)
    duplicates = _cluster_duplicates(
        docs.select(*alias_columns(key), text_or_empty(text_col).alias("text")),
        join,
        find_links,
    )
    key_cols = [unique_column_name(name, docs) for name in key]
    rank_col = unique_column_name("rank", docs)
    keyed = docs.withColumns(
        {
            **dict(zip(key_cols, key.values())),
            rank_col: to_json(struct("*").dropFields(text_col)),
        }
    )
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(rank_col))
    )
    keys_to_drop = (
        duplicates.filter(~col("is_representative"))
        .select(*key)
        .toDF(*key_cols)
        .hint("shuffle_hash")
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(keys_to_drop, key_cols, "left_anti")
        .drop(*key_cols, rank_col)
    )


@storing_only_result
def _cluster_duplicates(
    texts: DataFrame,
    join: JaccardJoinConfig,
    find_links: Callable[[DataFrame, _CompareFn], DataFrame],
) -> DataFrame:
    """Compute the cluster columns for rows that share a shingle set or have a link returned by ``find_links``."""
    shingler = Shingler(join.shingle_words, join.runs * join.branches, join.seed)
    summary = make_text_udf(shingler.summarize, SUMMARY_TYPE)("text").alias("summary")
    summaries = materialize(
        texts.select(*_DOCUMENT_KEY_COLS, summary).select(
            *_DOCUMENT_KEY_COLS, "summary.*"
        )
    )
    shingle_sets = summaries.groupBy(*_SET_KEY_COLS).agg(
        count("*").alias("copies"),
        F.min(struct(*_DOCUMENT_KEY_COLS)).alias("first"),
        *(any_value(name).alias(name) for name in ("n_shingles", "roots", "sketch")),
    )
    nodes = materialize(shingle_sets.withColumn("node", monotonically_increasing_id()))

    members = _assign_leaves(nodes, join)

    def compare(placements: DataFrame, partner_blocks: Column) -> DataFrame:
        return materialize(
            _verify_candidates(
                _screen(placements, partner_blocks, join),
                members,
                texts,
                shingler,
                join.threshold,
            )
        )

    links = find_links(_assign_blocks(members, join), compare)
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(_find_components(links), "node")
    )

    clustered_nodes = nodes.select(*_SET_KEY_COLS, "node", "copies", "first").join(
        linked_nodes.hint("shuffle_hash"), "node", "left"
    )
    n_links = coalesce_zero("n_links") + col("copies") - 1
    clustered_nodes = clustered_nodes.withColumns(
        {"component": coalesce("component", "node"), "n_links": n_links}
    )
    clustered_nodes = materialize(clustered_nodes.filter(col("n_links") > 0))
    representatives = clustered_nodes.groupBy("component").agg(
        F.min("first").alias("head")
    )
    clusters = join_lookup(clustered_nodes, representatives, ["component"]).select(
        *_SET_KEY_COLS, "head", "n_links"
    )
    is_representative = (col("head") == struct(*_DOCUMENT_KEY_COLS)).alias(
        "is_representative"
    )
    clustered_docs = join_lookup(
        summaries.select(*_DOCUMENT_KEY_COLS, *_SET_KEY_COLS), clusters, _SET_KEY_COLS
    )
    return clustered_docs.select(
        *_DOCUMENT_KEY_COLS,
        col("head.doc").alias("class_id"),
        "n_links",
        is_representative,
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(col("node").alias("source"), col("hub").alias("target"))
    )


def _find_all_links(placements: DataFrame, compare: _CompareFn) -> DataFrame:
    """Find every link exactly once by comparing each block with all blocks in its leaf."""
    return compare(placements, sequence(lit(0), col("n_blocks") - 1))


def _find_spanning_links(
    placements: DataFrame, compare: _CompareFn, block_size: int
) -> DataFrame:
    """Find enough links to produce the same connected components as ``_find_all_links``.

    Each block is first compared with itself and its two neighbours. This identifies each leaf's largest component,
    within which further links are redundant. The remaining members are then reassigned to new blocks, which are
    compared with all blocks in the leaf.
    """
    block = col("block")
    n_blocks = col("n_blocks")
    links = compare(
        placements,
        sequence(greatest(block - 1, lit(0)), least(block + 1, n_blocks - 1)),
    )
    pending = placements.filter(n_blocks > 2)
    if pending.isEmpty():
        return links

    clustered = pending.join(
        _find_components(links).hint("shuffle_hash"), "node", "left"
    )
    clustered = clustered.withColumn("component", coalesce("component", "node"))
    component_sizes = clustered.groupBy("leaf", "component").agg(count("*").alias("n"))
    largest_components = component_sizes.groupBy("leaf").agg(
        F.max(struct("n", "component")).alias("settled")
    )

    is_resolved = col("component") == col("settled.component")
    node_hash = xxhash64("node")
    n_unresolved, n_resolved = (
        ceil(n / block_size) for n in (col("size") - col("settled.n"), col("settled.n"))
    )
    new_block = when(is_resolved, n_unresolved + pmod(node_hash, n_resolved)).otherwise(
        pmod(node_hash, n_unresolved)
    )
    reassigned = (
        join_lookup(clustered, largest_components, ["leaf"])
        .filter(n_unresolved > 0)
        .withColumn("block", new_block)
    )
    n_partners = when(is_resolved, n_unresolved).otherwise(n_unresolved + n_resolved)
    return links.union(compare(reassigned, sequence(lit(0), n_partners - 1)))


@storing_only_result
def _assign_leaves(nodes: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return the nodes that share a leaf with another node, each with its ``leaves`` sorted by descending size.

    All runs are processed together, one level at a time. A leaf's id is a hash of its members, so identical leaves
    produced by different runs or paths are compared only once.
    """
    node_cols = "node", "n_shingles", "sketch"
    level = nodes.select(*node_cols, col("roots").alias("paths"))
    leaves = []
    while True:
        assignments = level.select(*node_cols, explode("paths").alias("path"))
        bucket_stats = assignments.groupBy("path").agg(
            count("*").alias("size"),
            bit_xor(xxhash64("node")).alias("leaf"),
            F.sum("n_shingles").alias("all_shingles"),
        )
        buckets = LookupTable(bucket_stats.filter(col("size") > 1), ["path"])
        bucket_members = buckets.join(assignments.select("node", "path"))
        to_split = _find_buckets_to_split(assignments, buckets, join)
        if to_split is None:
            break
        leaves.append(to_split.join(bucket_members, "left_anti"))
        child_paths = array(*(_extend_path(branch) for branch in range(join.branches)))
        level = materialize(
            to_split.matching(assignments).select(
                *node_cols, child_paths.alias("paths")
            )
        )

    sorted_leaves = sort_array(
        collect_set(struct("size", "leaf", "all_shingles")), asc=False
    ).alias("leaves")
    assignments = (
        reduce(DataFrame.union, leaves, bucket_members)
        .groupBy("node")
        .agg(sorted_leaves)
    )
    return nodes.select("node", "copies", "first", "sketch").join(
        assignments.hint("shuffle_hash"), "node"
    )


def _sketch_token(sketch: Column, place: Column) -> Column:
    return substring(sketch, (2 * place + 1).cast("int"), 2)


def _extend_path(branch: int) -> Column:
    """Extend the path with the node's token at a sketch position chosen by hashing the current path and branch."""
    branch_hash = xxhash64("path", lit(branch))
    return xxhash64(
        branch_hash, _sketch_token(col("sketch"), pmod(branch_hash, lit(SKETCH_TOKENS)))
    )


def _find_buckets_to_split(
    assignments: DataFrame, buckets: LookupTable, join: JaccardJoinConfig
) -> LookupTable | None:
    """Return the large buckets where splitting would clearly reduce the number of pairs, or None if there are none."""

    def count_matches(left: Column, right: Column) -> Column:
        positions = sequence(lit(0), lit(SKETCH_TOKENS - 1))
        return size(
            F.filter(
                positions,
                lambda place: _sketch_token(left, place) == _sketch_token(right, place),
            )
        )

    def mean_similarity(probes: Column) -> Column:
        match_counts = transform(
            probes,
            lambda probe, i: count_matches(probe, probes[(i + 1) % size(probes)]),
        )
        return aggregate(match_counts, lit(0), lambda acc, n: acc + n) / (
            SKETCH_TOKENS * size(probes)
        )

    large_buckets = buckets.table.filter(col("size") > join.small_bucket).select(
        "path", "size"
    )
    if large_buckets.isEmpty():
        return None
    sample_key = xxhash64("node", "path")
    sampled = (
        LookupTable(large_buckets, ["path"], buckets.is_small or None)
        .join(assignments)
        .filter(pmod(sample_key, "size") < _NUM_PROBES)
    )
    bucket_probes = sampled.groupBy("path").agg(
        sort_array(collect_list(struct(sample_key, "sketch")))["sketch"].alias("probes")
    )
    to_split = LookupTable(
        bucket_probes.filter(
            eval_once(col("probes"), mean_similarity) * join.branches < 0.9
        ).select("path"),
        ["path"],
    )
    return None if to_split.table.isEmpty() else to_split


def _earlier_leaves() -> Column:
    """Return the ids of the member's leaves that precede the current row's ``leaf``."""
    leaf_ids = col("leaves.leaf")
    return F.slice(leaf_ids, 1, (array_position(leaf_ids, col("leaf")) - 1).cast("int"))


def _group_into_tiles(df: DataFrame, *fields: str) -> DataFrame:
    """Collect rows into the ``members`` of one tile per leaf and unordered (``block``, ``partner_block``) pair."""
    block = col("block").cast("long")
    partner = col("partner_block").cast("long")
    low = least(block, partner)
    high = greatest(block, partner)
    tile_id = shiftright(high * (high + 1), 1) + low
    # Tiles are expensive for their size, so assign each leaf's tiles round-robin to partitions Spark won't coalesce.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = ((pmod("leaf", lit(n_partitions)) + tile_id) % n_partitions).cast(
        "int"
    )
    member = struct(
        signum(partner - block).cast("int").alias("side"),
        _earlier_leaves().alias("earlier"),
        *fields,
    )
    assignments = df.select(
        partition_id.alias("task"),
        "leaf",
        tile_id.alias("tile"),
        member.alias("member"),
    )
    tiles = assignments.repartitionById(n_partitions, "task").groupBy(
        "task", "leaf", "tile"
    )
    return tiles.agg(collect_list("member").alias("members"))


def _assign_blocks(members: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Explode to one row per member and leaf, adding the leaf's ``n_blocks`` and the member's ``block``."""
    exploded = members.select("*", inline("leaves")).withColumn(
        "n_blocks", ceil(col("size") / join.small_bucket)
    )
    return exploded.withColumn("block", pmod(xxhash64("node"), "n_blocks"))


def _screen(
    placements: DataFrame, partner_blocks: Column, join: JaccardJoinConfig
) -> DataFrame:
    """Find each member's candidate text blocks by comparing its sketch with those in its ``partner_blocks``.

    Text blocks subdivide sketch blocks, so a tile emits only a few per member, regardless of leaf size.
    """
    size_ratio = col("size") / join.small_bucket
    # Small text blocks parallelize a leaf across tasks; once there are enough, larger ones reduce data replication.
    n_text_blocks = greatest(
        least(8 * size_ratio, lit(16)),
        2 * size_ratio,
        col("all_shingles") / _BLOCK_SHINGLES,
    )
    splits_per_block = ceil(n_text_blocks / col("n_blocks"))
    text_block = col("block") * splits_per_block + pmod(
        xxhash64("node", "block"), splits_per_block
    )
    assignments = placements.select("*", text_block.cast("int").alias("text_block"))
    tiles = _group_into_tiles(
        assignments.withColumn("partner_block", explode(partner_blocks)),
        "node",
        "text_block",
        "sketch",
    )
    return tiles.mapInArrow(
        partial(screen_tiles, min_agreement=join.min_agreement), CANDIDATE_SCHEMA
    )


def _verify_candidates(
    candidates: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    threshold: float,
) -> DataFrame:
    """Shuffle each node's text to the tiles where it has a candidate match, and compare the shingle sets exactly."""
    node_tiles = candidates.groupBy("node").agg(
        collect_set(struct("leaf", "block", "partner_block")).alias("visits")
    )
    candidate_nodes = members.select("node", "copies", "first.*", "leaves").join(
        node_tiles.hint("shuffle_hash"), "node"
    )
    with_texts = texts.join(
        candidate_nodes.hint("shuffle_hash"), _DOCUMENT_KEY_COLS
    ).dropDuplicates(_DOCUMENT_KEY_COLS)
    tiles = _group_into_tiles(
        with_texts.select("*", inline("visits")), "node", "copies", "text"
    )
    return tiles.mapInArrow(
        partial(link_tiles, shingler=shingler, threshold=threshold), LINK_SCHEMA
    )
