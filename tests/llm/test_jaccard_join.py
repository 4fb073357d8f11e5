from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from caseflow.llm import jaccard_join
from caseflow.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document_rows,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support import assert_same_rows, rows


def reference_jaccard_join(records, threshold=0.8):
    token_lists = [words(text) for _, text, *_ in records]
    shingles = [
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        for tokens in token_lists
    ]
    clusters = [{i} for i in range(len(shingles))]
    n_links = [0] * len(shingles)
    for left, right in combinations(range(len(shingles)), 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            n_links[left], n_links[right] = n_links[left] + 1, n_links[right] + 1
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    doc_ids = [record[0] for record in records]
    cluster_ids = [
        min({doc_ids[member] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return list(zip(doc_ids, cluster_ids, n_links))


def make_corpus() -> list[tuple]:
    """Return exact and near duplicates, a transitive chain, a shared passage, and pairs at and just below the threshold."""
    original = prose("original", 120)
    chain_tokens = prose("chain", 400).split()
    boundary_tokens = prose("limit", 55).split()
    texts = [original] * 20 + [
        apply_random_edits(original, 1 + i % 3, i) for i in range(90)
    ]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose('passage', 30)} {prose(i % 140, 50)} {i}" for i in range(150)]
    texts += [" ".join(boundary_tokens[:length]) for length in (44, 54, 55)] + [
        "a b",
        "a  b\n",
        "b a",
    ]
    return make_document_rows(texts)[::-1] + make_edge_case_rows()


@pytest.mark.parametrize(
    "small_bucket", [2048, 24], ids=["small buckets", "splits and tiles"]
)
def test_matches_all_pairs_reference(spark, small_bucket):
    result_df = find_near_duplicates(
        documents(spark, make_corpus()), JaccardJoinConfig(small_bucket=small_bucket)
    )
    assert_same_rows(
        result_df.select("doc_id", "class_id", "n_links"),
        reference_jaccard_join(make_corpus()),
    )
    assert_extra_columns_preserved(result_df, "class_id")


def test_dedup_keeps_one_row_per_cluster(spark, no_broadcast):
    text = prose("text", 100)
    docs = documents(
        spark,
        make_document_rows(
            [apply_random_edits(text, 1, 0), text, prose("other", 100), text]
        )
        + make_edge_case_rows(),
    )
    deduped_df = drop_near_duplicates(docs)
    expected = [0, 2, 9000, 9003, 9004, 9005, 9006, 9007, 9007, None, None, -5]
    assert_same_rows(deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected])
    assert deduped_df.dtypes == docs.dtypes


def test_dedup_finds_documents_with_single_link_to_large_cluster(spark):
    tokens = prose("original", 200).split()

    def replace_words(prefix: str, positions) -> str:
        return " ".join(
            f"{prefix}x{pos}" if pos in positions else word
            for pos, word in enumerate(tokens)
        )

    # Each heavily edited "bridge" text matches only the lightly edited one with its prefix; "stray" texts match nothing.
    texts = [replace_words(f"near{i}", {10 + i}) for i in range(80)]
    texts += [
        replace_words(f"bridge{i}", range(10 + i, end, 20))
        for i in range(10)
        for end in (70, 130)
    ]
    texts += [replace_words(f"stray{i}", range(10 + i, 130, 20)) for i in range(10)]
    records = make_document_rows(texts)
    cluster_ids = {
        (cluster_id,) for _, cluster_id, _ in reference_jaccard_join(records)
    }
    assert len(cluster_ids) == 11
    deduped_df = drop_near_duplicates(
        documents(spark, records), JaccardJoinConfig(small_bucket=8)
    )
    assert_same_rows(deduped_df.select("doc_id"), list(cluster_ids))


def test_dedup_limits_tiles_per_document(spark, monkeypatch):
    original_screen = jaccard_join._screen
    max_tile_counts = []

    def spy_screen(placements, partner_blocks, join):
        max_tile_counts.append(
            placements.agg(F.max(size(partner_blocks))).first()[0] or 0
        )
        return original_screen(placements, partner_blocks, join)

    monkeypatch.setattr(jaccard_join, "_screen", spy_screen)
    docs = documents(
        spark,
        make_document_rows(f"{prose('form letter', 60)} {i}" for i in range(2000)),
    )
    assert rows(
        drop_near_duplicates(docs, JaccardJoinConfig(small_bucket=50)).select("doc_id")
    ) == [(0,)]
    assert sum(max_tile_counts) == 3


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_config_derives_runs_from_recall_and_branches_from_threshold():
    assert [
        JaccardJoinConfig(recall=recall).runs for recall in (0.8, 0.99, 0.99999)
    ] == [1, 2, 5]
    assert [
        JaccardJoinConfig(threshold=threshold).branches for threshold in (1, 0.8, 0.5)
    ] == [2, 2, 3]
    with pytest.raises(ValueError):
        JaccardJoinConfig(recall=1)
