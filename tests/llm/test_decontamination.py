import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm.decontamination import (
    SegmentIndex,
    find_benchmark_items,
    substring_edit_distance,
)
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    assert_extra_columns_preserved,
    make_document_rows,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, make_df, rows


def reference_edit_distance(pattern, text) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_token in text:
        previous, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_token != text_token),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def reference_matches(text: str, items, error_rate: float) -> list[dict]:
    distances = [
        (item_id, item.split(), reference_edit_distance(item.split(), text.split()))
        for item_id, item in items
    ]
    return [
        {"item_id": i, "distance": d}
        for i, item, d in distances
        if item and d <= error_rate * len(item) + 1e-9
    ]


@given(st.text("abc", max_size=80), st.text("abcd", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


SPACED_TEXTS = st.lists(st.text("abc", max_size=25).map(" ".join), max_size=4)


@settings(deadline=None, max_examples=300)
@given(SPACED_TEXTS, SPACED_TEXTS, st.sampled_from([0, 0.2, 0.5]))
def test_segment_index_finds_all_matches(items, texts, error_rate):
    table = pa.table(
        {"item_id": range(len(items)), "text": pa.array(items, pa.string())}
    )
    results = SegmentIndex.of(table, error_rate, None).search(
        pa.array(texts, pa.string())
    )
    sorted_matches = [
        sorted(matches, key=lambda match: match["item_id"])
        for matches in results.to_pylist()
    ]
    assert sorted_matches == [
        reference_matches(text, enumerate(items), error_rate) for text in texts
    ]


@pytest.mark.parametrize("index_bytes", [2**24, 400], ids=["one index", "shards"])
def test_matches_brute_force_reference(spark, index_bytes):
    items = [
        (item_id, prose(f"item {item_id}", 15 + 5 * item_id)) for item_id in range(6)
    ]
    texts = [
        f"{prose(i, i % 7)} {apply_random_edits(items[i % 6][1], i // 6, i)} {prose(-i, i % 5)}"
        for i in range(72)
    ]
    texts.append(" ".join(text for _, text in items))
    benchmark_df = make_df(
        spark, [*items, items[0], (7, None), (8, " ... ")], BENCHMARK_SCHEMA
    )
    docs = documents(spark, make_document_rows(texts) + make_edge_case_rows())
    result_df = find_benchmark_items(docs, benchmark_df, index_bytes=index_bytes)

    expected = [
        (i, reference_matches(text, items, 0.2)) for i, text in enumerate(texts)
    ] + [(row[0], []) for row in make_edge_case_rows()]
    assert_same_rows(
        result_df.select("doc_id", "matches", "contaminated"),
        [(*row, bool(row[1])) for row in expected],
    )
    assert 30 < sum(bool(matches) for _, matches in expected) < 60
    assert_extra_columns_preserved(result_df, "matches")


def test_detects_reformatted_item_and_single_long_line(spark):
    short_line = prose("short", 12)
    long_line = prose("long", 13)
    item = f"{short_line}\n{long_line}\n{prose('rest', 20)}"
    texts = [
        f"{prose(0, 40_000)} {item.upper().replace(' ', ', ')}",
        long_line,
        short_line,
    ]
    result_df = find_benchmark_items(
        documents(spark, make_document_rows(texts)),
        make_df(spark, [(None, item)], BENCHMARK_SCHEMA),
    )
    assert_same_rows(
        result_df.select("doc_id", "contaminated"), [(0, True), (1, True), (2, False)]
    )


@pytest.mark.parametrize("texts, items", [([], [(1, "a b c")]), (["a b c"], [])])
def test_empty_input_returns_no_matches(spark, texts, items):
    result_df = find_benchmark_items(
        documents(spark, make_document_rows(texts)),
        make_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert rows(result_df.select("contaminated")) == [(False,)] * len(texts)
