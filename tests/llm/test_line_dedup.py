from collections import defaultdict

import pytest

from caseflow.llm.line_dedup import remove_common_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document_rows,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import (
    NO_BROADCAST_CONF,
    TINY_SLICES_CONF,
    assert_same_rows,
    rows,
    settings,
)


def reference_line_dedup(records, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    docs_by_line = defaultdict(set)
    for doc_id, text, *_ in records:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text))
    for doc_id, text, *_ in records:
        lines = (text or "").split("\n")
        dropped = [
            i
            for i, line in enumerate(lines)
            if normalize(line) and len(docs_by_line[normalize(line)]) >= min_documents
        ]
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        ), len(lines), dropped


@pytest.mark.parametrize(
    "plan", [{}, NO_BROADCAST_CONF | TINY_SLICES_CONF], ids=["broadcast", "salted"]
)
def test_matches_reference(spark, plan):
    texts = [
        f"{'HOME' if i % 2 else ' home '}\n\n{prose(i, 5)}\n{prose(i % 20, 3)}\r\nhome\n"
        for i in range(50)
    ]
    records = make_document_rows(texts) + make_edge_case_rows()
    with settings(spark, plan):
        result_df = remove_common_lines(documents(spark, records), min_documents=3)
        assert_same_rows(
            result_df.select("doc_id", "text", "n_lines", "dropped_lines"),
            reference_line_dedup(records, 3),
        )
    assert_extra_columns_preserved(result_df, "n_lines")


def test_counts_distinct_documents_and_ignores_only_ascii_case(spark):
    records = make_document_rows(
        ["two\nthree\nÉ", "two\ntwo\nThree\né", "\tTHREE\né", "three"]
    )
    result_df = remove_common_lines(
        documents(spark, records + records[:1]), min_documents=3
    )
    expected = [(0, "two\nÉ"), (0, "two\nÉ"), (1, "two\ntwo\né"), (2, "é"), (3, "")]
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_common_lines(documents(spark, []))) == []
