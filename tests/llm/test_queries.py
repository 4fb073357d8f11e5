import hashlib
import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseflow.llm import queries
from tests.llm.test_jaccard_join import reference_jaccard_join as classes_by_hand
from tests.support import assert_same_rows, rows, run_sql


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.host_verdicts, queries.RULE_COUNTS_SQL),
        (queries.line_dedup, queries.KEPT_LINES_SQL),
        (queries.substring_dedup, queries.KEPT_WORDS_SQL),
        (queries.source_mix, queries.SOURCE_SIZES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_match_reference_sql(spark, medium_tables, report, statement):
    result = report(spark, medium_tables)
    expected = run_sql(statement, medium_tables)
    assert result.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(result.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "report, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, medium_tables, report, label, accuracy
):
    scores = report(spark, medium_tables).toPandas()
    held_out = scores[scores["held_out"]].merge(
        run_sql("FROM labels", medium_tables).to_pandas()
    )
    assert list(scores) == ["doc_id", "held_out", "score", "predicted"]
    assert (held_out["predicted"] == held_out[label]).mean() >= accuracy


def test_near_duplicate_classes_match_brute_force(spark, small_tables):
    expected = classes_by_hand(
        rows(run_sql("SELECT doc_id, text FROM documents", small_tables))
    )
    assert_same_rows(queries.near_duplicate_classes(spark, small_tables), expected)


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_tables
):
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    actual = (
        queries.benchmark_contamination(spark, medium_tables)
        .where("contaminated")
        .select("doc_id")
    )
    assert_same_rows(actual, run_sql(reference_sql, medium_tables))


def test_main_texts_match_article_content(spark, medium_tables):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = rows(run_sql("SELECT page_id, url, html FROM pages", medium_tables))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(
        queries.main_texts(spark, medium_tables).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )


def test_secret_digest_and_counts_cover_only_pattern_matches(spark, medium_tables):
    findings = queries.secret_findings(spark, medium_tables).collect()
    for row in findings:
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in ("assign", "access", "hex")
        )
    assert any("entropy" in row.spans for row in findings)


def test_assignment_span_includes_key_and_value(spark, tmp_path):
    # Fake credentials, for testing only.
    texts = [
        "\U0001f600 Token = '" + "ab" * 12 + "'",
        "password=12345 my_passwd: 123456",
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    expected = [
        (0, 1, 0, 1, "assign:2:35,hex:11:35"),
        (1, 1, 0, 0, "assign:18:32"),
        (2, 0, 0, 0, ""),
    ]
    assert_same_rows(
        queries.secret_findings(spark, str(tmp_path)),
        [
            (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
            for *counts, spans in expected
        ],
    )
