import pytest

from caseflow.llm.substring_dedup import remove_repeated_passages
from caseflow.llm.window_exchange import WindowExchange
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


def reference_substring_dedup(records, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {record[:2] for record in records},
        key=lambda doc: (doc[0] is None, doc[0] or 0),
    ):
        doc_words, removed_positions = words(text), set()
        for start in range(len(doc_words) - window_size + 1):
            ngram = tuple(doc_words[start : start + window_size])
            removed_positions.update(
                range(start, start + window_size) if ngram in seen else ()
            )
            seen.add(ngram)
        results[doc_id, text] = (
            doc_id,
            len(doc_words),
            len(removed_positions),
            [w for i, w in enumerate(doc_words) if i not in removed_positions],
        )
    return [results[record[:2]] for record in records]


@pytest.mark.parametrize("fan_out_bits", [13, 3], ids=["one hop", "three hops"])
def test_matches_reference_implementation(spark, fan_out_bits):
    passage = prose("passage", 60)
    texts = [
        f"{prose(i, i % 9)}\n{apply_random_edits(passage, i % 4, i)}  {prose(-i, 7)}"
        for i in range(40)
    ]
    texts += [passage] * 30 + [
        "la " * 50,
        prose("shared id", 30),
        prose("no id", 30),
        prose("long 7", 50),
    ]
    records = make_document_rows(texts)[::-1] + make_edge_case_rows()
    result = remove_repeated_passages(
        documents(spark, records), window=8, fan_out_bits=fan_out_bits
    )
    actual = [
        (*counts, words(text))
        for *counts, text in rows(
            result.select("doc_id", "n_words", "n_removed", "text")
        )
    ]
    assert_same_rows(actual, reference_substring_dedup(records, 8))
    assert_extra_columns_preserved(result, "n_words", "removed")


def test_result_is_unchanged_after_executor_loss(spark):
    result = remove_repeated_passages(
        documents(spark, make_document_rows([prose(i % 5, 30) for i in range(20)]))
    )
    expected = rows(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result, expected)


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    texts = ["a b c - d e f", "x\ny a b c d e f z\tw a b c", "a b"]
    result = remove_repeated_passages(
        documents(spark, make_document_rows(texts)), window=3
    )
    removed_spans = [{"start": 2, "end": 8}, {"start": 10, "end": 13}]
    assert_same_rows(
        result.select("text", "removed"),
        [(texts[0], []), ("x\ny z\tw ", removed_spans), ("a b", [])],
    )


def test_bucket_count_scales_with_corpus_size_and_fan_out_stays_bounded():
    exchanges = [
        WindowExchange.sized_for(n_bytes, 800, 20, 13)
        for n_bytes in (0, 10**10, 10**14)
    ]
    assert [(exchange.bits, exchange.hops) for exchange in exchanges] == [
        (10, 1),
        (11, 1),
        (12, 2),
    ]


@pytest.mark.parametrize("texts", [[], ["too short", None]])
def test_removes_nothing_when_input_has_no_full_windows(spark, texts):
    result = remove_repeated_passages(documents(spark, make_document_rows(texts)))
    assert_same_rows(
        result.select("text", "n_removed"), [(text or "", 0) for text in texts]
    )
