import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from caseflow.llm.quality_classifier import (
    fit_linear_svm,
    fit_quality_model,
    log_count_ratios,
)
from caseflow.llm.toxicity import fit_toxicity_model
from caseflow.llm.training import LabeledExamples, fit_logistic, in_fold
from tests.llm.corpus import (
    LABELS_SCHEMA,
    assert_extra_columns_preserved,
    make_document_rows,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, make_df, rows

# These insults are made up for the test.
INSULTS = ["grobnik", "snarfle", "vrump", "plonkrat", "drivvel"]


def junk(seed: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    tokens = prose(seed, 60).split()
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(word for word in tokens[:10] for _ in range(6)),
    ][seed % 3]


def insulting(seed, n_words: int = 80) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, n_words).split()
    for insult in rng.sample(INSULTS, 3):
        tokens.insert(rng.randrange(len(tokens) - 60, len(tokens)), insult)
    return " ".join(tokens)


def make_labelled_corpus(spark, make_bad_text):
    """Return document rows with every fourth text from ``make_bad_text``, and labels for the first two thirds."""
    texts = [prose(i, 80) if i % 4 else make_bad_text(i) for i in range(300)]
    labels = [(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(200)]
    return make_document_rows(texts), make_df(spark, labels, LABELS_SCHEMA)


def check_scores(scored_df, n_rows: int, expected: dict) -> None:
    actual = rows(scored_df.select("doc_id", "text", "score", "predicted"))
    assert len(actual) == n_rows and all(0 <= score <= 1 for *_, score, _ in actual)
    assert {
        doc_id: predicted for doc_id, *_, predicted in actual if doc_id in expected
    } == expected
    assert len({score for _, text, score, _ in actual if not (text or "").strip()}) == 1
    assert_extra_columns_preserved(scored_df, "score", "predicted")


def test_predicts_quality_on_held_out_documents(spark):
    records, labels_df = make_labelled_corpus(spark, junk)
    docs = documents(spark, records + make_edge_case_rows())
    scored_df = fit_quality_model(docs, labels_df).score(docs)
    check_scores(
        scored_df,
        len(records + make_edge_case_rows()),
        {i: int(i % 4 > 0) for i in range(200, 300)},
    )


def test_detects_toxicity_in_held_out_documents_and_at_end_of_long_documents(spark):
    records, labels_df = make_labelled_corpus(spark, insulting)
    records += (
        make_document_rows(
            [insulting(1, 20_000), insulting(2).upper(), prose(1, 20_000)], 300
        )
        + make_edge_case_rows()
    )
    docs = documents(spark, records)
    scored_df = fit_toxicity_model(docs, labels_df).score(docs)
    check_scores(
        scored_df,
        len(records),
        {i: int(i % 4 == 0) for i in range(200, 300)} | {300: 1, 301: 1, 302: 0},
    )


def test_duplicate_toxic_documents_do_not_mark_benign_words_as_toxic(spark):
    records, labels_df = make_labelled_corpus(
        spark,
        lambda i: insulting(i) if i % 8 else "bystanders watched grobnik vrump snarfle",
    )
    toxic_terms = fit_toxicity_model(
        documents(spark, records), labels_df
    ).dictionaries.toxic
    assert (
        all(insult.encode() in toxic_terms for insult in INSULTS)
        and b"bystanders" not in toxic_terms
    )


@pytest.mark.parametrize(("stem_bytes", "is_caught"), [((5, 6), True), ((), False)])
def test_stemming_detects_unseen_inflections(spark, stem_bytes, is_caught):
    def make_inflected_text(i: int) -> str:
        return " ".join(
            f"{word}{i:06d}{i:06d}" if word in INSULTS else word
            for word in insulting(i).split()
        )

    records, labels_df = make_labelled_corpus(spark, make_inflected_text)
    docs = documents(spark, records)
    scored_df = (
        fit_toxicity_model(docs, labels_df, stem_bytes=stem_bytes)
        .score(docs)
        .filter(col("doc_id") >= 200)
    )
    expected = [(i, int(is_caught and i % 4 == 0)) for i in range(200, 300)]
    assert_same_rows(scored_df.select("doc_id", "predicted"), expected)


def test_multi_word_windows_detect_toxic_phrases(spark):
    def make_text(i: int) -> str:
        return f"{prose(i, 30)} {'hollow ' + prose(-i, 3) if i % 4 else 'hollow'} turnip {prose(i + 0.5, 30)}"

    docs, (_, labels_df) = documents(
        spark, make_document_rows(map(make_text, range(300)))
    ), make_labelled_corpus(spark, str)
    scored_df = (
        fit_toxicity_model(docs, labels_df, window_words=2)
        .score(docs)
        .filter(col("doc_id") >= 200)
    )
    assert_same_rows(
        scored_df.select("doc_id", "predicted"),
        [(i, int(i % 4 == 0)) for i in range(200, 300)],
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_handles_no_labels_single_class_and_empty_input(spark, fit):
    docs = documents(spark, make_document_rows([prose(i, 20) for i in range(5)]))
    empty_df = documents(spark, [])
    untrained_model = fit(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert rows(untrained_model.score(docs).select("score").distinct()) == [(0.5,)]
    assert rows(untrained_model.score(empty_df)) == []
    single_class_model = fit(
        docs, make_df(spark, [(i, 0, 0) for i in range(5)], LABELS_SCHEMA)
    )
    assert rows(single_class_model.score(docs).select("predicted").distinct()) == [(0,)]


def test_ignores_invalid_labels_and_caps_sample_size(spark, no_broadcast):
    docs = documents(
        spark, make_document_rows("abcdefg") + [(None, "h", None, None, None)]
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (5, 0),
        (6, 0),
    ]
    examples = LabeledExamples.of(
        docs,
        make_df(spark, labels, "doc_id long, toxic int"),
        "toxic",
        "doc_id",
        "text",
    )
    assert_same_rows(
        examples.all().select("text", "label"), [("a", 1), ("e", 0), ("f", 0), ("g", 0)]
    )
    assert_same_rows(examples.sample(2, seed=0).select("label"), [(0,), (0,), (1,)])


def test_assigns_folds_by_crc32_of_id(spark):
    ids = [None, -3, *range(40)]
    folds_df = make_df(spark, [(i,) for i in ids], "id long").select(
        "id", in_fold(col("id"), 3, 1)
    )
    assert_same_rows(
        folds_df,
        [(i, i is not None and zlib.crc32(str(i).encode()) % 3 == 1) for i in ids],
    )


def test_log_count_ratios_match_label_sign_and_skip_rare_features():
    ratios = log_count_ratios(np.array([[9, 0, 5, 1], [0, 9, 5, 0]]), min_documents=2)
    assert ratios == pytest.approx([-np.log(10), np.log(10), 0, 0], abs=1e-6)


def test_dual_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    vectors = [np.sort(rng.choice(6, 3, replace=False)) for _ in range(40)]
    scales = rng.normal(size=6)
    labels = rng.choice([-1.0, 1.0], 40)

    def objective(weights):
        margins = (
            np.array(
                [
                    weights[idx] @ scales[idx] / np.linalg.norm(scales[idx])
                    for idx in vectors
                ]
            )
            + weights[-1]
        )
        return weights @ weights / 2 + np.maximum(0, 1 - labels * margins).sum()

    solution = np.append(
        *fit_linear_svm(
            vectors, scales, labels, cost=1.0, seed=0, tolerance=1e-6, max_epochs=5000
        )
    )
    assert all(
        objective(solution) <= objective(solution + step) + 1e-4
        for step in rng.normal(0, 0.02, (200, 7))
    )


def test_calibration_recovers_histogram_rates():
    histogram = np.array([[0, 0, 900], [0, 1, 100], [1, 0, 200], [1, 1, 800]], float)
    intercept, slope = fit_logistic(
        histogram[:, :1], histogram[:, 1], histogram[:, 2], penalty=1e-6
    )
    assert (intercept, intercept + slope) == pytest.approx(
        (np.log(1 / 9), np.log(4)), abs=1e-4
    )
