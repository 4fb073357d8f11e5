import random
from collections import Counter

import pytest

from caseflow.llm.host_rules import drop_rejected, fit_beta_prior, evaluate_host_rules
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document_rows,
    documents,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support import assert_same_rows, make_df, rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", "<é> "], k=length))
        for length in range(80)
    ]
    boundary_text = f"{prose('run', 5)} {prose('rest', 40)} {prose('run', 5)}"
    texts += [
        "a a a a a",
        "a a a a a a",
        boundary_text,
        boundary_text.replace(prose("rest", 40), prose("rest", 39)),
    ]
    records = make_document_rows(texts) + make_edge_case_rows()
    result_df = evaluate_host_rules(documents(spark, records))
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text, *_ in records],
    )
    assert [reference_counts(text)[-2:] for text in texts[-2:]] == [
        (10, False),
        (10, True),
    ]
    assert_extra_columns_preserved(result_df, "n_words", "kept")


def test_rejects_entire_spam_host_but_not_small_host(spark, no_broadcast, tiny_slices):
    hosts = {f"good {i}": (2, 38) for i in range(30)} | {
        "spam": (36, 4),
        "small": (2, 1),
        None: (0, 5),
    }
    texts = {True: "short", False: prose(0, 30)}
    records = [
        (0, texts[i < n_bad], "xx", host, 1)
        for host, (n_bad, n_good) in hosts.items()
        for i in range(n_bad + n_good)
    ]
    results = set(
        rows(
            evaluate_host_rules(documents(spark, records)).select(
                "source", "base_failed", "kept"
            )
        )
    )
    assert {host for host, _, kept in results if kept} == set(hosts) - {"spam"}
    assert not any(failed and kept for _, failed, kept in results)


def test_drop_rejected_leaves_accepted_rows_unchanged(spark):
    spam_rows = [
        (i, "short" if i % 10 else prose(i, 30), "xx", "spam", 1) for i in range(40)
    ]
    null_host_rows = [(i, prose(i, 30), "xx", None, 1) for i in range(10)]
    records = (
        spam_rows
        + null_host_rows
        + make_document_rows(prose(i, 30) for i in range(60))
        + make_edge_case_rows()
    )
    accepted_df = drop_rejected(documents(spark, records))
    expected = [
        record
        for record in records
        if record[3] != "spam" and not reference_counts(record[1])[-1]
    ]
    assert_same_rows(accepted_df.select(accepted_df.columns[:5]), expected)
    assert_extra_columns_preserved(accepted_df)
    assert rows(drop_rejected(documents(spark, []))) == []


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    samples = [(rng.randint(5, 80), rng.betavariate(2, 8)) for _ in range(3000)]
    hosts = [(n, sum(rng.random() < rate for _ in range(n))) for n, rate in samples]
    assert fit_beta_prior(make_df(spark, hosts, "n long, k long")) == pytest.approx(
        (2, 8), rel=0.1
    )


@pytest.mark.parametrize(
    "texts, kept", [([], []), ([prose(1, 20)], [(True,)]), ([None], [(False,)])]
)
def test_handles_input_too_small_to_fit_prior(spark, texts, kept):
    assert (
        rows(
            evaluate_host_rules(documents(spark, make_document_rows(texts))).select(
                "kept"
            )
        )
        == kept
    )
