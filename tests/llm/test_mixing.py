from collections import defaultdict

import pytest

from caseflow.llm.mixing import MixConfig, mix_corpus, plan_mix, water_fill
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_document_rows,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    words,
)
from tests.support import assert_same_rows, make_df, rows

RECIPE = MixConfig((3, 1, 2), budget=1.5, max_epochs=2)


@pytest.mark.parametrize(
    "budget, targets",
    [
        (0.01, [5.0, 1.25, 3.75, 0.0]),
        (0.3, [20.0, 100.0, 180.0, 0.0]),
        (5, [20.0, 1800.0, 180.0, 0.0]),
    ],
    ids=["none clamped", "clamped in turn", "infeasible"],
)
def test_water_fill_redistributes_excess_within_source_caps(spark, budget, targets):
    sources_df = make_df(
        spark,
        [(10, 4.0), (900, 1.0), (90, 3.0), (0, 2.0)],
        "source_size long, weight double",
    )
    assert [
        target for *_, target in rows(water_fill(sources_df, budget, 2))
    ] == pytest.approx(targets)


def test_source_totals_are_within_half_a_document_of_target(spark):
    records = (
        make_document_rows([prose(i, 1 + i % 40) for i in range(6000)])
        + make_edge_case_rows()
    )
    plan_df = plan_mix(documents(spark, records), RECIPE)
    columns = (
        "source",
        "doc_id",
        "size",
        "source_size",
        "weight",
        "target",
        "taken",
        "copies",
    )
    actual = plan_df.select(*columns).collect()
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)

    assert_same_rows(
        [row[1:3] for row in actual],
        [(doc_id, len(words(text))) for doc_id, text, *_ in records],
    )
    assert {source: group[0].weight for source, group in rows_by_source.items()} == {
        "": 3,
        "s0": 1,
        "s1": 2,
        "s2": 3,
        None: 1,
    }
    assert sum(group[0].target for group in rows_by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in actual)
    )
    for group in rows_by_source.values():
        assert group[0].source_size == sum(row.size for row in group)
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
        assert max(row.copies for row in group) <= min(
            2, 1 + min(row.copies for row in group)
        )

    assert_same_rows(
        plan_mix(documents(spark, records[::-1]).repartition(5), RECIPE).select(
            *columns
        ),
        actual,
    )
    assert_extra_columns_preserved(plan_df, "size", "copies")
    assert "Python" not in get_executed_plan(plan_df)


def test_mix_upsamples_documents_and_excludes_unweighted_sources(
    spark, no_broadcast, tiny_slices
):
    docs = documents(spark, make_document_rows(["a b", "c d", "e f"]))
    mixed_df = mix_corpus(docs, MixConfig({"s0": 2, "s1": 1}, budget=1, max_epochs=3))
    assert_same_rows(
        mixed_df.select("text", "repetition"), [("a b", 1), ("a b", 2), ("c d", 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(mix_corpus(documents(spark, []), RECIPE)) == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
