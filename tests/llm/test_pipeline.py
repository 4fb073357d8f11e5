from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from caseflow.plans.lineage import materialize
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_document_rows,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)
from tests.llm.test_classifiers import insulting
from tests.support import make_arrow_table, rows

BENCHMARK_ITEM = prose("item", 30)
FOOTER = "All rights reserved"


def write_corpus(folder, records, labels=(), benchmark_items=()) -> str:
    tables = {
        "documents": (records, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "benchmark": (benchmark_items, BENCHMARK_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = [f"{prose(i, 80)}\n{FOOTER}" if i % 4 else insulting(i) for i in range(200)]
    texts += [
        prose(1, 80),
        apply_random_edits(prose(2, 80), 1, 0),
        f"{prose('quoting', 50)} {apply_random_edits(BENCHMARK_ITEM, 2, 0)}",
    ]
    records = make_document_rows(texts) + make_edge_case_rows()
    folder = write_corpus(
        tmp_path,
        [],
        [(i, 1, int(i % 4 == 0)) for i in range(160)],
        [(0, BENCHMARK_ITEM)],
    )
    expected_dropped_ids = {
        "toxicity": range(0, 200, 4),
        "line_dedup": [],
        "jaccard_join": [200, 201, 9001, 9002, 9006, None],
        "decontamination": [202],
    }

    docs = documents(spark, records)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, folder))
        dropped_ids = Counter(rows(input_docs.select("doc_id"))) - Counter(
            rows(docs.select("doc_id"))
        )
        assert dropped_ids == Counter(
            (doc_id,) for doc_id in expected_dropped_ids[name]
        ), name
        assert docs.dtypes == input_docs.dtypes
    assert rows(docs.filter("doc_id = 1").select("text", "n_chars")) == [
        (prose(1, 80), len(prose(1, 80)))
    ]

    mixed_docs = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed_docs.dtypes == [*docs.dtypes, ("repetition", "int")]
    assert set(rows(mixed_docs.select("repetition"))) == {(1,), (2,)}


@pytest.mark.parametrize(
    "texts, n_rows", [([], 0), ([prose(i, 20) for i in range(2)], 3)]
)
def test_pipeline_runs_without_labels_or_benchmark_items(
    spark, tmp_path, texts, n_rows
):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, make_document_rows(texts))
        ).count()
        == n_rows
    )
