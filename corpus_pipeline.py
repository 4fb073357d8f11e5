"""Build a training mix from raw documents, removing toxic text, common lines, near duplicates and benchmark items.

Each stage takes the previous stage's output and the table directory, from which it can read ``labels`` or
``benchmark``. All stages but the last preserve their input columns, regardless of name. Null text is treated as
empty, rows with other nulls get no special handling, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from caseflow.llm.decontamination import find_benchmark_items
from caseflow.llm.jaccard_join import drop_near_duplicates
from caseflow.llm.line_dedup import remove_common_lines
from caseflow.llm.mixing import mix_corpus
from caseflow.llm.queries import MIX_CONFIG, read_corpus_table, score_toxicity
from caseflow.plans.lineage import drop_materialized, storing_only_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no training labels, keep all documents."""
    scored_df = score_toxicity(
        _pack_rows(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return _unpack_rows(scored_df.filter(col("predicted") == 0))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents and recompute ``n_chars``. A document may end up empty."""
    cleaned_df = remove_common_lines(_pack_rows(docs))
    return _unpack_rows(cleaned_df, n_chars=length("text").cast("long"))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the document with the smallest ID."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. If the benchmark is empty, keep all documents."""
    flagged_df = find_benchmark_items(
        _pack_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(flagged_df.filter(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of each document, with a 1-based ``repetition`` index."""
    return _unpack_rows(
        mix_corpus(_pack_rows(docs), MIX_CONFIG), repetition=col("repetition")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = storing_only_result(stage)(spark, docs, sf_dir)
        drop_materialized(previous_docs)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the original columns, with the text blanked, into a ``row`` struct.

    Nesting prevents operator outputs from overwriting input columns of the same name.
    """
    return docs.select(
        "doc_id", "text", "source", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_rows(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    row = col("row").withField("text", col("text"))
    for name, value in overrides.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
