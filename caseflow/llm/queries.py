"""Predefined corpus reports over a directory of tables, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Each ``*_SQL`` constant is a DuckDB reference query for the
leading columns of the report above it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
)

from caseflow.llm.decontamination import find_benchmark_items
from caseflow.llm.documents import WHITESPACE_PATTERN, WHITESPACE_CHARS
from caseflow.llm.host_rules import evaluate_host_rules
from caseflow.llm.jaccard_join import find_near_duplicates
from caseflow.llm.line_dedup import remove_common_lines
from caseflow.llm.mixing import MixConfig, plan_mix
from caseflow.llm.quality_classifier import fit_quality_model
from caseflow.llm.secret_scan import PATTERN_RULES, format_spans, find_secrets
from caseflow.llm.site_templates import extract_main_text
from caseflow.llm.substring_dedup import remove_repeated_passages
from caseflow.llm.toxicity import fit_toxicity_model
from caseflow.llm.training import in_fold
from caseflow.plans.lineage import is_input_size_within, repartition_if_few_files
from caseflow.sources.tables import read_output

# (number of folds, index of the fold held out for classifier evaluation)
QUALITY_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (3, 1)

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

_SMALL_TABLE_BYTES = (2**20, 2**26)


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, repartitioning tables of a few megabytes that would run as a single task."""
    df = read_output(spark, f"{base_dir}/{name}.parquet", f"{name} table")
    is_tiny, is_small = (
        is_input_size_within(df, n_bytes) for n_bytes in _SMALL_TABLE_BYTES
    )
    return repartition_if_few_files(df) if is_small and not is_tiny else df


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(col("doc_id"), *QUALITY_HOLDOUT)
    model = fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return model.score(docs, QUALITY_THRESHOLD).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a toxicity model on the labels outside the holdout fold and score all of ``docs``."""
    model = fit_toxicity_model(
        docs, labels.filter(~in_fold(col("doc_id"), *TOXICITY_HOLDOUT))
    )
    return model.score(docs, TOXICITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it was held out from training."""
    scored = score_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return scored.select(
        "doc_id",
        in_fold(col("doc_id"), *TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count and comma-separated ``item:distance`` matches."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    items = read_corpus_table(spark, sf_dir, "benchmark")
    formatted = transform(
        "matches", lambda match: concat_ws(":", match["item_id"], match["distance"])
    )
    return find_benchmark_items(docs, items).select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        array_join(formatted, ",").alias("items"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return find_near_duplicates(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text."""
    extracted = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id",
        "url",
        "text",
        n_chars,
        size("template_blocks").alias("n_template_blocks"),
    )


_WORDS_SQL = r"""
words AS (
    SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
)"""


def host_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it is kept after source-level filtering."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_host_rules(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    )
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "host_failure_rate"
    )


RULE_COUNTS_SQL = rf"""
WITH {_WORDS_SQL},
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words),
windows AS (
    SELECT doc_id, i, list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
),
repeated AS (SELECT doc_id, i FROM windows WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id),
counted AS (
    SELECT doc_id, len(w) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n, 0) AS n_repeat_words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM words LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM counted
"""


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of lines that deduplication drops from each document and a hash of the remaining text."""
    cleaned = remove_common_lines(read_corpus_table(spark, sf_dir, "documents"))
    n_dropped = size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", n_dropped, sha2("text", 256).alias("kept_sha256")
    )


KEPT_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS i FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM placed
),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and whitespace-normalized text hash."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, sf_dir, "documents"))
    normalized = regexp_replace(
        btrim("text", lit(WHITESPACE_CHARS)),
        rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]",
        " ",
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


KEPT_WORDS_SQL = f"""
WITH {_WORDS_SQL},
placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (SELECT *, i + 19 <= n AND row_number() OVER (PARTITION BY run ORDER BY doc_id, i) > 1 AS again FROM windows),
covered AS (SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY i ROWS 19 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, count(i) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix_plan = plan_mix(read_corpus_table(spark, sf_dir, "documents"), MIX_CONFIG)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


SOURCE_SIZES_SQL = f"""
WITH {_WORDS_SQL}
SELECT doc_id, len(w) AS size, CAST(sum(len(w)) OVER (PARTITION BY source) AS BIGINT) AS source_size FROM words
"""


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a hash of pattern findings, plus all spans, including entropy findings.

    The span of an assignment runs from the credential's name to the end of its value.
    """
    pattern_rules = [replace(rule, whole_match=True) for rule in PATTERN_RULES]
    scanned = find_secrets(read_corpus_table(spark, sf_dir, "documents"), pattern_rules)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    counts = [
        size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
        for rule in PATTERN_RULES
    ]
    digest = sha2(
        format_spans(filter_by_kind(*(rule.kind for rule in PATTERN_RULES))), 256
    ).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, format_spans(col("secrets")).alias("spans")
    )
