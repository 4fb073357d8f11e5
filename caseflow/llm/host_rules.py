"""Document quality rules and host-level filtering, implemented without Python UDFs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from caseflow.functions.columns import eval_once
from caseflow.llm.documents import (
    WORD_PATTERN,
    left_join_on_key,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize, storing_only_result

SYMBOL_PATTERN = "[#*$%&|<>]"

# Bounds on the prior's effective sample size, in documents per host.
_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds. The first two reject a document directly; all count toward its host's failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_duplicate_line_share: float = 0.3
    repeat_window: int = 5

    def base_failed(self) -> Column:
        """Return whether the text is too short or too repetitive, based on the ``text_statistics`` columns."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        """Return whether the text fails any rule."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
            | (col("n_dup_lines") > self.max_duplicate_line_share * col("n_word_lines"))
        )


class BetaPrior(NamedTuple):
    """Beta prior over per-host failure rates."""

    alpha: float
    beta: float

    def shrink(self, n_failed: Column, n_documents: Column) -> Column:
        """Return the posterior mean rate: near the corpus rate for small hosts and the observed rate for large ones."""
        return (n_failed + self.alpha) / (n_documents + self.alpha + self.beta)


def evaluate_host_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    max_failure_rate: float = 0.5,
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add text statistics and quality flags to each row, and drop the text column.

    Adds the fields of ``text_statistics``, ``base_failed``, ``any_failed``, the smoothed ``host_failure_rate``,
    ``host_kept`` (that rate is at most ``max_failure_rate``) and ``kept`` (the host is kept and the document passes
    the base rules). Smoothing prevents a small host from being rejected over a few bad pages, while a host that
    mostly fails is rejected entirely, including its passing pages.

    Null or empty text has counts of 0 and fails. Rows with a null host are grouped as one host, and duplicate rows
    are counted separately. Empty input gives empty output. Texts are read once and never shuffled.
    """
    stats_df = with_struct_fields(
        docs, text_statistics(text_or_empty(text_col), rules.repeat_window)
    ).drop(text_col)
    flagged_df = materialize(
        stats_df.withColumns(
            {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
        )
    )
    host_counts = materialize(
        flagged_df.groupBy(col(host_col).alias("host")).agg(
            F.count("*").alias("n"), count_if("any_failed").alias("k")
        )
    )
    rate = fit_beta_prior(host_counts).shrink(col("k"), col("n"))
    host_results = host_counts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate <= max_failure_rate).alias("host_kept"),
    )
    joined_df = left_join_on_key(
        flagged_df, host_results, {"host": col(host_col)}, hot_keys=True
    )
    return joined_df.withColumn("kept", col("host_kept") & ~col("base_failed"))


def drop_rejected(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    max_failure_rate: float = 0.5,
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that ``evaluate_host_rules`` marks as ``kept``, unchanged and including their text.

    Text statistics are recomputed for accepted hosts to avoid shuffling the texts.
    """
    packed_df = docs.select(
        struct("*").alias("row"),
        col(host_col).alias("source"),
        text_or_empty(text_col).alias("text"),
    )
    accepted_host_docs = join_lookup(
        packed_df,
        _find_rejected_hosts(packed_df.drop("row"), rules, max_failure_rate),
        ["source"],
        "left_anti",
    )
    stats_df = with_struct_fields(
        accepted_host_docs, text_statistics(col("text"), rules.repeat_window)
    )
    return stats_df.filter(~rules.base_failed()).select("row.*")


@storing_only_result
def _find_rejected_hosts(
    docs: DataFrame, rules: QualityRules, max_failure_rate: float
) -> DataFrame:
    return (
        evaluate_host_rules(docs, rules, max_failure_rate)
        .filter(~col("host_kept"))
        .select("source")
        .distinct()
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to ``k`` failures in ``n`` documents per host, by the method of moments.

    Only between-host variance in excess of sampling noise weakens the prior.
    """
    n = col("n").cast("double")
    k = col("k").cast("double")
    n_hosts, n_docs, n_failed, sum_squared_sizes, weighted_sum_squares = (
        host_counts.agg(
            F.count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)
        ).first()
    )
    if not n_hosts:
        return BetaPrior(1.0, 1.0)
    mean = n_failed / n_docs
    excess_variation = (
        weighted_sum_squares - n_docs * mean**2 - mean * (1 - mean) * (n_hosts - 1)
    )
    max_excess = (
        mean * (1 - mean) * (n_docs - sum_squared_sizes / n_docs - (n_hosts - 1))
    )
    strength = (
        max_excess / excess_variation - 1
        if min(excess_variation, max_excess) > 1e-9
        else _MAX_PRIOR_STRENGTH
    )
    strength = min(max(strength, _MIN_PRIOR_STRENGTH), _MAX_PRIOR_STRENGTH)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def text_statistics(text: Column, repeat_window: int = 5) -> Column:
    """Return a struct of counts for a non-null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_word_lines`` (non-blank
    lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by
    any occurrence of a repeated n-gram of ``repeat_window`` words).
    """

    def build_stats(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_word_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return eval_once(
        extract_words(text),
        lambda words: eval_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent and is skipped if there are none."""
    starts = sequence(lit(1), size(words) - (ngram_size - 1))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(ngram_size)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        n_covered = eval_once(
            eval_once(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(_count_duplicates(ngrams) > 0, n_covered).otherwise(0)

    all_ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, ngram_size), " ")
    )
    return when(
        size(words) > ngram_size, eval_once(all_ngrams, count_from_ngrams)
    ).otherwise(0)
