"""Backoff models that predict an outcome from its context, such as the procedure and the time of day.

A context is a list of columns, most informative first. Training is one aggregation over every prefix of that
list, and prediction is one lookup per prefix, so both take a single pass regardless of the number of events.
Rare or unseen contexts back off to a shorter prefix; without any training data, estimates are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    grouping_id,
    min_by,
    struct,
    try_divide,
)

from caseflow.functions.columns import coalesce_zero
from caseflow.plans.joins import LookupTable


def _depth(context: Sequence[str]) -> Column:
    """Return the number of context columns that a rollup row is grouped by."""
    return (len(context) - bit_count(grouping_id())).alias("depth")


def _join_prefix_stats(
    df: DataFrame, stats: DataFrame, context: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Left-join the ``learned`` struct of each prefix, shortest first; it is null for prefixes unseen in training."""
    lookup = LookupTable(stats, context)
    df = df.withColumn(
        "_learned_0", lookup.table.filter(col("depth") == 0).select("learned").scalar()
    )
    for depth in range(1, len(context) + 1):
        level = lookup.table.filter(col("depth") == depth)
        level = level.select(
            *context[:depth], col("learned").alias(f"_learned_{depth}")
        )
        df = LookupTable(level, context[:depth], lookup.is_small).join(df, "left")
    return df, [col(f"_learned_{depth}") for depth in range(len(context) + 1)]


def fit_context_means(
    train_df: DataFrame, context: Sequence[str], target: Column
) -> DataFrame:
    """Fit the model for ``predict_mean``: the count and sum of ``target`` for every context prefix."""
    totals = F.sum("n").alias("n"), F.sum("total").alias("total")
    base_stats = train_df.groupBy(*context).agg(
        count(target).alias("n"), F.sum(target.cast("double")).alias("total")
    )
    return base_stats.rollup(*context).agg(
        _depth(context), struct(*totals).alias("learned")
    )


def predict_mean(
    means: DataFrame, df: DataFrame, context: Sequence[str], prior_weight: float = 20
) -> DataFrame:
    """Add an ``estimate`` column with the smoothed target mean for each row's context.

    Each context's mean is shrunk towards the estimate for the next shorter prefix, which is weighted as
    ``prior_weight`` observations.
    """
    joined, (global_stats, *prefix_stats) = _join_prefix_stats(df, means, context)
    estimate = try_divide(global_stats["total"], global_stats["n"])
    for level in prefix_stats:
        estimate = (coalesce_zero(level["total"]) + estimate * prior_weight) / (
            coalesce_zero(level["n"]) + prior_weight
        )
    return joined.select(*df.columns, estimate.alias("estimate"))


def fit_context_labels(
    train_df: DataFrame, context: Sequence[str], label: Column, min_support: int = 10
) -> DataFrame:
    """Fit the model for ``predict_label``: the most frequent ``label`` for each context prefix with enough support.

    A prefix needs at least ``min_support`` training rows. Single-column prefixes and the global aggregate are
    always kept.
    """
    base_counts = train_df.groupBy(*context, label.alias("label")).agg(
        count("*").alias("n")
    )
    prefixes = [[*context[:depth], "label"] for depth in range(len(context) + 1)]
    counts = base_counts.groupingSets(prefixes, *context, "label").agg(
        _depth(context), F.sum("n").alias("n")
    )
    top_label = min_by("label", struct(-col("n"), "label"))
    support = F.sum("n")
    prediction = struct(
        top_label.alias("estimate"), (F.max("n") / support).alias("confidence")
    )
    stats = counts.groupBy(*context, "depth").agg(
        prediction.alias("learned"), support.alias("support")
    )
    return stats.filter((col("support") >= min_support) | (col("depth") <= 1))


def predict_label(
    labels: DataFrame, df: DataFrame, context: Sequence[str]
) -> DataFrame:
    """Add the label of the longest matching prefix as ``estimate``, and its relative frequency as ``confidence``."""
    joined, levels = _join_prefix_stats(df, labels, context)
    return joined.withColumn("_best", coalesce(*reversed(levels))).select(
        *df.columns, "_best.*"
    )
