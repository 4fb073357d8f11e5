"""Exact quantiles from histograms.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead
counts values before the shuffle and computes cumulative counts in slices, so a quantile becomes an
ordinary aggregate over the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from caseflow.functions.columns import ColumnOrName, as_column
from caseflow.plans.lineage import materialize
from caseflow.plans.ordered_groups import (
    WindowAggregate,
    OrderedGroups,
    group_aggregate,
    running_aggregate,
)

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
FENCE_IQR_MULTIPLIER = 1.5

# Tolerance for floating-point error when testing whether a value is outside a fence.
FENCE_TOLERANCE = 1e-9


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, weight: str | None = None
) -> DataFrame:
    """Count rows (``n``) per group and distinct ``value``. ``weight`` names a column of pre-aggregated counts."""
    count = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(*keys, as_column(value).alias("value")).agg(count.alias("n"))


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], **extra_aggs: WindowAggregate
) -> DataFrame:
    """Add ``n_through`` (the count at or below each value) and ``n_total`` (the group total) to a histogram."""
    groups = OrderedGroups.of(materialize(histogram_df), keys, ["value"])
    return groups.with_columns(
        n_through=running_aggregate(F.sum, "n"),
        n_total=group_aggregate(F.sum, "n"),
        **extra_aggs,
    ).result


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, weight: str | None = None
) -> DataFrame:
    """Build each group's cumulative histogram of ``value``, which must be non-null."""
    return with_cumulative_counts(build_histogram(df, keys, value, weight), keys)


def quantile(fraction: float, value: ColumnOrName = "value") -> Column:
    """Return an aggregate expression for a quantile over the output of ``build_cumulative_histogram``.

    Interpolates linearly at zero-based position ``fraction * (n - 1)``. ``value`` may be any monotonically
    increasing function of the histogram's value. Positions are compared as integers, so a quantile that
    falls on a value equals that value exactly.
    """
    numerator, denominator = Fraction(fraction).limit_denominator().as_integer_ratio()
    scaled_position = (col("n_total") - 1) * numerator
    scaled_cumulative_count = col("n_through") * denominator
    lower = F.min(when(scaled_cumulative_count > scaled_position, as_column(value)))
    upper = F.min(
        when(scaled_cumulative_count - denominator >= scaled_position, as_column(value))
    )
    return lower + (upper - lower) * (
        F.max(scaled_position % denominator) / denominator
    )


def weighted_mean(value: ColumnOrName = "value") -> Column:
    """Return an aggregate expression for the count-weighted mean over the output of ``build_histogram``."""
    return F.sum(as_column(value).cast("double") * col("n")) / F.sum("n")


def tukey_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper bounds beyond which a value is an outlier."""
    margin = (q3 - q1) * FENCE_IQR_MULTIPLIER
    return q1 - margin, q3 + margin
