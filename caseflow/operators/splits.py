"""Case-level train/validation splits and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from caseflow.functions.chance import DEFAULT_SEED, is_drawn
from caseflow.functions.columns import ceil_fraction
from caseflow.plans.lineage import collect_as_literals
from caseflow.plans.quantiles import build_cumulative_histogram

TRAIN = "train"
VALIDATION = "validation"
DEFAULT_VALIDATION_FRACTION = 0.2


def is_training_row() -> Column:
    """Return a predicate matching rows in the training set."""
    return col("split") == TRAIN


def is_validation_row() -> Column:
    """Return a predicate matching rows in the validation set."""
    return col("split") == VALIDATION


def with_split(df: DataFrame, is_validation: Column) -> DataFrame:
    """Add the ``split`` column."""
    return df.withColumn("split", when(is_validation, VALIDATION).otherwise(TRAIN))


def split_random(
    cases: DataFrame,
    val_fraction: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out each case with probability ``val_fraction``. Assignments are stable as the log grows."""
    return with_split(cases, is_drawn("case_id", val_fraction, seed))


def find_time_cutoff(
    cases: DataFrame,
    time_column: str = "encounter_start",
    val_fraction: float = DEFAULT_VALIDATION_FRACTION,
) -> Column:
    """Return the timestamp of the ``ceil(n * val_fraction)``-th latest of n cases as a literal, or null if none."""
    histogram = build_cumulative_histogram(cases, [], time_column)
    n_older = col("n_total") - ceil_fraction("n_total", val_fraction)
    return collect_as_literals(
        histogram.filter(col("n_through") > n_older).agg(F.min("value"))
    )[0]


def split_by_time(
    cases: DataFrame,
    time_column: str = "encounter_start",
    val_fraction: float = DEFAULT_VALIDATION_FRACTION,
) -> DataFrame:
    """Hold out the latest cases. Ties at the cutoff go to validation, so all training cases are strictly older.

    ``cases`` is scanned twice.
    """
    return with_split(
        cases, col(time_column) >= find_time_cutoff(cases, time_column, val_fraction)
    )


# Holdout strategies, keyed by the name stored with a saved model.
HOLDOUT_STRATEGIES = {"random": split_random, "newest": split_by_time}


def sample_whole_cases(
    events: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all events for a random ``fraction`` of cases, sampled independently of ``split_random``."""
    return events.filter(is_drawn("case_id", fraction, f"sample-{seed}"))
