"""Build the feature table: one row per case with its duration and counts of the most frequent procedures.

Features use trimmed, case-sensitive, ungrouped activity names: pass ``normalize_events(log, lower=False)``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    size,
    transform,
)

from caseflow.functions.text import normalize_activity
from caseflow.operators.activities import DEFAULT_TOP_K, activity_counts, top_activities
from caseflow.operators.cases import summarize_cases
from caseflow.plans.lineage import materialize, with_pushdown_barrier

COUNT_PREFIX = "proc_count__"

# Metadata key for a count column's original activity name. Parquet persists it with the table.
ACTIVITY_METADATA = "activity"

_UNSAFE_IN_NAME = re.compile(r"[^A-Za-z0-9_ ()-]")
_MAX_NAME_LENGTH = 100


@dataclass(frozen=True)
class Vocabulary:
    """The activities that get a count column, in column order."""

    activities: tuple[str, ...]

    @classmethod
    def of_events(cls, events: DataFrame, top_k: int = DEFAULT_TOP_K) -> Vocabulary:
        """Build a vocabulary of the ``top_k`` most frequent activities, sorted by code point."""
        return cls(
            tuple(
                sorted(
                    row.activity
                    for row in top_activities(activity_counts(events), top_k).collect()
                )
            )
        )

    @classmethod
    def of_share(cls, events: DataFrame, min_share: float) -> Vocabulary:
        """Build a vocabulary of activities with at least ``min_share`` of all events (size <= ``1 / min_share``)."""
        if min_share <= 0:
            raise ValueError(
                f"The least share of an activity must be positive, not {min_share}"
            )
        counts = materialize(events.groupBy("activity").count())
        frequent_activities = counts.filter(
            col("count") >= counts.agg(F.sum("count")).scalar() * min_share
        )
        return cls(tuple(sorted(row.activity for row in frequent_activities.collect())))

    @classmethod
    def of_features(cls, features: DataFrame) -> Vocabulary:
        """Recover the vocabulary from a feature table's schema."""
        count_fields = (
            field for field in features.schema if field.name.startswith(COUNT_PREFIX)
        )
        return cls(
            tuple(
                field.metadata.get(ACTIVITY_METADATA, field.name[len(COUNT_PREFIX) :])
                for field in count_fields
            )
        )

    @cached_property
    def columns(self) -> list[str]:
        """Column names of the form ``proc_count__<activity>``, sanitized and numbered if unsafe or ambiguous.

        A dot would break column selection, and names that differ only in letter case would collide.
        """
        lowercase_counts = Counter(activity.lower() for activity in self.activities)
        column_names = []
        for index, activity in enumerate(self.activities):
            sanitized = _UNSAFE_IN_NAME.sub("_", activity)[:_MAX_NAME_LENGTH]
            is_valid_name = (
                sanitized == activity
                and lowercase_counts[activity.lower()] == 1
                and "__" not in activity
            )
            column_names.append(
                COUNT_PREFIX + (activity if is_valid_name else f"{sanitized}__{index}")
            )
        return column_names

    def place_of(self, activity: Column) -> Column:
        """Return the activity's 1-based index, or 0 if it is out of vocabulary."""
        return array_position(
            lit(list(self.activities)).cast("array<string>"), activity
        )

    def as_count_columns(self, counts: Iterable[Column]) -> list[Column]:
        """Alias each count with its column name and store the activity in the column metadata."""
        column_specs = zip(counts, self.columns, self.activities)
        return [
            count.alias(column, metadata={ACTIVITY_METADATA: activity})
            for count, column, activity in column_specs
        ]

    @property
    def places(self) -> range:
        """The 1-based vocabulary indices, as returned by ``place_of``."""
        return range(1, len(self.activities) + 1)


def _with_vocabulary_index(events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return events.withColumn("place", vocabulary.place_of(col("activity")))


def _count_aggregates(vocabulary: Vocabulary) -> list[Column]:
    return vocabulary.as_count_columns(
        expr(f"count_if(place = {index})") for index in vocabulary.places
    )


def build_activity_matrix(events: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count events per case for each activity in the vocabulary, including zero counts."""
    counts = (
        _with_vocabulary_index(events, vocabulary)
        .groupBy("case_id")
        .agg(F.count("*"), *_count_aggregates(vocabulary))
    )
    return counts.select("case_id", *vocabulary.columns)


def fill_null_counts(features: DataFrame) -> DataFrame:
    """Replace nulls with 0 in every count column."""
    vocabulary = Vocabulary.of_features(features)
    count_columns = [name for name in features.columns if name.startswith(COUNT_PREFIX)]
    filled_counts = vocabulary.as_count_columns(
        coalesce(name, lit(0)) for name in count_columns
    )
    return features.select(
        *(name for name in features.columns if name not in count_columns),
        *filled_counts,
    )


def join_features(summary: DataFrame, matrix: DataFrame) -> DataFrame:
    """Left join a case summary to the output of ``build_activity_matrix``, filling missing counts with 0."""
    return fill_null_counts(summary.join(matrix, "case_id", "left"))


def build_case_features(
    events: DataFrame, top_k: int = DEFAULT_TOP_K, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Compute the ``summarize_cases`` and ``build_activity_matrix`` columns in a single aggregation."""
    vocabulary = vocabulary or Vocabulary.of_events(events, top_k)
    return summarize_cases(
        _with_vocabulary_index(events, vocabulary), *_count_aggregates(vocabulary)
    )


def pack_counts(features: DataFrame) -> DataFrame:
    """Pack the count columns into a ``proc_counts`` array so the schema does not depend on the data."""
    count_columns = [name for name in features.columns if name.startswith(COUNT_PREFIX)]
    return features.withColumn(
        "proc_counts", array(*count_columns).cast("array<bigint>")
    ).drop(*count_columns)


def featurize_procedures(
    requests: DataFrame, vocabulary: Vocabulary, input_column: str = "procedure_names"
) -> DataFrame:
    """Convert an array column of procedures into ``event_count``, ``known_count`` and the count columns.

    Null arrays are treated as empty and null elements are ignored. No shuffle is needed, so streaming is supported.
    """
    procedures = coalesce(array_compact(input_column), array())
    df = requests.withColumn(
        "_entries",
        transform(
            procedures, lambda procedure: normalize_activity(procedure, lower=False)
        ),
    )
    if vocabulary.activities:
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(vocabulary.activities), "_entries", "_vector"
        )
        counts = vector_to_array(col("_vector")).cast("array<long>")
        df = with_pushdown_barrier(vectorizer.transform(df), _counts=counts)
    else:
        df = df.withColumn("_counts", array().cast("array<long>"))
    return df.select(
        *(name for name in requests.columns if name != input_column),
        size("_entries").cast("long").alias("event_count"),
        aggregate(
            "_counts", lit(0).cast("long"), lambda total, count: total + count
        ).alias("known_count"),
        *vocabulary.as_count_columns(
            expr(f"element_at(_counts, {index})") for index in vocabulary.places
        ),
    )
