"""Training utilities shared by both classifiers: label joins, sampling and logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, crc32, lit, xxhash64

from caseflow.llm.documents import text_or_empty
from caseflow.plans.joins import LookupTable, materialize_with_broadcast_hint


def in_fold(doc_id: Column, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return coalesce(crc32(doc_id.cast("string")) % n_folds == fold, lit(False))


@dataclass(frozen=True)
class LabeledExamples:
    """Texts with binary (0 or 1) labels.

    Null or non-binary labels, null ids and ids with conflicting labels are dropped.
    Duplicate labels count once.
    """

    texts: DataFrame
    labels: LookupTable

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        id_col: str,
        text_col: str,
    ) -> LabeledExamples:
        """Build examples from ``docs`` and ``labels``, using ``id_col`` as the join key."""
        raw_labels = labels.select(
            col(id_col).alias("id"), col(label_col).try_cast("double").alias("label")
        )
        valid = raw_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
        consistent = (
            valid.groupBy("id")
            .agg(avg("label").alias("label"))
            .filter(col("label").isin(0, 1))
        )
        texts = docs.select(
            col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        return cls(
            texts,
            LookupTable(
                consistent.withColumn("label", col("label").cast("int")), ["id"]
            ),
        )

    def all(self) -> DataFrame:
        """Return the ``id``, ``text`` and ``label`` of every labeled row."""
        return self.labels.join(self.texts)

    def sample(self, max_per_label: int, seed: int) -> DataFrame:
        """Return deduplicated labeled rows for a seeded, stratified sample of up to ``max_per_label`` ids per label."""
        sort_keys = xxhash64(lit(seed), "id"), "id"
        samples = [
            self.labels.table.filter(col("label") == label)
            .orderBy(*sort_keys)
            .limit(max_per_label)
            for label in (0, 1)
        ]
        df = self.texts.join(
            materialize_with_broadcast_hint(samples[0].union(samples[1])), "id"
        ).distinct()
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression with an L2 ``penalty`` by Newton's method; return the intercept, then the coefficients.

    Row i has sample weight ``counts[i]``. Empty input gives all-zero weights, which always predict 0.5.
    """
    design = np.column_stack([np.ones(len(features)), features])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - labels)) + penalty * weights
        hessian = (
            design.T * (counts * probs * (1 - probs))
        ) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
