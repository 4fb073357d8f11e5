"""Text quality classification with NBSVM, a linear SVM on Naive Bayes features (Wang and Manning, 2012)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, struct, xxhash64

from caseflow.llm.documents import make_text_udf, text_or_empty, with_struct_fields
from caseflow.llm.training import LabeledExamples, fit_logistic, sigmoid
from caseflow.llm.words import (
    ALPHANUMERIC_OR_SYMBOL,
    RaggedArray,
    from_arrow,
    hash_windows,
    hash_words,
    parts,
    split_words,
    run_start_mask,
)
from caseflow.plans.lineage import materialize, scratch_tables

# Number of slices per label that each task's counts are split into for shuffling and aggregation.
_COUNT_SLICES = 256


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a text's n-grams of up to ``max_n`` tokens into ``2**bits`` features.

    Tokens are case-sensitive alphanumeric runs and runs of symbols. A token equal to either of the previous two is
    replaced by a repeat marker, so repetition produces the same features regardless of which word is repeated.
    """

    max_n: int = 2
    bits: int = 20

    def features(
        self, texts: pa.Array, feature_mask: np.ndarray | None = None
    ) -> RaggedArray:
        """Return the sorted, distinct feature indices of each text."""
        tokens = hash_words(split_words(texts, ALPHANUMERIC_OR_SYMBOL))
        marked_tokens = tokens.values.copy()
        row_ids = tokens.owners()
        for lag in (2, 1):
            marked_tokens[lag:][
                (tokens.values[lag:] == tokens.values[:-lag])
                & (row_ids[lag:] == row_ids[:-lag])
            ] = lag

        bit_mask, keys = 2**self.bits - 1, []
        for n in range(1, self.max_n + 1):
            ngrams = hash_windows(RaggedArray(marked_tokens, tokens.offsets), n)
            features = ngrams.values.view(np.int64) & bit_mask
            packed_keys = (ngrams.owners() << self.bits) | features
            keys.append(
                packed_keys
                if feature_mask is None
                else packed_keys[feature_mask[features]]
            )
        sorted_keys = np.sort(np.concatenate(keys))
        sorted_keys = sorted_keys[run_start_mask(sorted_keys)]
        offsets = np.searchsorted(sorted_keys, np.arange(len(texts) + 1) << self.bits)
        return RaggedArray((sorted_keys & bit_mask).astype(np.int32), offsets)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``link`` holds the intercept and slope that convert a margin to log-odds."""

    hasher: NgramHasher
    ratios: np.ndarray
    weights: np.ndarray
    link: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least ``threshold``).

        The score depends only on the text, so identical texts score the same. A text that is null, empty or has no
        known n-grams is scored from the intercept alone. Empty input produces empty output. No shuffle is required.
        """
        hasher, ratios, weights, (intercept, slope) = (
            self.hasher,
            self.ratios,
            self.weights,
            self.link,
        )
        feature_mask = ratios != 0

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    intercept
                    + slope
                    * _compute_margins(
                        hasher.features(texts, feature_mask), ratios, weights
                    )
                )
            )

        scored = with_struct_fields(
            docs,
            struct(
                make_text_udf(predict_proba, "double")(text_or_empty(text_col)).alias(
                    "score"
                )
            ),
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@scratch_tables()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    hasher: NgramHasher = NgramHasher(),
    min_documents: int = 3,
    cost: float = 1.0,
    sample_per_label: int = 5_000,
    sample_features: int = 2**21,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a classifier to predict ``label_col`` from the text. See ``LabeledExamples`` for which labels are used.

    Spark computes each feature's document frequency per label over all labelled rows. A text's vector holds the
    L2-normalized log-count ratios of its features that occur in at least ``min_documents`` rows. A hinge-loss model
    with penalty ``cost`` is then fitted on a bounded sample: at most ``sample_per_label`` ids per label, further
    limited to as many whole texts as fit within a total of ``sample_features`` features per label.

    With no labels, every text scores 0.5. With only one label, all scores are biased towards it.
    """
    examples = LabeledExamples.of(docs, labels, label_col, id_col, text_col)
    ratios = log_count_ratios(_count_features(examples.all(), hasher), min_documents)
    vectors, targets = _collect_vectors(
        examples.sample(sample_per_label, seed), hasher, ratios != 0, sample_features
    )
    weights, _ = fit_linear_svm(vectors, ratios, 2.0 * targets - 1, cost, seed)
    margins = np.array(
        [weights[features] @ _l2_normalize(ratios[features]) for features in vectors]
    ).reshape(-1, 1)
    calibration = fit_logistic(margins, targets, np.ones(len(targets)), penalty=1.0)
    return QualityModel(hasher, ratios, weights.astype(np.float32), calibration)


def log_count_ratios(counts: np.ndarray, min_documents: int) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in label 1 to that in label 0. Rare features get 0.

    Smoothing is proportional to each label's size, so low counts do not favour the minority label.
    """
    feature_mask = counts.sum(axis=0) >= min_documents
    totals = counts[:, feature_mask].sum(axis=1, keepdims=True) + 1.0
    frequencies = counts / totals + 2 / totals.sum()
    return np.where(feature_mask, np.log(frequencies[1] / frequencies[0]), 0).astype(
        np.float32
    )


def fit_linear_svm(
    vectors: list[np.ndarray],
    scales: np.ndarray,
    signs: np.ndarray,
    cost: float,
    seed: int,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights and bias.

    Example i has feature indices ``vectors[i]``, with values taken from ``scales`` and L2-normalized. Each step solves
    exactly for one example's dual variable. Between full passes, only the support vectors are updated.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(vectors))
    values = [_l2_normalize(scales[features]) for features in vectors]
    rng = np.random.default_rng(seed)
    is_full_pass = True
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(
            len(vectors) if is_full_pass else np.flatnonzero(duals)
        ).tolist():
            feature_weights = weights.take(vectors[i])
            gradient = signs[i] * (feature_weights @ values[i] + bias) - 1
            squared_norm = 2.0 if len(feature_weights) else 1.0
            delta = min(max(duals[i] - gradient / squared_norm, 0.0), cost) - duals[i]
            if delta:
                duals[i] += delta
                weights[vectors[i]] = feature_weights + delta * signs[i] * values[i]
                bias += delta * signs[i]
                max_violation = max(max_violation, abs(delta) * squared_norm)
        if is_full_pass and max_violation < tolerance:
            break
        is_full_pass = max_violation < tolerance
    return weights, bias


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.linalg.norm(values) or 1)


def _compute_margins(
    features: RaggedArray, ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    row_ids = features.owners()
    n_rows = len(features.offsets) - 1
    values = ratios[features.values]
    norms = np.sqrt(np.bincount(row_ids, values * values, n_rows))
    return np.bincount(row_ids, values * weights[features.values], n_rows) / np.where(
        norms > 0, norms, 1
    )


def _count_features(examples: DataFrame, hasher: NgramHasher) -> np.ndarray:
    """Count the rows containing each feature, per label. The result size is independent of the corpus size."""
    n_features = 2**hasher.bits
    slice_size = max(1, n_features // _COUNT_SLICES)

    def pack_nonzero_slices(counts: np.ndarray) -> pa.RecordBatch:
        slices = counts.reshape(-1, slice_size)
        slice_ids = np.flatnonzero(slices.any(axis=1))
        packed = pa.array(
            [slices[slice_id].tobytes() for slice_id in slice_ids], pa.binary()
        )
        return pa.record_batch({"slice": slice_ids, "counts": packed})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_features, np.int64)
        for batch in batches:
            for chunk in parts(batch["text"]):
                features = hasher.features(batch["text"][chunk])
                labels = np.repeat(
                    batch["label"][chunk].to_numpy().astype(np.int64), features.sizes()
                )
                np.add.at(counts, labels * n_features + features.values, 1)
        yield pack_nonzero_slices(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((2 * n_features // slice_size, slice_size), np.int64)
        for batch in batches:
            for slice_id, packed in zip(batch["slice"].to_pylist(), batch["counts"]):
                counts[slice_id] += np.frombuffer(packed.as_buffer(), np.int64)
        return counts.reshape(2, n_features)

    schema = "slice long, counts binary"
    partial_counts = examples.select("text", "label").mapInArrow(
        count_partition, schema
    )
    merged_counts = partial_counts.repartition("slice").mapInArrow(
        lambda batches: iter([pack_nonzero_slices(merge_counts(batches))]), schema
    )
    return merge_counts(merged_counts.toArrow().to_batches())


def _collect_vectors(
    sample: DataFrame, hasher: NgramHasher, feature_mask: np.ndarray, max_features: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the sample's feature vectors and labels in hash order, up to ``max_features`` features per label."""
    featurize = make_text_udf(
        lambda texts: hasher.features(texts, feature_mask).to_arrow(), "array<int>"
    )
    featurized = materialize(
        sample.select(
            xxhash64("id", "text").alias("draw"),
            "label",
            featurize("text").alias("own"),
        )
    )
    running_total = F.sum(size("own") + 1).over(
        Window.partitionBy("label").orderBy("draw")
    )
    within_budget = featurized.select("draw", running_total.alias("so_far")).filter(
        col("so_far") <= max_features
    )
    table = featurized.join(broadcast(within_budget), "draw", "left_semi").toArrow()

    chunks = [from_arrow(chunk) for chunk in table["own"].chunks]
    vectors = [
        chunk.row(index) for chunk in chunks for index in range(len(chunk.offsets) - 1)
    ]
    order = np.argsort(table["draw"].to_numpy())
    return [vectors[index] for index in order], table["label"].to_numpy()[order]
