"""Random forest model that predicts the duration of an encounter from its procedures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, lit, xxhash64

from caseflow.functions.chance import DEFAULT_SEED
from caseflow.models.forest import truncate_forest, grow_trees, pool_cases
from caseflow.models.forest_export import to_spark_forest
from caseflow.models.trees import TreeEnsemble
from caseflow.operators.cases import DURATION_COLUMN
from caseflow.operators.features import COUNT_PREFIX, Vocabulary, featurize_procedures
from caseflow.plans.lineage import drop_materialized, materialize

# The partition count scales with data volume rather than cluster size, so task size stays bounded as the log grows.
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 250_000


class NoTrainingDataError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True, order=True)
class ForestSettings:
    """Random forest hyperparameters. Exceeding the default depth is much slower, with no gain in held-out accuracy."""

    n_trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_trees < 1 or not 0 <= self.max_depth <= 30 or self.max_bins < 2:
            raise ValueError(
                f"A forest needs a tree, a depth from 0 to 30 and at least 2 bins, unlike {self}"
            )

    def contains(self, other: ForestSettings) -> bool:
        """Return whether the ``other`` forest can be obtained by truncating this one's tree count and depth."""
        same_bins_and_seed = (self.max_bins, self.seed) == (other.max_bins, other.seed)
        return (
            same_bins_and_seed
            and self.n_trees >= other.n_trees
            and self.max_depth >= other.max_depth
        )


@dataclass(frozen=True)
class DurationModel:
    """A fitted forest with its feature metadata and the range of durations seen in training.

    The Spark ML ``forest`` is used for explanation and persistence, and ``trees`` for scoring; their predictions match.
    """

    forest: RandomForestRegressionModel
    trees: TreeEnsemble
    predictors: tuple[str, ...]
    vocabulary: Vocabulary
    shortest_min: float
    longest_min: float

    def inputs(self) -> Column:
        """Return the predictor columns as one array, in the order the forest expects."""
        return array(*self.predictors)

    def predict(
        self,
        df: DataFrame,
        output: str = "prediction_min",
        inputs: Column | None = None,
    ) -> DataFrame:
        """Add the predicted duration in minutes, using the ``inputs`` array if given or else the predictor columns."""
        prediction = self.trees.predict(self.inputs() if inputs is None else inputs)
        # An average of leaf means can only fall outside the training range through floating-point error.
        clipped = least(
            greatest(prediction, lit(self.shortest_min)), lit(self.longest_min)
        )
        return df.withColumn(output, clipped)


def feature_columns(features: DataFrame, with_total_hours: bool = False) -> list[str]:
    """Return the predictor columns of a feature table: the event count and the procedure counts.

    ``total_hours`` is the target in another unit, so it is excluded by default to avoid target leakage.
    """
    base_columns = (
        {"event_count", "total_hours"} if with_total_hours else {"event_count"}
    )
    return [
        name
        for name in features.columns
        if name in base_columns or name.startswith(COUNT_PREFIX)
    ]


class TrainingSet:
    """Training cases, materialized once and reused across fits. Each tree's bootstrap samples individual cases.

    Preparation takes several passes. Set ``is_stored`` if the input is already a stored table, to avoid copying it.
    """

    def __init__(
        self,
        cases: DataFrame,
        predictors: Sequence[str] | None = None,
        target: str = DURATION_COLUMN,
        is_stored: bool = False,
    ):
        self.predictors = tuple(predictors or feature_columns(cases))
        self.vocabulary = Vocabulary.of_features(cases)
        label = col(target).cast("double").alias("label")
        key = xxhash64("case_id" if "case_id" in cases.columns else target).alias("key")
        projected = cases.select(key, array(*self.predictors).alias("inputs"), label)
        materialized = projected if is_stored else materialize(projected)
        self.n_cases, *self._range = materialized.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        if not self.n_cases:
            raise NoTrainingDataError(
                "There are no training cases to fit a duration model to"
            )
        self._pools = pool_cases(
            materialized, max(_MIN_PARTITIONS, self.n_cases // _ROWS_PER_PARTITION)
        )
        drop_materialized(materialized)
        self._grown: list[tuple[ForestSettings, pd.DataFrame]] = []

    def grow(self, settings: ForestSettings) -> pd.DataFrame:
        """Grow a forest and return its nodes. If possible, truncate a cached forest instead of rescanning the data."""
        for cached_settings, nodes in self._grown:
            if cached_settings.contains(settings):
                return truncate_forest(nodes, settings.n_trees, settings.max_depth)
        nodes = grow_trees(self._pools, **asdict(settings))
        self._grown.append((settings, nodes))
        return nodes

    def fit(self, settings: ForestSettings = ForestSettings()) -> DurationModel:
        """Fit a forest that considers all predictors at every split."""
        nodes = self.grow(settings)
        trees = TreeEnsemble(
            nodes.assign(right=nodes["left"] + 1, mean=nodes["total"] / nodes["n"]),
            settings.max_depth,
        )
        forest = to_spark_forest(
            self._pools.sparkSession,
            nodes,
            len(self.predictors),
            featuresCol="_inputs",
            predictionCol="_prediction",
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=settings.seed,
        )
        return DurationModel(
            forest, trees, self.predictors, self.vocabulary, *self._range
        )


def fit_duration_model(
    cases: DataFrame,
    settings: ForestSettings = ForestSettings(),
    is_stored: bool = False,
) -> DurationModel:
    """Fit a forest on all rows of a feature table. See ``TrainingSet`` for ``is_stored``."""
    return TrainingSet(cases, is_stored=is_stored).fit(settings)


def score_procedures(model: DurationModel, requests: DataFrame) -> DataFrame:
    """Score each row's ``procedure_names``, adding ``event_count``, ``known_count`` and ``prediction_minutes``."""
    features = featurize_procedures(requests, model.vocabulary)
    return model.predict(features, "prediction_minutes").drop(*model.vocabulary.columns)
