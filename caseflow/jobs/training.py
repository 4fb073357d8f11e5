"""Duration model lifecycle: feature engineering, training, tuning, evaluation and scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from caseflow.models.duration import (
    DurationModel,
    ForestSettings,
    TrainingSet,
    score_procedures,
)
from caseflow.models.metrics import regression_metrics
from caseflow.models.registry import (
    latest_model_path,
    load_latest_model,
    load_model,
    read_model_card,
    save_model,
)
from caseflow.operators.activities import DEFAULT_TOP_K
from caseflow.operators.cases import DURATION_COLUMN
from caseflow.operators.event_log import EVENT_COLUMNS, normalize_events
from caseflow.operators.features import Vocabulary, build_case_features
from caseflow.operators.splits import (
    DEFAULT_VALIDATION_FRACTION,
    HOLDOUT_STRATEGIES,
    is_training_row,
    is_validation_row,
)
from caseflow.plans.lineage import materialize, scratch_tables
from caseflow.sources.csv_files import read_event_log
from caseflow.sources.tables import read_features, write_features, write_output

logger = logging.getLogger(__name__)

DEFAULT_GRID = tuple(
    ForestSettings(n_trees, max_depth)
    for n_trees in (20, 100)
    for max_depth in (5, 10, 15)
)


def _predict(model: DurationModel, cases: DataFrame) -> DataFrame:
    actual = col(DURATION_COLUMN).alias("duration_min")
    return model.predict(cases).select(
        "case_id", "event_count", actual, "split", "prediction_min"
    )


@dataclass(frozen=True)
class ModelEvaluation:
    """A model with its split feature table (``cases``), validation predictions (``held_out``) and ``metrics``."""

    model: DurationModel
    cases: DataFrame
    held_out: DataFrame
    metrics: dict[str, float | None]

    @classmethod
    def of(cls, model: DurationModel, cases: DataFrame) -> ModelEvaluation:
        """Materialize predictions for the validation cases and compute regression metrics."""
        val_predictions = materialize(
            _predict(model, cases.filter(is_validation_row()))
        )
        return cls(
            model,
            cases,
            val_predictions,
            regression_metrics(val_predictions, "duration_min").first().asDict(),
        )

    def predictions(self) -> DataFrame:
        """Return the actual and predicted duration of every training and validation case."""
        return _predict(self.model, self.cases)

    def with_metrics(self, df: DataFrame) -> DataFrame:
        """Add ``mae`` and ``r2`` as constant columns."""
        return df.withColumns(
            {name: lit(value).cast("double") for name, value in self.metrics.items()}
        )


def build_features(
    events: DataFrame, features_path: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build features from an event log, overwrite the feature table and return it as stored."""
    return write_features(
        build_case_features(normalize_events(events, lower=False), top_k), features_path
    )


@scratch_tables()
def build_features_from_csv(
    spark: SparkSession, log_path: str, features_path: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run ``build_features`` on a CSV log, parsing it once and dropping rows with unparseable timestamps."""
    return build_features(
        materialize(read_event_log(spark, log_path, columns=EVENT_COLUMNS)),
        features_path,
        top_k,
    )


def train(
    spark: SparkSession,
    features_path: str,
    models_path: str,
    holdout: str = "random",
    settings: ForestSettings = ForestSettings(),
    val_fraction: float = DEFAULT_VALIDATION_FRACTION,
) -> tuple[str, ModelEvaluation]:
    """Fit, validate and save a model using the stored features. Return its path and evaluation.

    ``holdout`` selects the train/validation split from ``HOLDOUT_STRATEGIES``.
    """
    cases = HOLDOUT_STRATEGIES[holdout](
        read_features(spark, features_path), val_fraction=val_fraction
    )
    evaluation = ModelEvaluation.of(
        TrainingSet(cases.filter(is_training_row()), is_stored=True).fit(settings),
        cases,
    )
    path = save_model(
        spark,
        evaluation.model,
        models_path,
        holdout=holdout,
        val_fraction=val_fraction,
        **evaluation.metrics,
    )
    logger.info(
        "Saved the model at %s; validation metrics: %s", path, evaluation.metrics
    )
    return path, evaluation


def evaluate(
    spark: SparkSession, features_path: str, models_path: str, report_path: str
) -> ModelEvaluation:
    """Evaluate the latest saved model with the holdout settings it was trained with, and write the metrics."""
    path = latest_model_path(spark, models_path)
    model_card = read_model_card(spark, path).asDict()
    holdout = model_card["holdout"]
    val_fraction = model_card.get("val_fraction") or DEFAULT_VALIDATION_FRACTION
    if holdout is None:
        raise ValueError(
            f"The model at {path} learned from all cases, so none is left to evaluate it on"
        )
    model = load_model(spark, path)
    features = read_features(spark, features_path)
    if Vocabulary.of_features(features) != model.vocabulary:
        raise ValueError(
            f"The feature table at {features_path} counts other procedures than the model at {path}"
        )
    evaluation = ModelEvaluation.of(
        model, HOLDOUT_STRATEGIES[holdout](features, val_fraction=val_fraction)
    )
    report = evaluation.held_out.agg(
        lit(path).alias("model_path"), count("*").alias("n_cases")
    )
    write_output(evaluation.with_metrics(report), report_path)
    logger.info("Evaluated the model at %s: %s", path, evaluation.metrics)
    return evaluation


def tune(
    spark: SparkSession,
    features_path: str,
    models_path: str,
    trials_path: str,
    grid: Sequence[ForestSettings] = DEFAULT_GRID,
    holdout: str = "newest",
    parallelism: int = 3,
) -> DataFrame:
    """Run a grid search, record the trials and save the model with the lowest MAE, breaking ties by smallest forest.

    Return each trial's validation predictions with its ``mae``, ``r2`` and ``is_best``.
    """
    cases = HOLDOUT_STRATEGIES[holdout](read_features(spark, features_path))
    training_set = TrainingSet(cases.filter(is_training_row()), is_stored=True)

    def run_trial(settings: ForestSettings) -> ModelEvaluation:
        return ModelEvaluation.of(training_set.fit(settings), cases)

    # Grow the largest forests first, since the smaller ones can be derived from them.
    sorted_grid = sorted(grid, reverse=True)
    for settings in sorted_grid:
        training_set.grow(settings)
    # Run trials concurrently because building a model leaves the executors idle.
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), settings)
            for settings in sorted_grid
        ]
        trials = {
            settings: future.result() for settings, future in zip(sorted_grid, futures)
        }
    best_settings = min(
        trials, key=lambda settings: (trials[settings].metrics["mae"], settings)
    )
    save_model(
        spark,
        trials[best_settings].model,
        models_path,
        holdout=holdout,
        **trials[best_settings].metrics,
    )

    records = [
        {**asdict(settings), **trial.metrics, "is_best": settings == best_settings}
        for settings, trial in trials.items()
    ]
    write_output(spark.createDataFrame(pa.Table.from_pylist(records)), trials_path)
    prediction_dfs = (
        trial.held_out.withColumns({name: lit(value) for name, value in record.items()})
        for trial, record in zip(trials.values(), records)
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def score_requests(
    requests: DataFrame, models_path: str, predictions_path: str
) -> DataFrame:
    """Deduplicate requests by id, score them with the latest saved model and return the predictions as stored."""
    model = load_latest_model(requests.sparkSession, models_path)
    return write_output(
        score_procedures(model, requests.dropDuplicates(["request_id"])),
        predictions_path,
    )
