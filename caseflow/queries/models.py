"""Model training, evaluation and scoring. Feature tables and models are stored in the shared scratch directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseflow.jobs import forecasting, retraining, training
from caseflow.jobs.layout import ProjectLayout
from caseflow.jobs.stages import MODEL_METRICS_REPORT
from caseflow.models import forecasts, metrics
from caseflow.models.clustering import JourneyTypes
from caseflow.models.duration import (
    ForestSettings,
    NoTrainingDataError,
    fit_duration_model,
)
from caseflow.models.monitoring import procedure_effects
from caseflow.models.registry import has_model, save_model
from caseflow.operators.cases import get_positive_duration_cases
from caseflow.operators.discovery import dfg_performance
from caseflow.operators.event_log import with_next_event
from caseflow.operators.features import Vocabulary, build_case_features
from caseflow.operators.splits import (
    DEFAULT_VALIDATION_FRACTION,
    is_training_row,
    is_validation_row,
    split_by_time,
    split_random,
)
from caseflow.plans.lineage import materialize, scratch_tables, new_scratch_path
from caseflow.queries import inputs
from caseflow.queries import shared_sql as sql
from caseflow.sources.tables import read_table

Report = Callable[[SparkSession, str], DataFrame]


def _empty_if_untrainable(schema: str) -> Callable[[Report], Report]:
    """Decorate a report to return an empty DataFrame with ``schema`` when there is no training data."""

    def decorator(report: Report) -> Report:
        @wraps(report)
        def wrapper(spark: SparkSession, sf_dir: str) -> DataFrame:
            try:
                return report(spark, sf_dir)
            except NoTrainingDataError:
                return spark.createDataFrame([], schema)

        return wrapper

    return decorator


def _prepare_feature_project(spark: SparkSession, sf_dir: str) -> ProjectLayout:
    layout = ProjectLayout(new_scratch_path(spark, "project"))
    training.build_features(read_table(spark, sf_dir, "journey_log"), layout.features)
    return layout


def ensure_serving_model(spark: SparkSession, sf_dir: str, models: str) -> str:
    """Return the ``models`` directory, first training and saving a model on all cases if it contains none."""
    if not has_model(spark, models):
        with scratch_tables():
            save_model(
                spark,
                fit_duration_model(
                    build_case_features(inputs.read_procedures(spark, sf_dir))
                ),
                models,
            )
    return models


@_empty_if_untrainable(
    "case_id string, split string, duration_min double, prediction_min double, mae double, r2 double"
)
def train_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, validate and save the duration model; return its prediction for every encounter."""
    layout = _prepare_feature_project(spark, sf_dir)
    _, evaluation = training.train(spark, layout.features, layout.models)
    return evaluation.with_metrics(evaluation.predictions()).select(
        "case_id", "split", "duration_min", "prediction_min", "mae", "r2"
    )


@_empty_if_untrainable(
    "case_id string, duration_min double, prediction_min double, error_min double, mae double, r2 double"
)
def evaluate_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on older encounters, reload the saved model, evaluate it on the latest ones and write a metrics report."""
    layout = _prepare_feature_project(spark, sf_dir)
    training.train(spark, layout.features, layout.models, holdout="newest")
    evaluation = training.evaluate(
        spark, layout.features, layout.models, layout.report(MODEL_METRICS_REPORT)
    )
    error_min = (col("prediction_min") - col("duration_min")).alias("error_min")
    return evaluation.with_metrics(
        evaluation.held_out.select(
            "case_id", "duration_min", "prediction_min", error_min
        )
    )


@_empty_if_untrainable(
    "n_trees int, max_depth int, case_id string, duration_min double, prediction_min double, "
    "mae double, is_best boolean"
)
def tune_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate six random forest configurations on the latest encounters, record each trial and save the best model."""
    layout = _prepare_feature_project(spark, sf_dir)
    trials = training.tune(
        spark, layout.features, layout.models, layout.report("trials")
    )
    return trials.select(
        "n_trees",
        "max_depth",
        "case_id",
        "duration_min",
        "prediction_min",
        "mae",
        "is_best",
    )


def score_procedure_requests(
    spark: SparkSession, sf_dir: str, root: str | None = None, models: str | None = None
) -> DataFrame:
    """Predict the duration for each submitted procedure list and write the predictions under ``root``.

    Uses the latest model in ``models`` (default: ``<root>/models``). A model is trained only if none exists.
    """
    root = root or new_scratch_path(spark, "scoring")
    requests = read_table(spark, sf_dir, "procedure_requests")
    models = ensure_serving_model(spark, sf_dir, models or f"{root}/models")
    predictions = training.score_requests(requests, models, f"{root}/predictions")
    return predictions.select(
        "request_id", "event_count", "known_count", "prediction_minutes"
    )


@_empty_if_untrainable(
    "activity string, importance_rank int, importance double, n_cases bigint, mean_effect_min double, "
    "split_importance double"
)
def duration_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank procedures by their effect on the duration model's predictions for held-out encounters."""
    cases = split_random(
        materialize(build_case_features(inputs.read_procedures(spark, sf_dir)))
    )
    model = fit_duration_model(cases.filter(is_training_row()), is_stored=True)
    return procedure_effects(model, cases.filter(is_validation_row()))


def baseline_duration_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute error metrics for the constant baselines that a duration model must outperform."""
    cases = get_positive_duration_cases(
        inputs.read_complete_events(spark, sf_dir)
    ).select("encounter_start", "duration_min")
    return metrics.constant_baselines(split_by_time(materialize(cases)))


CONSTANT_BASELINES_SQL = f"""
WITH {sql.LOG}, {sql.TIME_SPLIT},
trained AS (SELECT duration_min AS d FROM split_cases WHERE split = 'train'),
scored AS (
    SELECT duration_min, unnest(['mean', 'median']) AS baseline,
           unnest((SELECT [avg(d), median(d)] FROM trained)) AS prediction_min,
           (SELECT count(*) FROM trained) AS n_train
    FROM split_cases
    WHERE split = 'validation'
)
SELECT baseline, prediction_min, n_train, count(*) AS n_validation,
       avg(abs(prediction_min - duration_min)) AS mae, {sql.r2('duration_min', 'prediction_min')} AS r2
FROM scored
WHERE n_train > 0
GROUP BY baseline, prediction_min, n_train
"""


def estimate_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare logged length-of-stay estimates with actual encounter durations, by estimator and month."""
    cases = get_positive_duration_cases(inputs.read_complete_events(spark, sf_dir))
    return metrics.score_estimates(read_table(spark, sf_dir, "stay_estimates"), cases)


ESTIMATE_ACCURACY_SQL = f"""
WITH {sql.LOG},
latest AS (
    SELECT case_id, estimator, last(estimate_minutes ORDER BY issued_ts, estimate_id) AS guess
    FROM stay_estimates
    WHERE isfinite(estimate_minutes) AND estimate_minutes >= 0
    GROUP BY case_id, estimator
)
SELECT estimator, date_trunc('month', encounter_start)::DATE AS month_start, count(*) AS n_cases,
       avg(abs(guess - duration_min)) AS mae, avg(guess - duration_min) AS bias_min,
       {sql.r2('duration_min', 'guess')} AS r2
FROM latest JOIN cases USING (case_id)
GROUP BY 1, 2
"""


def retrain_on_schedule(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    holdout: str = "newest",
    val_fraction: float = DEFAULT_VALIDATION_FRACTION,
    max_depth: int = ForestSettings.max_depth,
) -> DataFrame:
    """Maintain one duration model per half-year in ``root`` and score each encounter with the model active then."""
    events = inputs.read_procedures(spark, sf_dir)
    root = root or new_scratch_path(spark, "retraining")
    return retraining.retrain_half_yearly(
        events, root, holdout, val_fraction, ForestSettings(max_depth=max_depth)
    )


def forecast_running_cases(
    spark: SparkSession, sf_dir: str, root: str | None = None, models: str | None = None
) -> DataFrame:
    """Write next-procedure, wait and remaining-time forecasts for each running encounter under ``root``.

    Uses the latest models in ``models`` (default: ``<root>/models``). Models are trained only if none exist.
    """
    root = root or new_scratch_path(spark, "forecasts")
    events = inputs.events(spark, sf_dir)
    pathway_edges = read_table(spark, sf_dir, "pathway_edges")
    return forecasting.forecast_running_cases(
        events, pathway_edges, models or f"{root}/models", f"{root}/forecasts"
    )


def next_activity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each next procedure in the latest encounters from the preceding events."""
    return forecasts.forecast_next_activity(inputs.events(spark, sf_dir))


def wait_time_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the wait time after each procedure in the latest encounters."""
    return forecasts.forecast_waits(inputs.events(spark, sf_dir))


def remaining_time_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the remaining time after each procedure in the latest encounters."""
    return forecasts.forecast_remaining_time(inputs.events(spark, sf_dir))


def long_stay_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict which of the latest encounters will be long stays, after their first two procedures."""
    return forecasts.forecast_long_stays(inputs.events(spark, sf_dir))


def _build_journey_types(spark: SparkSession, sf_dir: str) -> JourneyTypes:
    events = inputs.read_procedures(spark, sf_dir)
    return JourneyTypes(events, Vocabulary.of_events(events))


def cluster_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster encounters into eight journey types so that each type can have its own process map."""
    return _build_journey_types(spark, sf_dir).cases()


def journey_type_process_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one process map per journey type, which is easier to read than a single map of all encounters."""
    labeled_events = _build_journey_types(spark, sf_dir).label(
        inputs.events(spark, sf_dir)
    )
    return dfg_performance(with_next_event(labeled_events), "cluster_id")
