"""Retrain the duration model every six months and score each case with the version active at its start."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    lit,
    month,
    trunc,
    when,
)

from caseflow.jobs.training import ModelEvaluation
from caseflow.models.duration import ForestSettings, TrainingSet
from caseflow.models.registry import (
    has_model,
    latest_model_path,
    load_model,
    read_model_card,
    save_model,
)
from caseflow.operators.cases import DURATION_COLUMN, get_positive_duration_cases
from caseflow.operators.features import Vocabulary, build_case_features
from caseflow.operators.splits import (
    DEFAULT_VALIDATION_FRACTION,
    HOLDOUT_STRATEGIES,
    is_training_row,
)
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize, scratch_tables
from caseflow.sources.tables import write_output

_PREDICTION_SCHEMA = "case_id string, version_date date, n_train bigint, known_count bigint, duration_min double, prediction_min double"


def half_year_start(timestamp_col: str) -> Column:
    """Return the most recent 1 January or 1 July on or before a timestamp."""
    day = col(timestamp_col).cast("date")
    return add_months(trunc(day, "year"), when(month(day) > 6, 6).otherwise(0))


@scratch_tables()
def retrain_half_yearly(
    events: DataFrame,
    root: str,
    holdout: str = "newest",
    val_fraction: float = DEFAULT_VALIDATION_FRACTION,
    settings: ForestSettings = ForestSettings(),
    parallelism: int = 2,
) -> DataFrame:
    """Train the model versions missing from ``root``, overwrite its predictions table and return it as stored.

    Each version and its vocabulary are fitted on cases that ended before the version date, excluding the validation
    split chosen by ``holdout`` (see ``HOLDOUT_STRATEGIES``). Cases whose version has no training data are not scored.
    """
    spark = events.sparkSession
    cases = materialize(
        get_positive_duration_cases(events).withColumn(
            "version_date", half_year_start("encounter_start")
        )
    )

    def train_and_score(version_date: date) -> list[DataFrame]:
        models = f"{root}/models/{version_date}"
        cutoff = lit(version_date).cast("timestamp_ntz")
        # Events fall within their case's time range, so the cutoff filter can be pushed down ahead of any join.
        events_before = events.filter(col("end_ts") < cutoff)
        events_after = events.filter(col("start_ts") >= cutoff)
        if not has_model(spark, models):
            completed_cases = cases.filter(col("encounter_end") < cutoff)
            _train_version(
                events_before, completed_cases, models, holdout, val_fraction, settings
            )
        if not has_model(spark, models):
            return []
        return [
            materialize(
                _score_cases(
                    _filter_events_by_cases(
                        events_after, cases.filter(col("version_date") == version_date)
                    ),
                    models,
                    version_date,
                )
            )
        ]

    # Run versions concurrently because a single fit leaves the executors idle between tree levels.
    with ThreadPoolExecutor(parallelism) as pool:
        version_dates = sorted(
            cases.select("version_date").distinct().collect(), reverse=True
        )
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(train_and_score), day)
            for (day,) in version_dates
        ]
        prediction_dfs = [df for future in futures for df in future.result()]
    empty_df = spark.createDataFrame([], _PREDICTION_SCHEMA).limit(0)
    return write_output(
        reduce(DataFrame.union, prediction_dfs, empty_df), f"{root}/predictions"
    )


def _filter_events_by_cases(events: DataFrame, cases: DataFrame) -> DataFrame:
    return join_lookup(events, cases.select("case_id"), ["case_id"], "left_semi")


@scratch_tables()
def _train_version(
    events: DataFrame,
    ended: DataFrame,
    models: str,
    holdout: str,
    val_fraction: float,
    settings: ForestSettings,
) -> None:
    splits = HOLDOUT_STRATEGIES[holdout](ended, val_fraction=val_fraction).select(
        "case_id", "split"
    )
    if splits.filter(is_training_row()).isEmpty():
        return
    vocabulary = Vocabulary.of_events(
        _filter_events_by_cases(events, splits.filter(is_training_row()))
    )
    features = materialize(
        build_case_features(events, vocabulary=vocabulary).join(splits, "case_id")
    )
    training_set = TrainingSet(features.filter(is_training_row()))
    evaluation = ModelEvaluation.of(training_set.fit(settings), features)
    metadata = {
        "holdout": holdout,
        "val_fraction": val_fraction,
        "n_train": training_set.n_cases,
        **evaluation.metrics,
    }
    save_model(events.sparkSession, evaluation.model, models, **metadata)


def _score_cases(events: DataFrame, models: str, version_date: date) -> DataFrame:
    spark = events.sparkSession
    path = latest_model_path(spark, models)
    model = load_model(spark, path)
    counts = array(lit(0), *model.vocabulary.columns)
    return model.predict(
        build_case_features(events, vocabulary=model.vocabulary)
    ).select(
        "case_id",
        lit(version_date),
        lit(read_model_card(spark, path).n_train),
        aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x),
        DURATION_COLUMN,
        "prediction_min",
    )
