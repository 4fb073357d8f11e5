"""Forecasts for in-progress encounters: next activity, waiting time, remaining time and long-stay risk.

Features use only data available at the time of each event. A ``Forecaster`` can be saved and applied to any event
log; the ``forecast_`` functions backtest the same models by training on older cases and predicting the newest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, floor, lit, log, min_by, row_number, when

from caseflow.functions.calendar import DAY_HOURS, SATURDAY, time_of_day
from caseflow.functions.columns import ColumnOrName, as_column, coalesce_zero
from caseflow.functions.times import log_minutes, minutes_between
from caseflow.models.contexts import (
    fit_context_labels,
    fit_context_means,
    predict_label,
    predict_mean,
)
from caseflow.models.registry import latest_model_path
from caseflow.operators.cases import get_positive_duration_cases
from caseflow.operators.event_log import EVENT_ORDER
from caseflow.operators.histories import build_history_features
from caseflow.operators.splits import (
    is_training_row,
    is_validation_row,
    split_by_time,
    find_time_cutoff,
    with_split,
)
from caseflow.plans.lineage import materialize
from caseflow.plans.quantiles import build_cumulative_histogram, quantile
from caseflow.sources.folders import VersionStore

_STEP_CONTEXT = ["activity", "case_age", "prev_activity", "is_repeat"]
_WAIT_CONTEXT = ["activity", "case_age", "is_day", "is_weekend", "pace"]
_REMAINING_CONTEXT = ["activity", "case_age", "stage", "prev_activity", "is_day"]


def _log_bucket(value: ColumnOrName, base: float) -> Column:
    """Bucket a non-negative value on a log scale: 0 below ``base - 1``, then one bucket per factor of ``base``."""
    return floor(log(float(base), as_column(value) + 1))


def build_context_features(events: DataFrame) -> DataFrame:
    """Extend ``build_history_features`` with the bucketed and boolean features used as context columns."""
    features = {
        "case_age": _log_bucket("step_no", 16),
        "stage": _log_bucket("step_no", 2),
        "pace": _log_bucket("prev_wait_min", 4),
        "is_day": col("start_hour").between(*DAY_HOURS),
        "is_weekend": col("weekday_no") >= SATURDAY,
        "is_repeat": col("n_same_before") > 0,
    }
    return build_history_features(events).withColumns(features)


class Forecaster(NamedTuple):
    """Model tables that predict an event's next activity, waiting time and remaining case time."""

    next_step: DataFrame
    wait: DataFrame
    remaining_time: DataFrame

    @classmethod
    def learn(cls, features: DataFrame) -> Forecaster:
        """Fit a forecaster on the ``build_context_features`` output for completed cases."""
        next_activity = col("next_activity")
        return cls(
            fit_context_labels(
                features.filter(next_activity.isNotNull()), _STEP_CONTEXT, next_activity
            ),
            fit_context_means(features, _WAIT_CONTEXT, log_minutes("waiting_min")),
            fit_context_means(
                features, _REMAINING_CONTEXT, log_minutes("remaining_min")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Forecaster:
        """Load the latest complete version from ``model_dir``."""
        path = latest_model_path(spark, model_dir)
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))

    def save(self, model_dir: str) -> Forecaster:
        """Write a new version to ``model_dir`` and return the reloaded forecaster."""
        versions = VersionStore(self.wait.sparkSession, model_dir)
        with versions.writing(versions.next_number()) as path:
            for name, table in self._asdict().items():
                table.write.parquet(f"{path}/{name}")
        return self.load(versions.spark, model_dir)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_activity``, ``predicted_wait_min`` and ``predicted_remaining_min``."""
        minutes = expm1("estimate")
        df = predict_label(self.next_step, features, _STEP_CONTEXT)
        df = df.withColumnRenamed("estimate", "predicted_activity")
        df = (
            predict_mean(self.wait, df, _WAIT_CONTEXT)
            .withColumn("predicted_wait_min", minutes)
            .drop("estimate")
        )
        df = predict_mean(self.remaining_time, df, _REMAINING_CONTEXT)
        return df.withColumn("predicted_remaining_min", minutes).drop("estimate")


def _split_histories(events: DataFrame, context: list[str], target: str) -> DataFrame:
    """Return each event's ``context`` and ``target``, split into training and validation by case start time."""
    features = build_context_features(events)
    features = materialize(
        features.select(
            "seq", "case_id", "encounter_start", "step_no", *context, target
        )
    )
    return with_split(
        features,
        col("encounter_start")
        >= find_time_cutoff(features.filter(col("step_no") == 1)),
    )


def forecast_next_activity(events: DataFrame) -> DataFrame:
    """Return the ``predicted_activity`` and its ``confidence`` for each validation event that has a successor."""
    df = _split_histories(events, _STEP_CONTEXT, "next_activity")
    has_next = col("next_activity").isNotNull()
    train_df = df.filter(is_training_row() & has_next)
    label = col("next_activity")
    if train_df.isEmpty():
        # No training case has a second event, so fall back to using each event's own activity as the label.
        train_df = df.filter(is_training_row())
        label = col("activity")
    labels = fit_context_labels(train_df, _STEP_CONTEXT, label)
    predictions = predict_label(
        labels, df.filter(is_validation_row() & has_next), _STEP_CONTEXT
    )
    return predictions.filter(col("estimate").isNotNull()).select(
        "seq",
        "case_id",
        "activity",
        "next_activity",
        col("estimate").alias("predicted_activity"),
        "confidence",
    )


def _forecast_minutes(events: DataFrame, context: list[str], target: str) -> DataFrame:
    """Forecast ``target`` minutes, averaging on the log scale so that a few months-long stays do not dominate."""
    df = _split_histories(events, context, target)
    labeled_df = df.filter(col(target).isNotNull())
    means = fit_context_means(
        labeled_df.filter(is_training_row()), context, log_minutes(target)
    )
    predictions = predict_mean(means, labeled_df.filter(is_validation_row()), context)
    return predictions.select(
        "seq",
        "case_id",
        target,
        coalesce_zero(expm1("estimate")).alias("predicted_min"),
    )


def forecast_waits(events: DataFrame) -> DataFrame:
    """Return the actual ``waiting_min`` and the ``predicted_min`` for each validation event that has a successor."""
    return _forecast_minutes(events, _WAIT_CONTEXT, "waiting_min")


def forecast_remaining_time(events: DataFrame) -> DataFrame:
    """Return the case's actual ``remaining_min`` and the ``predicted_min`` for each validation event."""
    return _forecast_minutes(events, _REMAINING_CONTEXT, "remaining_min")


def _early_case_features(events: DataFrame) -> DataFrame:
    """Build features from the first two events of each case. Spark drops later events before the shuffle."""
    step_no = row_number().over(Window.partitionBy("case_id").orderBy(*EVENT_ORDER))
    first_events = events.withColumn("step_no", step_no).filter(col("step_no") <= 2)
    return first_events.groupBy("case_id").agg(
        min_by("activity", "step_no").alias("first_activity"),
        F.max(when(col("step_no") == 2, col("activity"))).alias("second_activity"),
        _log_bucket(minutes_between(F.min("start_ts"), F.max("start_ts")), 4).alias(
            "pace"
        ),
        time_of_day(F.min("start_ts")).alias("time_of_day"),
    )


def forecast_long_stays(events: DataFrame, percentile: float = 0.9) -> DataFrame:
    """Predict each validation case's ``risk``, after two events, of exceeding the training duration ``percentile``."""
    cases = split_by_time(
        materialize(
            get_positive_duration_cases(events).join(
                _early_case_features(events), "case_id"
            )
        )
    )
    threshold = (
        build_cumulative_histogram(cases.filter(is_training_row()), [], "duration_min")
        .agg(quantile(percentile))
        .first()[0]
    )
    cases = cases.withColumn(
        "is_long", col("duration_min") > lit(threshold).cast("double")
    )
    context = ["first_activity", "second_activity", "pace", "time_of_day"]
    risks = fit_context_means(cases.filter(is_training_row()), context, col("is_long"))
    predictions = predict_mean(risks, cases.filter(is_validation_row()), context)
    return predictions.select(
        "case_id", "duration_min", "is_long", col("estimate").alias("risk")
    ).dropna()
