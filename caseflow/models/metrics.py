"""Evaluation metrics for duration predictions from models, constant baselines and staff estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
)

from caseflow.functions.calendar import month_start
from caseflow.functions.columns import ColumnOrName, as_column
from caseflow.operators.splits import is_training_row, is_validation_row
from caseflow.plans.quantiles import build_cumulative_histogram, quantile, weighted_mean


def mae(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(as_column(predicted) - as_column(actual)))


def r2(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for 1 - SSE/SST. For constant ``actual``, it is 1 for a perfect fit, else 0."""
    mse = avg(F.pow(as_column(predicted) - as_column(actual), 2))
    r_squared = 1 - try_divide(mse, var_pop(actual))
    return when(F.min(actual) < F.max(actual), r_squared).otherwise(
        (mse == 0).cast("double")
    )


def regression_metrics(
    predictions: DataFrame, actual: str, predicted: str = "prediction_min"
) -> DataFrame:
    """Return a single row with ``mae`` and ``r2``; both are null for empty input."""
    return predictions.agg(
        mae(actual, predicted).alias("mae"), r2(actual, predicted).alias("r2")
    )


def constant_baselines(cases: DataFrame) -> DataFrame:
    """Compute validation metrics for baselines that predict the mean or median training ``duration_min``."""
    clamped_mean = least(greatest(weighted_mean(), F.min("value")), F.max("value"))
    baseline_structs = (
        struct(
            lit(name).alias("baseline"),
            constant.alias("prediction_min"),
            F.sum("n").alias("n_train"),
        )
        for name, constant in (("mean", clamped_mean), ("median", quantile(0.5)))
    )
    baselines = build_cumulative_histogram(
        cases.filter(is_training_row()), [], "duration_min"
    ).agg(array(*baseline_structs))
    return (
        cases.filter(is_validation_row())
        .withColumn("baselines", baselines.scalar())
        .select("duration_min", inline("baselines"))
        .filter(col("n_train") > 0)
        .groupBy("baseline", "prediction_min", "n_train")
        .agg(
            count("*").alias("n_validation"),
            mae("duration_min", "prediction_min").alias("mae"),
            r2("duration_min", "prediction_min").alias("r2"),
        )
    )


def score_estimates(estimates: DataFrame, cases: DataFrame) -> DataFrame:
    """Evaluate each estimator's latest valid estimate per case, grouped by the month the case started."""
    estimate = col("estimate_minutes")
    recency_window = Window.partitionBy("case_id", "estimator").orderBy(
        desc("issued_ts"), desc("estimate_id")
    )
    valid_df = estimates.filter((estimate >= 0) & (estimate < float("inf")))
    latest_df = valid_df.withColumn(
        "recency", row_number().over(recency_window)
    ).filter(col("recency") == 1)
    return (
        latest_df.join(cases, "case_id")
        .groupBy("estimator", month_start("encounter_start").alias("month_start"))
        .agg(
            count("*").alias("n_cases"),
            mae("duration_min", estimate).alias("mae"),
            avg(estimate - col("duration_min")).alias("bias_min"),
            r2("duration_min", estimate).alias("r2"),
        )
    )
