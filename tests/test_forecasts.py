"""Tests for models that score in-progress cases: held-out accuracy and no leakage from future events."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from caseflow.models.contexts import (
    fit_context_labels,
    fit_context_means,
    predict_label,
    predict_mean,
)
from caseflow.queries import models
from caseflow.queries import shared_sql as sql
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    group_events_by_case,
    rank_correlation,
    rows,
    run_sql,
    write_tables,
)

PREDICTION_COLUMNS = {
    models.next_activity_model: ("seq", "predicted_activity", "confidence"),
    models.wait_time_model: ("seq", "predicted_min"),
    models.remaining_time_model: ("seq", "predicted_min"),
    models.long_stay_classifier: ("case_id", "risk"),
}


def test_rare_and_unseen_contexts_back_off_to_coarser_contexts(spark):
    train_df = make_df(
        spark,
        [("a", "x", 9), ("a", None, 3), ("b", "x", 0)],
        "wide string, narrow string, y int",
    )
    test_df = make_df(
        spark, [("a", None), ("a", "new"), ("new", "x")], "wide string, narrow string"
    )
    context_cols = ["wide", "narrow"]
    means = predict_mean(
        fit_context_means(train_df, context_cols, col("y")),
        test_df,
        context_cols,
        prior_weight=1,
    )
    assert_same_rows(
        means,
        [("new", "x", 4.0), ("a", "new", (12 + 4) / 3), ("a", None, (3 + 16 / 3) / 2)],
    )
    labels = predict_label(
        fit_context_labels(train_df, context_cols, col("y"), min_support=1),
        test_df,
        context_cols,
    )
    assert_same_rows(
        labels, [("a", None, 3, 1.0), ("a", "new", 3, 0.5), ("new", "x", 0, 1 / 3)]
    )


def test_next_activity_model_beats_most_frequent_successor_baseline(
    spark, medium_tables
):
    predictions = models.next_activity_model(spark, medium_tables).toPandas()
    baseline = predictions.groupby("activity")["next_activity"].transform(
        lambda successors: successors.mode()[0]
    )
    accuracy = (
        predictions["predicted_activity"] == predictions["next_activity"]
    ).mean()
    assert accuracy > (baseline == predictions["next_activity"]).mean()
    assert predictions["confidence"].mean() == pytest.approx(accuracy, abs=0.05)


@pytest.mark.parametrize(
    "report, target, least",
    [
        (models.wait_time_model, "waiting_min", 0.35),
        (models.remaining_time_model, "remaining_min", 0.7),
    ],
)
def test_predicted_minutes_are_rank_correlated_with_actuals(
    spark, medium_tables, report, target, least
):
    predictions = report(spark, medium_tables).toPandas()
    assert (predictions["predicted_min"] >= 0).all() and np.isfinite(
        predictions["predicted_min"]
    ).all()
    assert rank_correlation(predictions, "predicted_min", target) > least


def test_long_stays_get_higher_risk_scores(spark, medium_tables):
    result = models.long_stay_classifier(spark, medium_tables)
    labels_sql = f"""
        WITH {sql.LOG}, {sql.TIME_SPLIT}
        SELECT case_id, duration_min,
               duration_min > (SELECT quantile_cont(duration_min, 0.9) FROM split_cases WHERE split = 'train')
        FROM split_cases WHERE split = 'validation'"""
    assert_same_rows(result.drop("risk"), run_sql(labels_sql, medium_tables))
    cases = result.toPandas()
    long_risks, other_risks = (
        cases["risk"][cases["is_long"] == label].to_numpy() for label in (True, False)
    )
    assert cases["risk"].between(0, 1).all()
    assert (np.sign(long_risks[:, None] - other_risks) + 1).mean() / 2 > 0.78


@pytest.mark.parametrize("report", PREDICTION_COLUMNS)
def test_future_events_do_not_leak_into_predictions(
    spark, awkward, awkward_folder, tmp_path, report
):
    before = report(spark, awkward_folder)
    cases = group_events_by_case(awkward["journey_log"])
    extended_case_ids = sorted(
        {
            case_id
            for (case_id,) in rows(before.select("case_id"))
            if len(cases[case_id]) >= 2
        }
    )
    future_events = [
        (
            -i,
            case_id,
            "surprise",
            *(cases[case_id][-1][0] + timedelta(days=days) for days in (1, 9)),
        )
        for i, case_id in enumerate(extended_case_ids, start=1)
    ]
    after = report(
        spark,
        write_tables(tmp_path, journey_log=awkward["journey_log"] + future_events),
    )
    expected = rows(before.select(*PREDICTION_COLUMNS[report]))
    keys = {row[0] for row in expected}
    assert extended_case_ids
    assert_same_rows(
        [
            row
            for row in rows(after.select(*PREDICTION_COLUMNS[report]))
            if row[0] in keys
        ],
        expected,
    )


def test_predicts_when_training_cases_have_no_transitions(spark, tmp_path):
    log = [
        (1, "old", "swab", at(0), at(1)),
        (2, "new", "x", at(5), at(6)),
        (3, "new", "y", at(8), at(9)),
    ]
    tables = write_tables(tmp_path, journey_log=log)
    assert [row[:5] for row in rows(models.next_activity_model(spark, tables))] == [
        (2, "new", "x", "y", "swab")
    ]
    assert rows(models.wait_time_model(spark, tables)) == [(2, "new", 2.0, 0.0)]


@pytest.mark.parametrize("report", [*PREDICTION_COLUMNS, models.cluster_cases])
def test_empty_log_returns_no_predictions(spark, empty_folder, report):
    assert rows(report(spark, empty_folder)) == []
