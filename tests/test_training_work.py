"""Test that every report trains on one row per distinct feature vector, and that those rows cover all training cases."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from caseflow.jobs import stages
from caseflow.jobs.layout import ProjectLayout
from caseflow.models import duration
from caseflow.queries import models, streams
from tests.support import assert_same_rows, at, rows, write_tables

# Synthetic encounters: 400 in March (the latest 20% is 80 cases) and two in the next half-year.
ACTIVITY_DURATIONS = [("swab", 10), ("surgery", 1000)]
START_MINUTES = [*range(400), 300_000, 300_001]
LOG_ROWS = [
    (seq, f"case {seq}", name, at(start), at(start + minutes))
    for seq, (start, (name, minutes)) in enumerate(
        zip(START_MINUTES, ACTIVITY_DURATIONS * 201)
    )
]


@pytest.fixture(scope="module")
def two_kinds(spark, tmp_path_factory) -> str:
    requests = [(minutes, at(0), [name]) for name, minutes in ACTIVITY_DURATIONS]
    return write_tables(
        tmp_path_factory.mktemp("two-kinds"),
        journey_log=LOG_ROWS,
        procedure_requests=requests,
    )


@pytest.fixture
def walked(monkeypatch) -> list[tuple]:
    """Record (grouped row count, training case count) for each forest that is trained."""
    training_sizes = []
    original_grow_trees = duration.grow_trees

    def spy_grow_trees(grouped_df, **kwargs):
        training_sizes.extend(rows(grouped_df.agg(count("*"), F.sum(size("labels")))))
        return original_grow_trees(grouped_df, **kwargs)

    monkeypatch.setattr(duration, "grow_trees", spy_grow_trees)
    return training_sizes


def test_batch_scoring_trains_on_grouped_cases(spark, two_kinds, walked):
    scored_df = models.score_procedure_requests(spark, two_kinds)
    assert_same_rows(
        scored_df.select("request_id", "prediction_minutes"),
        [(10, 10.0), (1000, 1000.0)],
    )
    assert walked == [(2, 402)]


def test_stream_scoring_trains_on_grouped_cases(spark, two_kinds, walked):
    scored_df = streams.stream_score_requests(spark, two_kinds)
    assert_same_rows(
        scored_df.select("request_id", "prediction_minutes"),
        [(10, 10.0), (1000, 1000.0)],
    )
    assert walked == [(2, 402)]


def test_tuning_trains_one_forest_for_six_trials(spark, two_kinds, walked):
    trials_df = (
        models.tune_duration_model(spark, two_kinds)
        .groupBy("n_trees", "max_depth")
        .count()
    )
    assert_same_rows(
        trials_df,
        [(n_trees, depth, 81) for n_trees in (20, 100) for depth in (5, 10, 15)],
    )
    assert walked == [(2, 321)]


def test_feature_importance_trains_on_grouped_cases(spark, two_kinds, walked):
    holdout_counts = dict(
        rows(
            models.duration_feature_importance(spark, two_kinds).select(
                "activity", "n_cases"
            )
        )
    )
    assert walked == [(2, 402 - holdout_counts["swab"] - holdout_counts["surgery"])]


def test_evaluation_trains_on_grouped_cases(spark, two_kinds, walked):
    assert_same_rows(
        models.evaluate_duration_model(spark, two_kinds).select("error_min"),
        [(0.0,)] * 81,
    )
    assert walked == [(2, 321)]


def test_evaluation_does_not_rematerialize_stored_features(
    spark, two_kinds, walked, monkeypatch
):
    materialized = []
    original_materialize = duration.materialize
    monkeypatch.setattr(
        duration,
        "materialize",
        lambda df: materialized.append(df.columns) or original_materialize(df),
    )
    assert_same_rows(
        models.evaluate_duration_model(spark, two_kinds).select("error_min"),
        [(0.0,)] * 81,
    )
    assert (walked, materialized) == ([(2, 321)], [])


def test_training_uses_grouped_cases(spark, two_kinds, walked):
    scored_pdf = models.train_duration_model(spark, two_kinds).toPandas()
    assert list(scored_pdf["prediction_min"]) == pytest.approx(
        list(scored_pdf["duration_min"])
    )
    assert walked == [(2, (scored_pdf["split"] == "train").sum())]


def test_retraining_uses_grouped_cases(spark, two_kinds, walked):
    scored_df = models.retrain_on_schedule(spark, two_kinds)
    assert_same_rows(
        scored_df.select("n_train", "prediction_min"), [(320, 10.0), (320, 1000.0)]
    )
    assert walked == [(2, 320)]


def test_full_pipeline_trains_on_grouped_cases(spark, tmp_path, walked):
    export_dir = Path(ProjectLayout(str(tmp_path)).raw_export)
    export_dir.mkdir(parents=True)
    lines = [
        f"{case_id};{name};{start};{end}" for _, case_id, name, start, end in LOG_ROWS
    ]
    (export_dir / "export.csv").write_text(
        "\n".join(["ENCOUNTER;DESCRIPTION;START;STOP", *lines])
    )
    scored_pdf = stages.run_model_stages(spark, str(tmp_path)).predictions().toPandas()
    assert list(scored_pdf["prediction_min"]) == pytest.approx(
        list(scored_pdf["duration_min"])
    )
    assert walked == [(2, (scored_pdf["split"] == "train").sum())]
