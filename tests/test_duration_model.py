import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from caseflow.__main__ import main
from caseflow.jobs import stages, training
from caseflow.jobs.layout import ProjectLayout
from caseflow.models.duration import (
    ForestSettings,
    NoTrainingDataError,
    feature_columns,
    fit_duration_model,
)
from caseflow.models.metrics import regression_metrics
from caseflow.models.registry import load_latest_model, save_model
from caseflow.operators.cases import DURATION_COLUMN
from caseflow.operators.features import build_case_features
from caseflow.queries import models, streams
from caseflow.sources import folders
from caseflow.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_log_df,
    rank_correlation,
    rows,
    write_tables,
)

SMALL_FOREST = ForestSettings(n_trees=5, max_depth=4)
ACTIVITY_MINUTES = {"surgery": 240, "scan": 40, "swab": 2}


@pytest.fixture(scope="module")
def learnable_log() -> list[tuple]:
    """Generate a synthetic event log where each encounter's duration is the sum of fixed procedure times."""
    rng, events = random.Random(4), []
    for case_index in range(200):
        start_minute = 1000 * case_index
        for name in [
            "swab",
            *(name for name in ACTIVITY_MINUTES for _ in range(rng.randrange(3))),
        ]:
            events.append(
                (
                    f"case {case_index}",
                    name,
                    at(start_minute),
                    at(start_minute + ACTIVITY_MINUTES[name]),
                )
            )
            start_minute += ACTIVITY_MINUTES[name]
    return [(seq, *event) for seq, event in enumerate(events)]


@pytest.fixture(scope="module")
def learnable(spark, learnable_log, tmp_path_factory) -> str:
    procedure_lists = [
        None,
        [],
        ["swab", None, "surgery"],
        [" surgery\t", "swab"],
        ["Surgery", "swab"],
        ["swab"] * 5000,
    ]
    requests = [
        (request_id, at(0), names) for request_id, names in enumerate(procedure_lists)
    ] * 2
    return write_tables(
        tmp_path_factory.mktemp("learnable"),
        journey_log=learnable_log,
        procedure_requests=requests,
    )


def test_predicts_separable_groups_of_identical_cases_accurately(spark):
    stays = [("swab", 10), ("surgery", 1000)] * 1000
    log = [
        (seq, f"case {seq}", name, at(0), at(minutes))
        for seq, (name, minutes) in enumerate(stays)
    ]
    features = build_case_features(make_df(spark, log, "journey_log"))
    predictions = dict(
        rows(
            fit_duration_model(features)
            .predict(features)
            .select(DURATION_COLUMN, "prediction_min")
        )
    )
    assert predictions == pytest.approx({10: 10, 1000: 1000}, rel=0.01)


def assert_metrics_match_predictions(predictions) -> None:
    errors = predictions["prediction_min"] - predictions["duration_min"]
    assert predictions["mae"].unique() == pytest.approx([errors.abs().mean()])
    assert predictions["r2"].unique() == pytest.approx(
        [1 - (errors**2).mean() / predictions["duration_min"].var(ddof=0)]
    )


@pytest.mark.parametrize(
    "scored, expected",
    [
        ([(10, 10), (20, 10)], (5.0, -1.0)),
        ([(0.1, 0.1)] * 3, (0.0, 1.0)),
        ([(7, 7), (7, 9)], (1.0, 0.0)),
        ([], (None, None)),
    ],
)
def test_regression_metrics(spark, scored, expected):
    predictions = make_df(spark, scored, "actual double, prediction_min double")
    assert rows(regression_metrics(predictions, "actual")) == [expected]


def test_total_hours_is_excluded_from_features_by_default(spark):
    features = build_case_features(make_log_df(spark, {"one": "ab"}))
    assert feature_columns(features) == [
        "event_count",
        "proc_count__a",
        "proc_count__b",
    ]
    assert "total_hours" in feature_columns(features, with_total_hours=True)


def test_loads_latest_committed_model_with_identical_predictions(
    spark, tmp_path, monkeypatch
):
    features = make_df(
        spark,
        [(10, 1), (20, 0), (30, 1)],
        f"{DURATION_COLUMN} double, proc_count__a bigint",
    )
    old_model, new_model = (
        fit_duration_model(features.limit(n_rows), SMALL_FOREST) for n_rows in (1, 3)
    )
    with pytest.raises(FileNotFoundError, match="no saved model"):
        load_latest_model(spark, str(tmp_path))
    save_model(spark, old_model, str(tmp_path))
    assert Path(save_model(spark, new_model, str(tmp_path), mae=1.0)).parent == tmp_path
    monkeypatch.setattr(folders, "create_marker", lambda *_: None)
    save_model(spark, old_model, str(tmp_path))

    loaded_model = load_latest_model(spark, str(tmp_path))
    assert loaded_model.vocabulary.activities == ("a",)
    assert (
        rows(loaded_model.predict(features))
        == rows(new_model.predict(features))
        != rows(old_model.predict(features))
    )
    assert all(
        10 <= prediction <= 30
        for *_, prediction in rows(loaded_model.predict(features))
    )
    with pytest.raises(ValueError, match="none is left to evaluate"):
        training.evaluate(spark, "unused", str(tmp_path), "unused")
    with pytest.raises(NoTrainingDataError):
        fit_duration_model(features.limit(0))


def test_trained_model_ranks_validation_cases_and_beats_mean_baseline(
    spark, medium_tables
):
    cases = models.train_duration_model(spark, medium_tables).toPandas()
    train_cases = cases[cases["split"] == "train"]
    validation_cases = cases[cases["split"] == "validation"]
    assert_metrics_match_predictions(validation_cases)
    assert (
        cases["prediction_min"]
        .between(train_cases["duration_min"].min(), train_cases["duration_min"].max())
        .all()
    )
    assert rank_correlation(validation_cases, "prediction_min", "duration_min") > 0.7
    assert (
        cases["mae"][0]
        < (validation_cases["duration_min"] - train_cases["duration_min"].mean())
        .abs()
        .mean()
    )


def test_evaluation_uses_latest_20_percent_of_cases(spark, learnable):
    validation_cases = models.evaluate_duration_model(spark, learnable).toPandas()
    assert set(validation_cases["case_id"]) == {
        f"case {case_index}" for case_index in range(160, 200)
    }
    assert (
        validation_cases["error_min"]
        == validation_cases["prediction_min"] - validation_cases["duration_min"]
    ).all()
    assert_metrics_match_predictions(validation_cases)
    assert validation_cases["r2"][0] > 0.95


def test_evaluation_rejects_vocabulary_mismatch(spark, learnable, tmp_path):
    layout = ProjectLayout(str(tmp_path))
    log = read_table(spark, learnable, "journey_log")
    training.build_features(log, layout.features)
    training.train(spark, layout.features, layout.models, settings=SMALL_FOREST)
    training.build_features(log, layout.features, top_k=2)
    with pytest.raises(ValueError, match="counts other procedures"):
        training.evaluate(
            spark, layout.features, layout.models, layout.report("metrics")
        )


def test_tuning_records_every_trial_and_saves_best_model(spark, learnable, tmp_path):
    layout = ProjectLayout(str(tmp_path))
    training.build_features(
        read_table(spark, learnable, "journey_log"), layout.features
    )
    grid = [ForestSettings(n_trees=5, max_depth=depth) for depth in (1, 12, 13)]
    predictions = training.tune(
        spark, layout.features, layout.models, layout.report("trials"), grid
    )
    trials = spark.read.parquet(layout.report("trials"))
    assert dict(rows(trials.select("max_depth", "is_best"))) == {
        1: False,
        12: True,
        13: False,
    }
    mae_by_depth = predictions.groupBy("max_depth").agg(
        avg(F.abs(col("prediction_min") - col("duration_min")))
    )
    assert_same_rows(mae_by_depth, trials.select("max_depth", "mae"))
    evaluation = training.evaluate(
        spark, layout.features, layout.models, layout.report("metrics")
    )
    assert evaluation.model.forest.getMaxDepth() == 12
    assert_same_rows(
        [(evaluation.metrics["mae"],)], trials.where("is_best").select("mae")
    )


def test_tuning_report_covers_parameter_grid_and_flags_lowest_mae(spark, learnable):
    trials = models.tune_duration_model(spark, learnable).toPandas()
    cases_per_trial = trials.groupby(["n_trees", "max_depth"])["case_id"].nunique()
    assert cases_per_trial.to_dict() == {
        (n_trees, depth): 40 for n_trees in (20, 100) for depth in (5, 10, 15)
    }
    assert list(trials["mae"][trials["is_best"]]) == [trials["mae"].min()] * 40


def test_scoring_deduplicates_requests_and_ignores_procedure_order_and_padding(
    spark, learnable
):
    scored_requests = sorted(rows(models.score_procedure_requests(spark, learnable)))
    assert [row[1:3] for row in scored_requests] == [
        (0, 0),
        (0, 0),
        (2, 2),
        (2, 2),
        (2, 1),
        (5000, 5000),
    ]
    predictions = [row[3] for row in scored_requests]
    assert predictions[0] == predictions[1] and predictions[2] == predictions[
        3
    ] == pytest.approx(242, abs=30)
    assert 2 <= predictions[4] < 60
    stream_result = streams.stream_score_requests(spark, learnable).drop("requested_ts")
    assert_same_rows(
        stream_result,
        [
            (request_id, n, prediction)
            for request_id, n, _, prediction in scored_requests
        ],
    )


def test_feature_importance_ranks_longest_procedures_first(spark, learnable):
    importances = (
        models.duration_feature_importance(spark, learnable)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert list(importances["activity"]) == ["surgery", "scan", "swab"]
    assert importances["importance"].sum() == pytest.approx(1)
    assert 240 <= importances["mean_effect_min"].iloc[0] <= 480


@pytest.mark.parametrize(
    "report", [models.evaluate_duration_model, models.tune_duration_model]
)
def test_report_is_empty_without_training_cases(spark, tmp_path, report):
    assert (
        rows(
            report(
                spark,
                write_tables(tmp_path, journey_log=[(1, "only", "swab", at(0), at(5))]),
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "report", [models.train_duration_model, models.duration_feature_importance]
)
def test_report_is_empty_for_empty_input(spark, empty_folder, report):
    assert rows(report(spark, empty_folder)) == []


def test_stages_run_individually_or_end_to_end_and_report_missing_inputs(
    spark, learnable_log, learnable, tmp_path
):
    layout = ProjectLayout(str(tmp_path))
    required_inputs = {
        "ingest": "raw export",
        "features": "event log",
        "train": "feature table",
        "evaluate": "saved model",
    }
    for stage, missing_input in required_inputs.items():
        with pytest.raises(FileNotFoundError, match=f"no {missing_input}"):
            stages.run_model_stages(spark, layout.root, stage)

    lines = [
        f"{case_id};{name};{start};{end}"
        for _, case_id, name, start, end in learnable_log
    ]
    Path(layout.raw_export).mkdir(parents=True)
    Path(layout.raw_export, "export.csv").write_text(
        "\n".join(["ENCOUNTER;DESCRIPTION;START;STOP", *lines])
    )
    *_, staged_evaluation = (
        stages.run_model_stages(spark, layout.root, stage)
        for stage in stages.MODEL_STAGES
    )
    staged_predictions = rows(staged_evaluation.predictions())
    pipeline_evaluation = stages.run_model_stages(spark, layout.root)
    assert_same_rows(pipeline_evaluation.predictions(), staged_predictions)
    saved_metrics = spark.read.parquet(
        layout.report(stages.MODEL_METRICS_REPORT)
    ).first()
    assert (saved_metrics.mae, saved_metrics.r2) == pytest.approx(
        (pipeline_evaluation.metrics["mae"], pipeline_evaluation.metrics["r2"])
    )

    assert (
        main(
            [
                "score",
                layout.root,
                f"{learnable}/procedure_requests.parquet",
                layout.report("answers"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(layout.report("answers")).count() == 6
