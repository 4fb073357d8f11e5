"""Tests for rerunning stateful reports against the same state directory after new data arrives."""

from datetime import date, datetime

import pytest

from caseflow.jobs.recovery import MONTH_FIRST_FORMATS, RecoverableLog
from caseflow.models.registry import latest_model_path, read_model_card
from caseflow.queries import corrections, ingest, models, streams
from caseflow.sources import folders
from caseflow.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_log_rows,
    rows,
    write_tables,
)
from tests.test_corrections import stop
from tests.test_streaming import FileStreamSource

MINUTES_PER_DAY = 24 * 60


@pytest.mark.parametrize(
    "report, statement",
    [
        (corrections.refresh_case_summaries, corrections.SUMMARY_CHANGES_SQL),
        (corrections.refresh_process_map, corrections.EDGE_CHANGES_SQL),
    ],
    ids=["summaries", "map"],
)
def test_resumed_refresh_matches_full_recompute(
    spark, awkward, tmp_path, report, statement
):
    updates = awkward["journey_updates"]
    state_dir = str(tmp_path / "state")
    for received_updates in (updates[::2], updates):
        input_dir = write_tables(
            tmp_path,
            journey_log=awkward["journey_log"],
            journey_updates=received_updates,
        )
        assert_matches_sql(report(spark, input_dir, state_dir), statement, input_dir)


def test_identical_requests_get_same_prediction_after_log_changes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "procedure_requests")
    state_dir = str(tmp_path / "state")
    for request_id, minutes in enumerate((10, 1000)):
        write_tables(
            tmp_path,
            journey_log=[(seq, f"c{seq}", "a", at(0), at(minutes)) for seq in range(9)],
        )
        source.deliver([(request_id, at(0), ["a"])])
        streamed_df = streams.stream_score_requests(spark, source.folder, state_dir)
    for scored_df in (
        streamed_df,
        models.score_procedure_requests(
            spark, source.folder, models=f"{state_dir}/models"
        ),
    ):
        assert_same_rows(
            scored_df.select("request_id", "prediction_minutes"), [(0, 10.0), (1, 10.0)]
        )


def test_running_cases_are_forecast_with_saved_models_until_complete(spark, tmp_path):
    pathway_edges = [(1, "visit", "z", None, None)]
    state_dir = str(tmp_path / "state")

    def run_forecast(traces: dict):
        input_dir = write_tables(
            tmp_path, journey_log=make_log_rows(traces), pathway_edges=pathway_edges
        )
        return {
            row.case_id: row
            for row in models.forecast_running_cases(
                spark, input_dir, state_dir
            ).collect()
        }

    assert tuple(run_forecast({"early": "a", "lone": "z"})["early"]) == (
        "early",
        1,
        0,
        "a",
        None,
        None,
        0.0,
    )
    initial = run_forecast(
        {f"done {i}": "abz" for i in range(40)}
        | {"early": "a", "late": "ab", "odd": "?"}
    )
    assert {case: row.predicted_activity for case, row in initial.items()} == {
        "early": "b",
        "late": "z",
        "odd": "b",
    }
    assert [row.predicted_wait_min for row in initial.values()] == pytest.approx(
        [5.0] * 3
    )
    assert [
        initial[case].predicted_remaining_min for case in ("early", "late")
    ] == pytest.approx([20, 10], rel=0.02)
    resumed = run_forecast(
        {f"done {i}": "acz" for i in range(90)} | {"early": "a", "late": "abz"}
    )
    assert {case: row[-3:] for case, row in resumed.items()} == {
        "early": initial["early"][-3:]
    }


def test_scheduled_retraining_trains_once_per_half_year(spark, tmp_path):
    spring = [
        (f"spring {i}", "old" if i < 8 else "held out", i * MINUTES_PER_DAY, 30)
        for i in range(10)
    ]
    cases = [
        *spring,
        ("into july", "old", 122 * MINUTES_PER_DAY - 5, 5),
        ("july", "old", 122 * MINUTES_PER_DAY, 60),
    ]
    cases.append(("may", "x", 430 * MINUTES_PER_DAY, 7))
    log = [
        (seq, case, name, at(start), at(start + duration))
        for seq, (case, name, start, duration) in enumerate(cases)
    ]
    state_dir = str(tmp_path / "state")
    july_row = ("july", date(2021, 7, 1), 8, 1, 60.0, 30.0)

    assert_same_rows(
        models.retrain_on_schedule(
            spark, write_tables(tmp_path, journey_log=log[:-1]), state_dir
        ),
        [july_row],
    )
    first_model_path = latest_model_path(spark, f"{state_dir}/models/2021-07-01")
    card = read_model_card(spark, first_model_path)
    assert (card.vocabulary, card.n_trees, card.holdout, card.mae) == (
        ["old"],
        100,
        "newest",
        0.0,
    )

    resumed_df = models.retrain_on_schedule(
        spark, write_tables(tmp_path, journey_log=log), state_dir, max_depth=2
    )
    assert_same_rows(resumed_df, [july_row, ("may", date(2022, 1, 1), 9, 0, 7.0, 30.0)])
    assert (
        latest_model_path(spark, f"{state_dir}/models/2021-07-01") == first_model_path
    )


def test_recovery_moves_parseable_rows_to_log_exactly_once(
    spark, tmp_path, monkeypatch, caplog
):
    valid = "03/01/2021 00:05"
    raw_times = [
        (valid, "2021-03-01T00:01:00Z"),
        ("03/14/2021 02:30:15", valid),
        (valid, "2021.03.01 00:09"),
    ]
    malformed = [
        "3/1/2021 00:05",
        "02/30/2021 00:05",
        f"{valid} ",
        f"{valid}\n",
        "13/01/2021 00:05",
        "03/01/2021 24:00",
    ]
    raw_times += [(start, None) for start in (*malformed, None)]
    raw_rows = [
        (row_id, *times, None, "c", None, None, None)
        for row_id, times in enumerate(raw_times)
    ]
    input_dir = write_tables(
        tmp_path,
        raw_procedures=[*raw_rows, (99, valid, "never", None, "NA", None, "a", None)],
    )
    log = RecoverableLog(spark, str(tmp_path / "state"))
    state_dir = str(tmp_path / "state")

    log.ingest(read_table(spark, input_dir, "raw_procedures"))
    log.recover(layouts=[])
    assert "still empty: all 11 rows" in caplog.text
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(folders, "create_marker", stop)
        log.recover()

    quarantined = [
        (2, "bad_stop"),
        *((row_id, "bad_start") for row_id in range(3, 10)),
        (99, "missing_encounter"),
    ]
    expected = [
        (0, "recovered", "c", "UNKNOWN_ACTIVITY", at(5), at(1)),
        (
            1,
            "recovered",
            "c",
            "UNKNOWN_ACTIVITY",
            datetime(2021, 3, 14, 2, 30, 15),
            at(5),
        ),
        *((*row, None, None, None, None) for row in quarantined),
    ]
    for _ in range(2):
        assert_same_rows(
            ingest.recover_quarantined_rows(spark, input_dir, state_dir), expected
        )
    log.recover([*MONTH_FIRST_FORMATS, "yyyy.MM.dd HH:mm"])
    assert (
        sorted(rows(log.events().select("seq"))) == [(0,), (1,), (2,)]
        and log.quarantine().count() == 8
    )
