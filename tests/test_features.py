from datetime import datetime

import pytest
from pyspark.sql.functions import col

from caseflow.jobs.training import build_features, build_features_from_csv
from caseflow.operators.activities import (
    activity_counts,
    filter_activities,
    top_activities,
)
from caseflow.operators.cases import summarize_cases
from caseflow.operators.features import (
    Vocabulary,
    build_activity_matrix,
    build_case_features,
    join_features,
    pack_counts,
)
from caseflow.operators.splits import split_by_time
from caseflow.sources.tables import read_features
from tests.support import assert_same_rows, at, make_df, make_log_df, rows


def test_activity_matrix_counts_events_and_fills_missing_with_zero(spark):
    log = make_log_df(spark, {"one": ["swab", "swab", "scan"], "two": ["scan"]})
    matrix = build_activity_matrix(log, Vocabulary.of_events(log, top_k=2))
    assert matrix.columns == ["case_id", "proc_count__scan", "proc_count__swab"]
    assert_same_rows(matrix, [("one", 1, 2), ("two", 1, 0)])


def test_builds_features_from_csv_log(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        "concept:name,case:concept:name,start:timestamp,end:timestamp\n"
        "scan,one,2020-02-01T00:00:00Z,2020-02-01T01:00:00Z\n"
        " swab ,one,2020-02-01T01:15:00Z,2020-02-01T02:15:00Z\n"
        "swab,two,2020-02-02T03:00:00Z,2020-02-02T04:00:00Z\n"
        "swab,two,unreadable,2020-02-02T09:00:00Z\n"
    )
    features = build_features_from_csv(
        spark, str(tmp_path / "log.csv"), str(tmp_path / "features")
    )
    assert_same_rows(
        features,
        [
            (
                "one",
                datetime(2020, 2, 1, 0),
                datetime(2020, 2, 1, 2, 15),
                2,
                135.0,
                2.25,
                1,
                1,
            ),
            (
                "two",
                datetime(2020, 2, 2, 3),
                datetime(2020, 2, 2, 4),
                1,
                60.0,
                1.0,
                0,
                1,
            ),
        ],
    )


def test_joined_and_fused_features_keep_cases_without_top_activities(spark):
    log = make_log_df(spark, {"one": "ccba", "two": "z"})
    filtered_log = filter_activities(log, top_activities(activity_counts(log), k=2))
    joined = join_features(
        summarize_cases(log),
        build_activity_matrix(filtered_log, Vocabulary.of_events(filtered_log)),
    )
    fused = build_case_features(log, top_k=2)
    assert (
        Vocabulary.of_features(joined)
        == Vocabulary.of_features(fused)
        == Vocabulary(("a", "c"))
    )
    assert_same_rows(joined, fused)
    assert dict(rows(pack_counts(fused).select("case_id", "proc_counts"))) == {
        "one": [1, 2],
        "two": [0, 0],
    }


def test_colliding_activity_names_get_distinct_columns_and_round_trip(spark, tmp_path):
    names = [
        "",
        "ECG",
        "ecg",
        "ecg__2",
        "i.v.",
        "i_v_",
        "i`v`",
        "x" * 500,
        "x" * 501,
        "血圧",
        "血液",
    ]
    log = make_log_df(
        spark,
        {
            "one": [
                name for count, name in enumerate(names, start=1) for _ in range(count)
            ]
        },
    )
    build_features(log, str(tmp_path))
    stored = read_features(spark, str(tmp_path))
    assert Vocabulary.of_features(stored).activities == tuple(names)
    assert rows(pack_counts(stored).select("proc_counts")) == [
        (list(range(1, len(names) + 1)),)
    ]


@pytest.mark.parametrize(
    "starts, fraction, validating",
    [
        ([1, 2, 3, 4], 0.25, [4]),
        ([1, 2, 3, 3, 4, 5], 0.5, [3, 3, 4, 5]),
        ([1], 0.2, [1]),
    ],
)
def test_time_split_holds_out_latest_cases_and_keeps_ties_together(
    spark, starts, fraction, validating
):
    cases = make_df(
        spark,
        [(start, at(start)) for start in starts],
        "minute int, encounter_start timestamp_ntz",
    )
    validation_df = split_by_time(cases, val_fraction=fraction).filter(
        col("split") == "validation"
    )
    assert sorted(minute for minute, *_ in rows(validation_df)) == validating
