"""End-to-end tests of ingest, discovery and the dashboard on a small export, with hand-computed expected results."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode

from caseflow.__main__ import main
from caseflow.jobs import discovery as discovery_job
from caseflow.jobs import stages
from caseflow.jobs.dashboard import Dashboard
from caseflow.jobs.ingest import ExportLoader, audit_export, ingest_export
from caseflow.jobs.layout import ProjectLayout
from caseflow.operators import cases, waiting
from caseflow.operators.activities import group_events
from caseflow.operators.cleaning import clean_events
from caseflow.operators.event_log import with_next_event
from caseflow.plans.lineage import materialize
from caseflow.sources import folders
from caseflow.sources.csv_files import read_event_log, read_raw_events
from tests.support import assert_same_rows, make_df, rows

# Synthetic procedure records, including a missing description, an invalid timestamp and a missing encounter ID.
EXPORT_CSV = """\
START;STOP;ENCOUNTER;DESCRIPTION
2024-01-15T05:59:00Z;2024-01-15T06:10:00Z;c2;  Ultrasound scan for fetal viability
2024-01-15T06:40:20Z;2024-01-15T07:30:00Z;c2;Chest X-ray
2024-01-15T07:00:00Z;2024-01-15T07:05:00Z;c2;
2024-01-06T18:00:00Z;2024-01-06T18:20:00Z;c1;Hemodialysis
2024-01-06T18:00:00Z;2024-01-06T18:00:00Z;c1;PHQ-9
2024-01-09T10:00:00Z;2024-01-09T09:50:00Z;c3;Shivering check
junk;2024-01-09T10:00:00Z;c4;ECG
2024-01-09T11:00:00Z;2024-01-09T11:30:00Z;;ECG
"""

MENTAL = "mental/behavioral health"
RENAL = "renal/dialysis"
FETAL = "pregnancy & fetal care"
IMAGING = "imaging tests"


def deliver(
    layout: ProjectLayout, content: str, file_name: str = "export.csv"
) -> ProjectLayout:
    Path(layout.raw_export).mkdir(parents=True, exist_ok=True)
    Path(layout.raw_export, file_name).write_text(content)
    return layout


@pytest.fixture
def project(tmp_path) -> ProjectLayout:
    return deliver(ProjectLayout(str(tmp_path)), EXPORT_CSV)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    layout = deliver(ProjectLayout(str(tmp_path_factory.mktemp("project"))), EXPORT_CSV)
    return materialize(read_raw_events(spark, layout.raw_export))


@pytest.fixture(scope="module")
def steps(raw):
    return materialize(with_next_event(group_events(clean_events(raw))))


def stop(*_):
    raise RuntimeError("stopped")


@pytest.mark.parametrize(
    "first_cases, expected", [(None, "c1 c1 c2 c2 c2 c3"), (1, "c2 c2 c2")]
)
def test_ingest_keeps_complete_rows_and_limits_cases_in_file_order(
    spark, project, first_cases, expected
):
    ingest_export(spark, project.raw_export, project.event_log, first_cases)
    case_ids = read_event_log(spark, project.event_log).orderBy("seq").select("case_id")
    assert [case_id for (case_id,) in rows(case_ids)] == expected.split()


def test_dropped_rows_are_quarantined_unchanged(spark, raw, tmp_path):
    report = audit_export(raw.withColumn("row_id", col("row_id.row")), str(tmp_path))
    assert dict(rows(report.select("issue", "n_rows")))["dropped"] == 2
    quarantined = spark.read.parquet(str(tmp_path)).select(
        "encounter", "start_text", "reasons"
    )
    expected = [
        ("c4", "junk", ["bad_start"]),
        (None, "2024-01-09T11:00:00Z", ["missing_encounter"]),
    ]
    assert_same_rows(quarantined, expected)


def test_case_sizes_and_summaries(raw):
    events = clean_events(raw)
    assert_same_rows(
        cases.count_events_per_case(cases.filter_case_size(events)),
        [("c1", 2), ("c2", 3)],
    )
    assert_same_rows(
        cases.summarize_cases(events).select("case_id", cases.DURATION_COLUMN),
        [("c1", 20.0), ("c2", 91.0)],
    )


def test_wait_summary_includes_empty_segments(steps):
    summary = waiting.wait_summary(
        waiting.compute_segment_wait_distribution(steps)
    ).filter(col("dimension") == "time_of_day")
    assert_same_rows(
        summary.drop("dimension"), [("night", 1, *[30.33] * 4), ("day", 0, *[None] * 4)]
    )


def test_supports_custom_holiday_calendar(spark, steps):
    calendar = make_df(spark, [(date(2024, 1, 6),)] * 2, "holiday_date date")
    day_types = waiting.build_waiting_transitions(steps, calendar).select(
        "case_id", "day_type"
    )
    assert_same_rows(
        day_types, [("c1", "holiday"), ("c2", "weekday"), ("c2", "weekday")]
    )


def test_filter_positive_drops_nan_null_and_non_positive_values(spark):
    df = make_df(
        spark, [(float("nan"),), (None,), (0.0,), (-1.0,), (0.01,)], "minutes double"
    )
    assert rows(waiting.filter_positive(df, "minutes")) == [(0.01,)]


def test_dashboard_filters(spark, project):
    dashboard = Dashboard.from_export(spark, project.raw_export)
    monday_mean_min = (11 + 49 + 2 / 3 + 5) / 3
    assert rows(dashboard.total()) == [(7,)]
    assert rows(dashboard.total("night", "2024 - Week 01")) == [(0,)]
    assert rows(dashboard.weeks("night")) == [
        ("2024 - Week 00", 2),
        ("2024 - Week 02", 1),
    ]
    weekday_means = rows(dashboard.by_weekday().select("day_name", "mean_min"))
    assert weekday_means == [
        ("Monday", pytest.approx(monday_mean_min)),
        ("Tuesday", 15.0),
        ("Saturday", 10.0),
    ]
    daily_stats = dashboard.by_day("day", "2024 - Week 01")
    assert rows(daily_stats.select("day_label", "total_events")) == [
        ("Tuesday, 09-01", 2)
    ]
    assert rows(dashboard.by_hour("night")) == [
        (5, 1, 11.0, False),
        (18, 2, 10.0, False),
    ]
    with pytest.raises(ValueError, match="time of day"):
        dashboard.total("evening")


def test_dashboard_command_fails_without_valid_timestamps(spark, project, capsys):
    deliver(project, "START;STOP\nsoon;later\n")
    assert main(["dashboard", project.root], spark) == 1
    assert "has a valid START and STOP" in capsys.readouterr().err


def test_discovery_reruns_only_stale_or_incomplete_stages(spark, project, monkeypatch):
    def run_discovery(**options) -> list[str]:
        return stages.reproduce_discovery(spark, project.root, **options)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(discovery_job, "write_transitions", stop)
        run_discovery()
    assert run_discovery() == ["discovery"]
    assert run_discovery() == []

    part_files = sorted(Path(project.report(discovery_job.TRANSITIONS)).glob("part-*"))
    report = [
        record
        for part_file in part_files
        for record in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert ",".join(report[0]) == (
        "case:concept:name,concept:name,next_activity,start:timestamp,end:timestamp,next_start,"
        "raw_gap_min,waiting_min,date,is_holiday,is_weekend,day_type"
    )
    assert [record["concept:name"] for record in report] == [MENTAL, FETAL, IMAGING]
    assert [list(record.values())[5:] for record in report] == [
        [
            "2024-01-06 18:00:00+00:00",
            "0.0",
            "0.0",
            "2024-01-06",
            "False",
            "True",
            "weekend",
        ],
        [
            "2024-01-15 06:40:20+00:00",
            "30.33",
            "30.33",
            "2024-01-15",
            "True",
            "False",
            "holiday",
        ],
        [
            "2024-01-15 07:00:00+00:00",
            "-30.0",
            "0.0",
            "2024-01-15",
            "True",
            "False",
            "holiday",
        ],
    ]

    assert run_discovery(force=True) == ["ingest", "discovery"]
    deliver(project, EXPORT_CSV.replace(";c1;", ";c9;"), "more.csv")
    assert run_discovery() == ["ingest", "discovery"]
    edges = spark.read.parquet(project.report(discovery_job.EDGE_TIMES))
    assert rows(edges.filter(col("activity") == MENTAL).select("n")) == [(2,)]


def test_export_files_are_loaded_exactly_once_after_failure(
    spark, project, tmp_path, monkeypatch
):
    # Deliberately malformed synthetic files.
    timestamps = "2024-01-09 10:00:00;2024-01-09 09:00:00"
    deliver(
        project,
        f'ENCOUNTER;DESCRIPTION;STOP;START\nc5;"a;""b""";{timestamps}\nc5;2" cut;{timestamps}\nc5;short\n',
        "b.csv",
    )
    deliver(
        project, f"ENCOUNTER;DESCRIPTION;FINISH;START\nc6;x;{timestamps}\n", "c.csv"
    )
    loader = ExportLoader(spark, str(tmp_path / "store"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(folders, "create_marker", stop)
        loader.load_folder(project.raw_export)
    loader.load_folder(project.raw_export)
    loader.load_folder(project.raw_export)
    assert loader.events().count() == 7

    long_remark = '"{}"'.format('x"";' * 20_000)
    header = "ENCOUNTER;DESCRIPTION;STOP;START;REMARK"
    lines = [
        (name, text)
        for name in ("b.csv", "d.csv")
        for text in (header, f"c7;NA;{timestamps};{long_remark}")
    ]
    loader.load(
        make_df(
            spark,
            [(line_id, *line) for line_id, line in enumerate(lines)],
            "export_lines",
        )
    )
    new_events = (
        loader.events()
        .filter(col("file_name") != "export.csv")
        .select("file_name", "case_id", "activity")
    )
    assert_same_rows(
        new_events, [("b.csv", "c5", 'a;"b"'), ("d.csv", "c7", "UNKNOWN_ACTIVITY")]
    )
    assert rows(loader.rejected_files()) == [("c.csv", "header lacks STOP")]
    reasons = sorted(
        reason for (reason,) in rows(loader.rejected_lines().select(explode("reasons")))
    )
    assert reasons == [
        "bad_header",
        "bad_quoting",
        "bad_start",
        "missing_encounter",
        "wrong_field_count",
    ]


def test_report_command_writes_parquet_output(spark, small_tables, tmp_path):
    assert (
        main(
            [
                "report",
                "features.top_activities",
                small_tables,
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 50
    with pytest.raises(SystemExit):
        main(["report", "features.no_such_report", small_tables], spark)
