"""Test that streaming jobs match the batch result after each input file, regardless of arrival order or failures."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caseflow.__main__ import main
from caseflow.models.duration import (
    ForestSettings,
    fit_duration_model,
    score_procedures,
)
from caseflow.models.registry import save_model
from caseflow.operators.features import build_case_features
from caseflow.queries import inputs, streams
from caseflow.sources import folders, period_table
from caseflow.sources.batch_store import DELETED, BatchStore
from caseflow.sources.period_table import TimePartitionedTable
from caseflow.sources.tables import SCHEMAS, read_table, stream_table
from caseflow.streaming.alerts import StallAlerts
from caseflow.streaming.boards import CaseSummaryTable, HourlyMetricsTable
from caseflow.streaming.episodes import EpisodeTable
from caseflow.streaming.ingest import LiveLog
from caseflow.streaming.process_map import LiveProcessMap
from caseflow.streaming.scoring import RequestScorer
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    rows,
    write_tables,
)

JOBS = {
    LiveLog: ("raw_procedures", streams.CLEAN_EVENTS_SQL),
    HourlyMetricsTable: ("raw_procedures", streams.HOURLY_FIGURES_SQL),
    CaseSummaryTable: ("journey_log", streams.CASE_BOARD_SQL),
    LiveProcessMap: ("journey_log", streams.EDGE_WAITS_SQL),
    EpisodeTable: ("journey_log", streams.EPISODES_SQL),
    StallAlerts: ("journey_log", streams.STALL_ALERTS_SQL),
}


class FileStreamSource:
    """A streaming test source that receives Parquet files one at a time."""

    def __init__(self, spark, folder, table: str):
        self.spark = spark
        self.folder = str(folder)
        self.table = table
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()

    def deliver(self, records):
        """Write the records to a new Parquet file and return a streaming DataFrame over all files."""
        file_name = f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(records, SCHEMAS[self.table]), self.files / file_name
        )
        return stream_table(self.spark, self.folder, self.table, bytes_per_batch=1)


def run_with_injected_failure(
    job, stream_df, monkeypatch, after_publishing: bool
) -> None:
    original_create_marker = folders.create_marker

    def fail_on_commit(*args):
        if after_publishing:
            original_create_marker(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "create_marker", fail_on_commit)
        job.catch_up(stream_df)


@pytest.mark.parametrize("kind", JOBS)
def test_stream_matches_batch_after_late_data_failures_and_compaction(
    spark, awkward, tmp_path, monkeypatch, kind
):
    table, statement = JOBS[kind]
    source = FileStreamSource(spark, tmp_path, table)
    pathway_df = read_table(
        spark,
        write_tables(tmp_path, pathway_edges=awkward["pathway_edges"]),
        "pathway_edges",
    )
    job = kind(
        spark, str(tmp_path / "job"), *([pathway_df] if kind is StallAlerts else [])
    )
    records = awkward[table]

    assert_matches_sql(
        job.catch_up(source.deliver(records[400:])), statement, source.folder
    )
    committed_rows = rows(job.read())
    stream_df = source.deliver(records[12:400])
    run_with_injected_failure(job, stream_df, monkeypatch, after_publishing=False)
    assert_same_rows(job.read(), committed_rows)
    run_with_injected_failure(job, stream_df, monkeypatch, after_publishing=True)
    job.compact()
    assert_matches_sql(
        job.catch_up(source.deliver(records[:12])), statement, source.folder
    )


def test_report_resumes_from_existing_state_directory(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "journey_log")
    state_dir = str(tmp_path / "job")
    source.deliver([(1, "c", "a", at(0), at(5))])
    assert rows(streams.stream_process_map(spark, source.folder, state_dir)) == []
    source.deliver([(2, "c", "b", at(8), at(9))])
    assert (
        main(
            [
                "report",
                "streams.stream_process_map",
                source.folder,
                "--state",
                state_dir,
            ],
            spark,
        )
        == 0
    )
    job = LiveProcessMap(spark, state_dir)
    assert (
        rows(job.read()) == [("a", "b", 1, 1, 3.0)] and job.store.next_batch_id() == 2
    )


def test_every_input_row_is_logged_or_quarantined(
    spark, awkward, awkward_folder, tmp_path
):
    job = LiveLog(spark, str(tmp_path))
    valid_df = job.catch_up(
        stream_table(spark, awkward_folder, "raw_procedures")
    ).select("seq")
    assert_same_rows(
        valid_df.union(job.quarantine().select("row_id")),
        [row[:1] for row in awkward["raw_procedures"]],
    )
    assert job.quarantine().filter("size(reasons) = 0").isEmpty()


def test_late_event_merges_two_episodes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "journey_log")
    job = EpisodeTable(spark, str(tmp_path / "job"))
    initial_events = [
        (1, "c", "a", at(0), at(10)),
        (2, "c", "a", at(140), at(150)),
        (3, "c", "a", at(211), at(200)),
    ]
    assert job.catch_up(source.deliver(initial_events)).count() == 3
    merged_df = job.catch_up(source.deliver([(4, "c", "a", at(70), at(80))]))
    assert_same_rows(merged_df, [("c", at(0), at(150), 3), ("c", at(211), at(211), 1)])


def test_alert_is_raised_on_event_time_then_resolved_then_retracted(spark, tmp_path):
    pathway_df = make_df(
        spark, [(1, "visit", "going home", None, None)], "pathway_edges"
    )
    source = FileStreamSource(spark, tmp_path, "journey_log")
    job = StallAlerts(spark, str(tmp_path / "job"), pathway_df)

    def get_alerts_after(*records) -> list[tuple[int, str, datetime | None]]:
        return rows(
            job.catch_up(source.deliver(records)).select("seq", "status", "resumed_ts")
        )

    assert (
        get_alerts_after(
            (1, "waiting", "triage", at(0), at(10)),
            (2, "other", "going home", at(70), at(70)),
        )
        == []
    )
    assert get_alerts_after((3, "another", "going home", at(500), at(501))) == [
        (1, "open", None)
    ]
    assert get_alerts_after((4, "waiting", "going home", at(90), at(95))) == [
        (1, "resumed", at(90))
    ]
    assert get_alerts_after((5, "waiting", "doctor", at(70), at(80))) == []


def test_requests_are_scored_exactly_once_despite_late_retries(
    spark, awkward, awkward_folder, tmp_path, monkeypatch
):
    model = fit_duration_model(
        build_case_features(inputs.read_procedures(spark, awkward_folder)),
        ForestSettings(5, 4),
    )
    save_model(spark, model, str(tmp_path / "models"))
    source = FileStreamSource(spark, tmp_path, "procedure_requests")
    requests = awkward["procedure_requests"]
    job = RequestScorer(spark, str(tmp_path / "job"), str(tmp_path / "models"))
    run_with_injected_failure(
        job, source.deliver(requests[:30]), monkeypatch, after_publishing=True
    )
    source.deliver([])
    scored_df = job.catch_up(source.deliver(requests[20:]))
    assert_same_rows(
        scored_df,
        score_procedures(
            model, make_df(spark, requests, "procedure_requests").distinct()
        ),
    )


@pytest.mark.parametrize("kind", [LiveProcessMap, EpisodeTable])
def test_micro_batch_scan_size_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, kind
):
    source = FileStreamSource(spark, tmp_path, "journey_log")
    job = kind(spark, str(tmp_path / "job"), period_days=1)
    original_read = TimePartitionedTable.read
    scan_sizes = []

    def spy_read(table, periods=None, *args):
        if periods is not None:
            periods = list(periods)
            scanned_df = original_read(table, periods)
            scan_sizes.append((len(scanned_df.inputFiles()), scanned_df.count()))
        return original_read(table, periods, *args)

    def make_events(day: int, minute: int = 600) -> list[tuple]:
        start = day * 24 * 60 + minute
        cases = enumerate(["endless", f"day {day}"])
        return [
            (start + i, case, f"step {day % 3}", at(start), at(start + 5))
            for i, case in cases
        ]

    monkeypatch.setattr(TimePartitionedTable, "read", spy_read)
    for days in (range(3), [3], range(4, 20), [20], range(21, 30), [30]):
        job.catch_up(
            source.deliver([event for day in days for event in make_events(day)])
        )
    result_df = job.catch_up(
        source.deliver(make_events(5, minute=620) + make_events(31))
    )
    assert_matches_sql(result_df, JOBS[kind][1], source.folder)
    assert scan_sizes[:-1] == [(1, 2)] * 5 and scan_sizes[-1] <= (4, 8)


def test_next_batch_compacts_fragmented_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(period_table, "MAX_FOLDERS", 2)
    store = BatchStore(spark, str(tmp_path))
    table, expected = TimePartitionedTable(store, "rows", "time", key=["key"]), {}
    for batch_id, changes in enumerate(
        [
            {"a": 1, "b": 1, "c": 1},
            {"a": 2, "b": None},
            {"c": None, "d": 3},
            {"b": 4},
            {},
        ]
    ):
        records = [(key, at(0), value, value is None) for key, value in changes.items()]
        with store.batch(batch_id) as write:
            table.add(
                make_df(
                    spark,
                    records,
                    f"key string, time timestamp_ntz, value int, {DELETED} boolean",
                ),
                write,
            )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read().select("key", "value"), expected.items())
        assert len(table.read().inputFiles()) <= 2


def test_episode_can_span_multiple_time_partitions(spark, tmp_path):
    day = 24 * 60
    source = FileStreamSource(spark, tmp_path, "journey_log")
    job = EpisodeTable(spark, str(tmp_path / "job"), period_days=1)
    for seq, (start, end) in enumerate(
        [(0, 10), (20, 5 * day), (5 * day + 60, 5 * day + 70), (-30, -20)]
    ):
        episodes_df = job.catch_up(
            source.deliver([(seq, "c", "a", at(start), at(end))])
        )
    assert rows(episodes_df) == [("c", at(-30), at(5 * day + 70), 4)]
