import csv
import random
from datetime import datetime, timezone

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from caseflow.__main__ import main
from caseflow.jobs.ingest import ExportLoader
from caseflow.operators.event_log import to_event_log
from caseflow.sources import csv_files, folders
from caseflow.sources.batch_store import DELETED, BatchStore
from caseflow.sources.csv_files import (
    list_export_files,
    read_arrivals,
    read_event_log,
    read_export_lines,
    read_raw_events,
    write_event_log,
)
from caseflow.sources.tables import (
    read_features,
    read_table,
    stream_table,
    write_output,
)
from tests import support
from tests.support import assert_same_rows, at, make_df, rows

LOG_HEADER = "case:concept:name,concept:name,start:timestamp,end:timestamp"


@pytest.mark.parametrize(
    "read", [read_raw_events, read_arrivals, read_event_log, read_features]
)
def test_missing_empty_or_partially_written_input_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path))
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00000").write_text(LOG_HEADER)
    with pytest.raises(FileNotFoundError, match="not written to its end"):
        read(spark, str(tmp_path))


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_table_error_includes_table_name(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="journey_log"):
        read(spark, str(tmp_path), "journey_log")


def test_export_columns_are_resolved_by_trimmed_header_in_any_order(spark, tmp_path):
    path = tmp_path / "my export 100%.csv"
    path.write_bytes(
        'DESCRIPTION ;a.b; STOP;START;ENCOUNTER\r\n" 2"" cut; deep";x;b;a;e1\r\n'.encode(
            "utf-8-sig"
        )
    )
    assert rows(read_raw_events(spark, str(path)).drop("row_id")) == [
        ("e1", "a", "b", ' 2" cut; deep')
    ]
    assert read_arrivals(spark, str(path)).columns == [
        "DESCRIPTION",
        "a.b",
        "stop_text",
        "start_text",
        "ENCOUNTER",
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text("START;ENCOUNTER;DESCRIPTION\n")
    with pytest.raises(ValueError, match="no column STOP"):
        read_raw_events(spark, str(tmp_path))


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("START;STOP;ENCOUNTER;DESCRIPTION\n1;2;e;d\n")
    (tmp_path / "b.csv").write_text("STOP;START;ENCOUNTER;DESCRIPTION\n2;1;e;d\n")
    with pytest.raises(Exception, match="header"):
        rows(read_raw_events(spark, str(tmp_path)))


@pytest.mark.parametrize("multiline", [True, False])
def test_row_ids_preserve_order_across_files_and_splits(spark, tmp_path, multiline):
    for name, encounter_ids in {
        "a": range(50),
        "b": range(50, 900),
        "c": range(900, 1000),
    }.items():
        lines = [
            "START;STOP;ENCOUNTER;DESCRIPTION",
            *(f"s;s;{i};d" for i in encounter_ids),
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    with support.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        ordered = rows(
            read_raw_events(spark, str(tmp_path), multiline=multiline)
            .orderBy("row_id")
            .select("encounter")
        )
    assert ordered == [(str(i),) for i in range(1000)]


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    line_counts = {"a b.csv": 700, "c.csv": 20}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, n_lines + 1)))
    with support.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        files = dict(rows(list_export_files(spark, str(tmp_path))))
        lines = rows(read_export_lines(spark, list(files)))
    assert len(lines) == 720 and all(str(line_id) == text for line_id, _, text in lines)
    assert {file_name for _, file_name, _ in lines} == set(files.values())


special_char_text = st.text(
    st.sampled_from(list('ab ,;"\\\n\r\t#é🧸') + ["\N{NO-BREAK SPACE}"]), max_size=6
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.tuples(special_char_text, special_char_text), min_size=40, max_size=60
    )
)
@example(
    texts=[
        ("", ""),
        ("NA", "null"),
        ("#1", "a\r\nb"),
        (" x ", '"'),
        ("\\", '\\"'),
        ("case:concept:name", "\n"),
    ]
)
def test_event_log_round_trips_through_csv(spark, tmp_path_factory, texts):
    events = [
        (case_id, name, at(i / 7), datetime(2021, 3, 14, 2, 30))
        for i, (case_id, name) in enumerate(texts)
    ]
    path = str(tmp_path_factory.mktemp("log"))
    write_event_log(
        make_df(
            spark, [(seq, *event) for seq, event in enumerate(events)], "journey_log"
        ),
        path,
    )
    assert_same_rows(read_event_log(spark, path, strict=True).drop("seq"), events)


def test_write_event_log_overwrites_with_header_and_sorted_rows(spark, tmp_path):
    log = [
        (4, "b", "5th", at(0), at(1)),
        (3, "a", "4th", at(1), at(2)),
        (2, "a", "3rd", at(0), at(9)),
    ]
    log += [(1, "a", "2nd", at(0), at(9)), (9, "a", "1st", at(0), at(1.5))]
    path = tmp_path / "log"
    write_event_log(make_df(spark, log[:1], "journey_log"), str(path))
    write_event_log(make_df(spark, log, "journey_log"), str(path))
    files = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(path.glob("part-*"))
    ]
    records = [record for _, *body in files for record in body]
    assert {",".join(header) for header, *_ in files} == {
        f"{LOG_HEADER},time:timestamp"
    }
    assert [record[1] for record in records] == ["1st", "2nd", "3rd", "4th", "5th"]
    assert records[0][2:] == [
        "2021-03-01 00:00:00+00:00",
        "2021-03-01 00:01:30+00:00",
        "2021-03-01 00:00:00+00:00",
    ]


def test_malformed_timestamps_are_dropped_or_raise_in_strict_mode(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(
        f"{LOG_HEADER}\ne1,a,2020-01-01T00:00:00Z,2020-01-01T01:00:00Z\ne1,b,later,\n"
    )
    expected = [("e1", "a", datetime(2020, 1, 1), datetime(2020, 1, 1, 1))]
    assert rows(read_event_log(spark, str(path)).drop("seq")) == expected
    with pytest.raises(Exception, match="Unreadable time: later"):
        rows(read_event_log(spark, str(path), strict=True))


def test_to_event_log_converts_arbitrary_schema(spark):
    record = (
        7,
        12,
        "x",
        datetime(2021, 3, 14, 2, 30, tzinfo=timezone.utc),
        "2021-03-14T03:30:00+01:00",
    )
    df = make_df(
        spark, [record], "id int, visit int, what string, began timestamp, ended string"
    )
    timestamp = datetime(2021, 3, 14, 2, 30)
    assert rows(to_event_log(df, "visit", "what", "began", "ended", "id")) == [
        (7, "12", "x", timestamp, timestamp)
    ]


def test_write_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_output(spark.range(1), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_output(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.fixture
def store(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    batches = [
        [(key, "a", False) for key in (1, 2, 3)],
        [(1, "b", False), (2, None, True)],
        [(1, "c", False)],
    ]
    for batch_id, records in zip((0, 9, 10), batches):
        with store.batch(batch_id) as write:
            write(
                "items",
                make_df(spark, records, f"key int, value string, {DELETED} boolean"),
            )
    return store


def test_store_supports_append_upsert_and_snapshot_reads(store):
    assert store.appended("items").count() == 6
    assert_same_rows(store.upserted("items", ["key"]), [(1, "c"), (3, "a")])
    assert_same_rows(
        store.upserted("items", ["key"], lambda df: df.filter(col("key") < 3)),
        [(1, "c")],
    )
    assert (
        store.snapshot("items").count(),
        store.snapshot("items", as_of=8).count(),
    ) == (1, 3)


def test_failed_batch_is_not_committed_and_can_be_retried(store):
    with pytest.raises(RuntimeError), store.batch(11) as write:
        write("items", store.appended("items"))
        raise RuntimeError("stopped")
    assert not store.has(11) and store.appended("items").count() == 6
    with store.batch(11) as write:
        write("items", store.snapshot("items"))
    assert store.appended("items").count() == 7
    with pytest.raises(ValueError, match="not newer"), store.batch(11):
        pass


def test_compaction_preserves_data_and_allows_later_upserts(store):
    store.compact("items", ["key"])
    assert store.appended("items").count() == 2
    with store.batch(11) as write:
        write("items", store.snapshot("items", as_of=9))
    assert_same_rows(store.upserted("items", ["key"]), [(1, "b"), (3, "a")])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_tasks_and_preserves_order(
    spark, tmp_path, ending
):
    rng = random.Random(7)
    tokens = ["a", "é", ";", '"', '";', ';"', "\n", "\n\n", " ", "\\", "line\n" * 3]
    records = [
        [f"e{i}", "s", "t", "".join(rng.choices(tokens, k=rng.randint(1, 6)))]
        for i in range(1500)
    ]
    records[700][3] = "a value that is longer than several blocks;\n" * 300
    path = tmp_path / "export.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, delimiter=";", lineterminator=ending).writerows(
            [csv_files.EXPORT_HEADERS.values(), *records]
        )
        file.write(f'{ending}e;s;t;a 5" needle{ending}e;;"";last')
    expected = [
        *map(tuple, records),
        ("e", "s", "t", 'a 5" needle'),
        ("e", None, "", "last"),
    ]

    unsplit_df = read_raw_events(spark, str(path))
    assert rows(unsplit_df.orderBy("row_id").drop("row_id")) == expected
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with support.settings(spark, split_conf):
        split_df = read_raw_events(spark, str(path))
        arrivals_df = read_arrivals(spark, str(path))
    assert rows(split_df.orderBy("row_id").drop("row_id")) == expected
    assert split_df.select("row_id.block").distinct().count() > 8
    assert_same_rows(arrivals_df, expected)


def test_rejects_large_files_with_mismatched_headers(spark, tmp_path):
    for name, header in {"a.csv": "START;STOP", "b.csv": "STOP;START"}.items():
        (tmp_path / name).write_text(f"{header}\n" + "x;y\n" * 200)
    split_conf = {"spark.sql.files.maxPartitionBytes": "300"}
    with support.settings(spark, split_conf), pytest.raises(
        ValueError, match="headers"
    ):
        read_arrivals(spark, str(tmp_path))


def test_cli_accepts_custom_time_format_and_warns_on_mismatch(spark, tmp_path, caplog):
    (tmp_path / "data/raw").mkdir(parents=True)
    line = "c;03/01/2021 00:05;03/01/2021 00:09;a"
    (tmp_path / "data/raw/a.csv").write_text(
        f"ENCOUNTER;START;STOP;DESCRIPTION\n{line}\n"
    )
    command = ["model", str(tmp_path), "--mode", "ingest", "--no-multiline"]
    assert main(command, spark) == 0 and "is the time format right" in caplog.text
    assert main([*command, "--time-format", "MM/dd/yyyy HH:mm"], spark) == 0
    assert rows(
        read_event_log(spark, str(tmp_path / "data/event_log")).drop("seq")
    ) == [("c", "a", at(5), at(9))]
    assert (
        main(["dashboard", str(tmp_path), "--time-format", "MM/dd/yyyy HH:mm"], spark)
        == 0
    )


def test_load_folder_ingests_all_files_in_batches(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "abc":
        line = f"{name};2021-03-01T00:00:00Z;2021-03-01T00:05:00Z;x"
        (tmp_path / f"in/{name}.csv").write_text(
            f"ENCOUNTER;START;STOP;DESCRIPTION\n{line}\n"
        )
    loader = ExportLoader(spark, str(tmp_path / "state"))
    loader.load_folder(str(tmp_path / "in"), files_per_load=2)
    assert sorted(rows(loader.events().select("case_id"))) == [("a",), ("b",), ("c",)]
    assert loader.store.next_batch_id() == 2


def test_finds_latest_batch_without_listing_all_commit_markers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "MARKERS_PER_PAGE", 10)
    store = BatchStore(spark, str(tmp_path))
    for batch_id in range(125):
        with store.batch(batch_id):
            pass
    assert [store.has(batch_id) for batch_id in (0, 9, 10, 99, 100, 124, 125)] == [
        True
    ] * 6 + [False]
    assert [
        version.number
        for version in folders.VersionStore(spark, f"{tmp_path}/batches").published()
    ] == [*range(125)]

    original_list_names = folders.list_names
    listings = []

    def spy_list_names(*args):
        listings.append(original_list_names(*args))
        return listings[-1]

    monkeypatch.setattr(folders, "list_names", spy_list_names)
    assert store.next_batch_id() == 125
    assert sum(map(len, listings)) < 30
