"""Ingestion of raw exports into event logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat, lit, size

from caseflow.operators.cleaning import (
    clean_events,
    get_rejected_rows,
    select_first_n_cases,
    build_quality_report,
)
from caseflow.operators.event_log import EVENT_COLUMNS
from caseflow.operators.export_lines import parse_file_headers, parse_lines
from caseflow.plans.lineage import materialize, scratch_tables
from caseflow.sources.batch_store import BatchStore
from caseflow.sources.csv_files import (
    list_export_files,
    read_export_lines,
    read_raw_events,
    write_event_log,
)
from caseflow.sources.tables import write_output

logger = logging.getLogger(__name__)

FILES_PER_LOAD = 10_000


@scratch_tables()
def ingest_export(
    spark: SparkSession,
    export_path: str,
    log_path: str,
    first_cases: int | None = None,
    multiline: bool = True,
    time_format: str | None = None,
) -> None:
    """Clean a raw CSV export and overwrite the sorted CSV log.

    ``first_cases`` optionally limits the log to the first N cases. ``multiline`` allows line breaks within values.
    ``time_format`` is a Spark datetime pattern for exports with non-ISO timestamps.
    """
    raw = read_raw_events(spark, export_path, multiline=multiline)
    # Sorting samples its input before the shuffle, so materialize to avoid parsing the CSV twice.
    events = materialize(clean_events(raw, time_format))
    if events.isEmpty() and not raw.isEmpty():
        logger.warning(
            "No row of %s has an encounter and two readable times; is the time format right?",
            export_path,
        )
    write_event_log(
        events if first_cases is None else select_first_n_cases(events, first_cases),
        log_path,
    )


def audit_export(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine the raw rows that cleaning rejects, with their rejection reasons, and return the quality report."""
    write_output(get_rejected_rows(raw), quarantine_path)
    return build_quality_report(raw)


class ExportLoader:
    """Loads export files with differing headers into one log, processing each file exactly once.

    Each load commits its events, rejected lines and file list atomically, so an interrupted run never leaves
    a file partially loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root)

    def load_folder(self, folder: str, files_per_load: int = FILES_PER_LOAD) -> None:
        """Load new files from ``folder`` in batches of ``files_per_load``, without opening already processed files."""
        spark = self.store.spark
        files = list_export_files(spark, folder)
        last_path = ""
        while (
            batch := self._unseen(files.filter(col("path") > last_path))
            .orderBy("path")
            .head(files_per_load)
        ):
            with scratch_tables():
                self.load(read_export_lines(spark, [file.path for file in batch]))
            last_path = batch[-1].path

    @scratch_tables()
    def load(self, lines: DataFrame) -> None:
        """Load ``lines``, skipping files that have already been processed."""
        headers = self._unseen(parse_file_headers(lines))
        with self.store.batch(self.store.next_batch_id()) as write:
            parsed = materialize(parse_lines(lines, write("files", headers)))
            is_accepted = size("reasons") == 0
            write(
                "events",
                parsed.filter(is_accepted).select(
                    "line_id", "file_name", *EVENT_COLUMNS
                ),
            )
            write(
                "quarantine",
                parsed.filter(~is_accepted).select(
                    "line_id", "file_name", "line_text", "reasons"
                ),
            )

    def events(self) -> DataFrame:
        """Return the accepted events from all loads."""
        return self.store.appended("events")

    def rejected_lines(self) -> DataFrame:
        """Return the quarantined raw data lines with their rejection ``reasons``."""
        return self.store.appended("quarantine")

    def rejected_files(self) -> DataFrame:
        """Return the files whose header is missing required columns, with the ``reason``."""
        reason = concat(lit("header lacks "), array_join("absent", ", "))
        return (
            self.store.appended("files")
            .filter(size("absent") > 0)
            .select("file_name", reason.alias("reason"))
        )

    def _unseen(self, files: DataFrame) -> DataFrame:
        return (
            files
            if self.store.is_empty()
            else files.join(self.store.appended("files"), "file_name", "left_anti")
        )
