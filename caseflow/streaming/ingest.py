"""Streaming ingestion and cleaning of raw export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.operators.cleaning import clean_events, get_rejected_rows
from caseflow.sources.batch_store import TableWriter
from caseflow.streaming.live_table import LiveTable


class LiveLog(LiveTable):
    """Routes each raw row to exactly one of two tables: the event log or the quarantine."""

    growing_tables = {"log": None, "quarantine": None}

    def update(self, batch_df: DataFrame, write: TableWriter) -> None:
        write("log", clean_events(batch_df))
        write("quarantine", get_rejected_rows(batch_df))

    def read(self) -> DataFrame:
        return self.store.appended("log")

    def quarantine(self) -> DataFrame:
        """Return the rejected raw rows, unchanged, with their rejection ``reasons``."""
        return self.store.appended("quarantine")
