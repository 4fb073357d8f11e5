"""Recover quarantined export rows by reparsing their timestamps with additional formats."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from caseflow.functions.times import parse_exact_format
from caseflow.operators.cleaning import (
    clean_events,
    drop_reasons,
    get_rejected_rows,
    parse_raw,
)
from caseflow.operators.event_log import EVENT_COLUMNS
from caseflow.plans.lineage import materialize, scratch_tables
from caseflow.sources.batch_store import BatchStore

logger = logging.getLogger(__name__)

MONTH_FIRST_FORMATS = ("MM/dd/yyyy HH:mm", "MM/dd/yyyy HH:mm:ss")


class RecoverableLog:
    """An event log and its quarantine table, updated atomically so every raw row is in exactly one of them."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root)

    def ingest(self, raw_df: DataFrame) -> None:
        """Split raw rows into the log and quarantine using the default timestamp formats. No-op if the log exists."""
        if self.store.is_empty():
            with self.store.batch(0) as write:
                write(
                    "log", clean_events(raw_df).withColumn("is_recovered", lit(False))
                )
                write("quarantine", get_rejected_rows(raw_df))

    @scratch_tables()
    def recover(self, layouts: Sequence[str] = MONTH_FIRST_FORMATS) -> None:
        """Reparse quarantined rows with the timestamp formats in ``layouts`` and move the valid ones to the log.

        Rows are appended without scanning or rewriting the existing log.
        """
        raw_df = self.quarantine().drop("reasons")
        timestamp_cols = {
            name: coalesce(
                name,
                *(parse_exact_format(text_col, time_format) for time_format in layouts),
            )
            for name, text_col in (("start_ts", "start_text"), ("end_ts", "stop_text"))
        }
        parsed_df = materialize(
            parse_raw(raw_df)
            .withColumns(timestamp_cols)
            .withColumn("reasons", drop_reasons())
        )
        is_valid = size("reasons") == 0
        with self.store.batch(self.store.next_batch_id()) as write:
            events = parsed_df.filter(is_valid).select(
                col("row_id").alias("seq"), *EVENT_COLUMNS
            )
            write("log", events.withColumn("is_recovered", lit(True)))
            rejected_df = write(
                "quarantine",
                parsed_df.filter(~is_valid).select(*raw_df.columns, "reasons"),
            )
        if self.events().isEmpty() and not rejected_df.isEmpty():
            logger.warning(
                "The log in %s is still empty: all %d rows are in quarantine",
                self.store.root,
                rejected_df.count(),
            )

    def events(self) -> DataFrame:
        """Return the event log, including the ``is_recovered`` flag."""
        return self.store.appended("log")

    def quarantine(self) -> DataFrame:
        """Return the raw rows still in quarantine, unchanged, with their rejection ``reasons``."""
        return self.store.snapshot("quarantine")

    def outcomes(self) -> DataFrame:
        """Return the ``status`` of every row quarantined at ingest, with its event columns if it was recovered.

        The status is either ``recovered`` or the row's first rejection reason.
        """
        recovered_df = (
            self.events().filter("is_recovered").withColumn("status", lit("recovered"))
        )
        recovered_df = recovered_df.select(
            col("seq").alias("row_id"), "status", *EVENT_COLUMNS
        )
        rejected_df = self.quarantine().select(
            "row_id", col("reasons")[0].alias("status")
        )
        return recovered_df.unionByName(rejected_df, allowMissingColumns=True)
