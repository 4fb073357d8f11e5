"""Tables that apply event log corrections incrementally, without a full rebuild.

Each table is initialized once from the log. Each batch of updates then writes only its changes and is
committed atomically.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from caseflow.operators.cases import get_positive_duration_cases
from caseflow.operators.event_log import (
    EDGE,
    LOG_COLUMNS,
    drop_incomplete,
    normalize_events,
)
from caseflow.operators.updates import (
    UPDATE_ORDER,
    UpdateBatch,
    update_edge_totals,
    build_versioned_steps,
    get_affected_events,
    apply_log_updates,
)
from caseflow.plans.joins import LookupTable
from caseflow.plans.lineage import materialize, scratch_tables
from caseflow.sources.batch_store import BatchStore, TableWriter
from caseflow.sources.tables import SCHEMAS

FIRST_BATCH = 0


def split_update_batches(updates: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of updates into consecutive ``update_id`` ranges that cover every row."""
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is not None:
        stride = (max_id - min_id) // n_batches + 1
        for start in range(min_id, max_id + 1, stride):
            yield updates.filter(
                col("update_id").between(start, min(start + stride - 1, max_id))
            )


class EventLogTable:
    """Event log table that supports upserts and soft deletes.

    Each row records the update that wrote it, and cancelled events are kept as tombstones. Late-arriving stale
    updates are therefore ignored, and the result does not depend on arrival order or batching.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root)

    def create(self, log: DataFrame) -> None:
        """Initialize the table from the original log, unless it already exists."""
        if self.store.is_empty():
            initial_metadata = {
                "origin": lit("original"),
                "is_void": lit(False),
                "changed_ts": lit(None).cast("timestamp_ntz"),
                "update_id": lit(None).cast("long"),
            }
            with self.store.batch(FIRST_BATCH) as write:
                write("log", log.select(*LOG_COLUMNS).withColumns(initial_metadata))

    @scratch_tables()
    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored version of their event."""
        batch = UpdateBatch(updates)
        stored = self.store.upserted("log", ["seq"], batch.replaced_in)
        stored_versions = stored.select(
            "seq", "origin", struct(*UPDATE_ORDER).alias("held")
        )
        is_newer = col("held.update_id").isNull() | (
            struct(*UPDATE_ORDER) > col("held")
        )
        origin = when(
            col("origin").isin("original", "corrected"), "corrected"
        ).otherwise("added")
        newer_updates = batch.winners.join(stored_versions, "seq", "left").filter(
            is_newer
        )
        with self.store.batch(self.store.next_batch_id()) as write:
            write(
                "log",
                newer_updates.select(
                    *LOG_COLUMNS, origin.alias("origin"), "is_void", *UPDATE_ORDER
                ),
            )

    def read(self) -> DataFrame:
        """Return the current log with each row's ``origin``: ``original``, ``corrected`` or ``added``."""
        return (
            self.store.upserted("log", ["seq"])
            .filter(~col("is_void"))
            .select(*LOG_COLUMNS, "origin")
        )


class _IncrementalTable(ABC):
    """Base class for tables derived from the log that track the latest update applied to each event."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root)

    @scratch_tables()
    def create(self, log: DataFrame) -> None:
        """Build the table from the original log, unless it already exists."""
        if self.store.is_empty():
            with self.store.batch(FIRST_BATCH) as write:
                self._build(log, write)
                write(
                    "applied",
                    self.store.spark.createDataFrame(
                        [], SCHEMAS["journey_updates"]
                    ).limit(0),
                )

    @scratch_tables()
    def refresh(self, log: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply the ``updates`` that are newer than those already applied, and return ``changes()``.

        ``log`` is the original log. ``updates`` may be the latest batch or the full history; duplicate and stale
        updates are ignored.
        """
        applied_updates = (
            self.store.upserted("applied", ["seq"])
            if self.store.has(FIRST_BATCH + 1)
            else None
        )
        batch = UpdateBatch(updates, applied_updates)
        if not batch.winners.isEmpty():
            with self.store.batch(self.store.next_batch_id()) as write:
                self._revise(
                    (
                        log
                        if applied_updates is None
                        else apply_log_updates(log, applied_updates)
                    ),
                    batch,
                    write,
                )
                write("applied", batch.winners)
        return self.changes()

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the diff between the current table and the one built from the original log."""

    @abstractmethod
    def _build(self, log: DataFrame, write: TableWriter) -> None:
        """Write the initial table from the original log."""

    @abstractmethod
    def _revise(self, log: DataFrame, batch: UpdateBatch, write: TableWriter) -> None:
        """Write the changes caused by ``batch``, given the log before the batch is applied."""


class CaseSummaryTable(_IncrementalTable):
    """Start, end, event count and duration of each case with a positive duration.

    Revised rows keep the case's ``original`` summary, and removed cases are kept as tombstones with a null summary.
    """

    _SUMMARY = ("encounter_start", "encounter_end", "event_count", "duration_min")

    def read(self) -> DataFrame:
        """Return the current case summaries."""
        summaries = self.store.upserted("summaries", ["case_id"])
        return summaries.filter(col("event_count").isNotNull()).select(
            "case_id", *self._SUMMARY
        )

    def changes(self) -> DataFrame:
        revised = self.store.upserted(
            "summaries", ["case_id"], lambda df: df.filter("is_revised")
        )
        current = self._summary()
        original = col("original")
        kind = (
            when(current.isNull(), "removed")
            .when(original.isNull(), "added")
            .otherwise("changed")
        )
        return revised.filter(~current.eqNullSafe(original)).select(
            "case_id",
            kind.alias("change_kind"),
            *self._SUMMARY,
            original["duration_min"].alias("old_duration_min"),
        )

    def _summary(self) -> Column:
        return when(col("event_count").isNotNull(), struct(*self._SUMMARY))

    def _build(self, log: DataFrame, write: TableWriter) -> None:
        initial_metadata = {
            "original": when(lit(False), self._summary()),
            "is_revised": lit(False),
        }
        write(
            "summaries",
            get_positive_duration_cases(drop_incomplete(log)).withColumns(
                initial_metadata
            ),
        )

    def _revise(self, log: DataFrame, batch: UpdateBatch, write: TableWriter) -> None:
        """Recompute summaries only for the cases affected by the batch."""
        affected_cases = LookupTable(
            batch.changed_events(log).select("case_id").distinct(), ["case_id"]
        )
        after = get_positive_duration_cases(
            drop_incomplete(batch.applied_to(affected_cases.matching(log)))
        )
        before = self.store.upserted("summaries", ["case_id"], affected_cases.matching)
        original = when(col("is_revised"), col("original")).otherwise(self._summary())
        changed = (
            before.select(
                "case_id", self._summary().alias("old"), original.alias("original")
            )
            .join(
                after.select("case_id", self._summary().alias("new")), "case_id", "full"
            )
            .filter(~col("old").eqNullSafe(col("new")))
        )
        write(
            "summaries",
            changed.select(
                "case_id", "new.*", "original", lit(True).alias("is_revised")
            ),
        )


class ProcessMapTable(_IncrementalTable):
    """Edge counts of the directly-follows graph of activities."""

    def read(self) -> DataFrame:
        """Return the current edges with their count ``n``."""
        return self.store.snapshot("edges").select(*EDGE, "n")

    def changes(self) -> DataFrame:
        before, after = (
            self.store.snapshot("edges", as_of).select(*EDGE, col("n").alias(name))
            for name, as_of in (("n_before", FIRST_BATCH), ("n_after", None))
        )
        return before.join(after, list(EDGE), "full").fillna(0, ["n_before", "n_after"])

    def _build(self, log: DataFrame, write: TableWriter) -> None:
        events = normalize_events(log)
        write(
            "edges",
            update_edge_totals(None, build_versioned_steps(events.limit(0), events)),
        )

    def _revise(self, log: DataFrame, batch: UpdateBatch, write: TableWriter) -> None:
        """Recompute edge counts only for the case segments affected by the batch."""
        events = drop_incomplete(log.select(*LOG_COLUMNS))
        before = materialize(get_affected_events(events, batch.changed_events(log)))
        steps = build_versioned_steps(
            normalize_events(before), normalize_events(batch.applied_to(before))
        )
        write("edges", update_edge_totals(self.store.snapshot("edges"), steps))
