"""Apply late events, corrections and cancellations to the event log and to results derived from it.

Each update has ``update_id``, ``changed_ts`` and ``is_void``, plus the event's ``seq`` and its full new record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct, when

from caseflow.functions.times import wait_ticks
from caseflow.operators.event_log import (
    EDGE,
    EVENT_ORDER,
    LOG_COLUMNS,
    drop_incomplete,
    drop_terminal_events,
)
from caseflow.plans.joins import (
    LookupTable,
    join_lookup,
    materialize_with_broadcast_hint,
)
from caseflow.plans.lineage import collect_as_literals, materialize
from caseflow.plans.ordered_groups import OrderedGroups, lead

UPDATE_ORDER = ("changed_ts", "update_id")

# Aggregates stored per edge. All three are sums, so they can be updated incrementally.
EDGE_TOTALS = ("n", "n_waited", "wait_ticks")

BEFORE, AFTER = -1, 1


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each ``seq``, breaking timestamp ties by the highest ``update_id``.

    Spark keeps only the latest update per event within each partition before the shuffle.
    """
    recency_rank = row_number().over(
        Window.partitionBy("seq").orderBy(*map(desc, UPDATE_ORDER))
    )
    return (
        updates.withColumn("_recency", recency_rank)
        .filter(col("_recency") == 1)
        .drop("_recency")
    )


def apply_log_updates(log: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Merge the output of ``get_latest_updates`` into ``log``, upserting events and deleting voided ones."""
    upserts = latest_updates.filter(~col("is_void")).select(*LOG_COLUMNS)
    return (
        log.join(latest_updates.select("seq"), "seq", "left_anti")
        .select(*LOG_COLUMNS)
        .unionByName(upserts)
    )


class UpdateBatch:
    """A materialized batch of the latest update per event, limited to those newer than the ``applied`` updates."""

    def __init__(self, updates: DataFrame, applied: DataFrame | None = None):
        latest_updates = get_latest_updates(updates)
        if applied is not None:
            applied_versions = applied.select(
                "seq", struct(*UPDATE_ORDER).alias("_held")
            )
            is_newer = col("_held").isNull() | (struct(*UPDATE_ORDER) > col("_held"))
            latest_updates = (
                latest_updates.join(applied_versions, "seq", "left")
                .filter(is_newer)
                .select(updates.columns)
            )
        self.winners = materialize(latest_updates)
        self._new_rows = self.winners.filter(~col("is_void")).select(*LOG_COLUMNS)
        self._updated = materialize_with_broadcast_hint(self.winners.select("seq"))
        # Corrections mostly affect recent events, so this range filter lets scans skip older log files.
        self._in_range = col("seq").between(
            *collect_as_literals(self.winners.agg(F.min("seq"), F.max("seq")))
        )

    def replaced_in(self, log: DataFrame) -> DataFrame:
        """Return the rows of ``log`` that this batch replaces or deletes."""
        return log.filter(self._in_range).join(self._updated, "seq", "left_semi")

    def changed_events(self, log: DataFrame) -> DataFrame:
        """Return the complete events that this batch removes from or adds to ``log``."""
        return drop_incomplete(
            self.replaced_in(log).select(*LOG_COLUMNS).unionByName(self._new_rows)
        )

    def applied_to(self, log: DataFrame) -> DataFrame:
        """Return ``log`` with this batch's upserts and deletes applied."""
        return (
            log.join(self._updated, "seq", "left_anti")
            .select(*LOG_COLUMNS)
            .unionByName(self._new_rows)
        )


def get_affected_events(events: DataFrame, changes: DataFrame) -> DataFrame:
    """For each case in ``changes``, return the contiguous range of ``events`` whose neighbours may have changed.

    The range runs from the last start before the case's earliest change to the first start after its latest
    change, so only the affected part of a long-running case is returned.
    """
    start = col("start_ts")
    since = col("_since")
    until = col("_until")
    changed_ranges = changes.groupBy("case_id").agg(
        F.min(start).alias("_since"), F.max(start).alias("_until")
    )
    expanded_ranges = (
        join_lookup(events, changed_ranges, ["case_id"])
        .groupBy("case_id")
        .agg(
            coalesce(F.max(when(start < since, start)), F.min(since)).alias("_since"),
            coalesce(F.min(when(start > until, start)), F.max(until)).alias("_until"),
        )
    )
    range_lookup = LookupTable(expanded_ranges, ["case_id"])
    in_period = start.between(
        *collect_as_literals(range_lookup.table.agg(F.min(since), F.max(until)))
    )
    return (
        range_lookup.join(events.filter(in_period))
        .filter(start.between(since, until))
        .select(events.columns)
    )


def build_versioned_steps(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build steps for two versions of the same events in one pass; ``version`` is ``BEFORE`` or ``AFTER``."""
    combined = before.withColumn("version", lit(BEFORE)).unionByName(
        after.withColumn("version", lit(AFTER))
    )
    versions = OrderedGroups.of(combined, ["case_id", "version"], EVENT_ORDER)
    return versions.with_columns(
        next_activity=lead("activity"), next_start=lead("start_ts")
    ).result


def update_edge_totals(
    totals: DataFrame | None, versioned_steps: DataFrame
) -> DataFrame:
    """Update ``EDGE_TOTALS``: subtract ``BEFORE`` transitions, add ``AFTER`` transitions and drop empty edges."""
    sign = col("version").cast("long")
    wait = wait_ticks("end_ts", "next_start")
    deltas = drop_terminal_events(versioned_steps).select(
        *EDGE,
        sign.alias("n"),
        when(wait > 0, sign).otherwise(0).alias("n_waited"),
        (sign * wait).alias("wait_ticks"),
    )
    if totals is not None:
        deltas = deltas.unionByName(totals)
    return (
        deltas.groupBy(*EDGE)
        .agg(*(F.sum(name).alias(name) for name in EDGE_TOTALS))
        .filter(col("n") > 0)
    )
