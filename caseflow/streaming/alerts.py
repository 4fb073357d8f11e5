"""Alerts for patients who are left waiting after a procedure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from caseflow.functions.times import TARGET_MINUTES, minutes_interval
from caseflow.operators.conformance import closing_activities
from caseflow.operators.updates import AFTER, BEFORE
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize
from caseflow.sources.batch_store import DELETED, TableWriter
from caseflow.sources.period_table import DEFAULT_PERIOD_DAYS
from caseflow.streaming.history import OrderedLiveTable

_ALERT_EVENT_COLUMNS = ("seq", "case_id", "activity", "due_ts")


class StallAlerts(OrderedLiveTable):
    """Tracks log events after which no other event in the case starts within ``limit_min`` minutes.

    An alert is ``resumed`` if the next event started after the due time. It is ``open`` if there is no next event,
    the care standard does not allow the case to end there, and the event-time clock (the latest start of any event)
    has passed the due time. A late-arriving event can resolve or retract an alert. A case's last event is held in a
    small state table until it is due, so advancing the clock raises alerts without scanning the history.
    """

    growing_tables = {"alerts": ["seq"]}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        standard_df: DataFrame,
        limit_min: int = TARGET_MINUTES,
        period_days: int = DEFAULT_PERIOD_DAYS,
    ):
        super().__init__(spark, root, period_days)
        self.standard = standard_df
        self.limit_min = limit_min

    def revise(
        self,
        versioned_steps_df: DataFrame,
        new_events_df: DataFrame,
        write: TableWriter,
    ) -> None:
        stalls_df = materialize(self._changed_stalls(versioned_steps_df))
        starts_df = new_events_df.select("start_ts")
        if not self.store.is_empty():
            stalls_df = stalls_df.unionByName(
                self.store.snapshot("not_due").join(stalls_df, "seq", "left_anti")
            )
            starts_df = starts_df.union(self.store.snapshot("clock"))
        max_event_time = write(
            "clock", starts_df.agg(F.max("start_ts").alias("start_ts"))
        ).scalar()
        is_not_due = ~col(DELETED) & (col("due_ts") >= max_event_time)
        write("not_due", stalls_df.filter(is_not_due))
        write("alerts", stalls_df.filter(~is_not_due))

    def read(self) -> DataFrame:
        status = when(col("resumed_ts").isNull(), "open").otherwise("resumed")
        return self.store.upserted("alerts", ["seq"]).select(
            *_ALERT_EVENT_COLUMNS, status.alias("status"), "resumed_ts"
        )

    def _changed_stalls(self, versioned_steps_df: DataFrame) -> DataFrame:
        """Return the events whose stall is new, has a changed ``resumed_ts``, or is retracted (``is_deleted``)."""
        closing_df = closing_activities(self.standard).withColumn(
            "may_close", lit(True)
        )
        steps_df = join_lookup(versioned_steps_df, closing_df, ["activity"], "left")
        steps_df = steps_df.withColumn(
            "due_ts", col("end_ts") + minutes_interval(self.limit_min)
        )
        is_stalled = coalesce(
            col("next_start") > col("due_ts"), col("may_close").isNull()
        )
        version = col("version")
        diff_df = (
            steps_df.filter(is_stalled)
            .groupBy(*_ALERT_EVENT_COLUMNS)
            .agg(
                F.sum(version).alias("balance"),
                F.max(when(version == BEFORE, col("next_start"))).alias(
                    "resumed_before"
                ),
                F.max(when(version == AFTER, col("next_start"))).alias("resumed_ts"),
            )
        )
        has_changed = (col("balance") != 0) | ~col("resumed_before").eqNullSafe(
            col("resumed_ts")
        )
        return diff_df.filter(has_changed).select(
            *_ALERT_EVENT_COLUMNS,
            "resumed_ts",
            (col("balance") == BEFORE).alias(DELETED),
        )
