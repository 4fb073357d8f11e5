"""Base class for streaming jobs whose result depends on the order of adjacent events."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_position,
    col,
    collect_set,
    explode,
    flatten,
    get,
    sort_array,
    transform,
)

from caseflow.operators.event_log import LOG_COLUMNS, normalize_events
from caseflow.operators.updates import build_versioned_steps, get_affected_events
from caseflow.plans.lineage import materialize
from caseflow.sources.batch_store import TableWriter
from caseflow.sources.period_table import DEFAULT_PERIOD_DAYS, TimePartitionedTable
from caseflow.streaming.live_table import LiveTable


class OrderedLiveTable(LiveTable):
    """Consumes event log rows and passes each micro-batch's changes in event adjacency to ``revise``.

    A late event can fall between any two earlier ones, so the full history is stored in time partitions of
    ``period_days``. Spark's state store tracks which partitions hold events for each case. Regardless of history
    length, a micro-batch reads only the partitions its events fall in, plus the case's nearest partition on either
    side, and sorts only the affected ranges.
    """

    output_mode = "update"
    growing_tables = {}

    def __init__(
        self, spark: SparkSession, root: str, period_days: int = DEFAULT_PERIOD_DAYS
    ):
        super().__init__(spark, root)
        self.events = TimePartitionedTable(
            self.store, "events", "start_ts", period_days
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the normalized events, plus one row per updated case listing all its ``periods`` so far."""
        events_df = normalize_events(stream_df).select(*LOG_COLUMNS)
        periods = sort_array(collect_set(self.events.period_of("start_ts"))).alias(
            "periods"
        )
        return events_df.unionByName(
            events_df.groupBy("case_id").agg(periods), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, write: TableWriter) -> None:
        batch_df = self._as_table(batch_df)
        new_events_df = batch_df.filter(col("start_ts").isNotNull()).select(
            *LOG_COLUMNS
        )
        if self.store.is_empty():
            existing_df = new_events_df.limit(0)
        else:
            existing_df = materialize(
                get_affected_events(
                    self.events.read(self._periods_around(batch_df)), new_events_df
                )
            )
        self.events.add(new_events_df, write)
        self.revise(
            build_versioned_steps(existing_df, existing_df.unionByName(new_events_df)),
            new_events_df,
            write,
        )

    @abstractmethod
    def revise(
        self,
        versioned_steps_df: DataFrame,
        new_events_df: DataFrame,
        write: TableWriter,
    ) -> None:
        """Write the delta between the steps before and after inserting ``new_events_df``."""

    def _periods_around(self, batch_df: DataFrame) -> list[int]:
        """Return the partitions the batch affects, plus each case's nearest partition on either side.

        Events on either side of a skipped partition appear adjacent both before and after the update, so the
        spurious edge cancels out.
        """
        affected_periods = collect_set(self.events.period_of("start_ts")).alias(
            "touched"
        )
        cases_df = batch_df.groupBy("case_id").agg(
            any_value("periods", True).alias("periods"), affected_periods
        )

        def with_adjacent_periods(period: Column) -> Column:
            index = array_position("periods", period) - 1
            return array_compact(
                array(get("periods", index - 1), period, get("periods", index + 1))
            )

        periods_df = cases_df.select(
            explode(flatten(transform("touched", with_adjacent_periods)))
        ).distinct()
        return [period for (period,) in periods_df.collect()]
