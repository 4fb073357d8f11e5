"""Process map with wait times, updated incrementally from events that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseflow.functions.times import ticks_to_minutes
from caseflow.operators.event_log import EDGE
from caseflow.operators.updates import update_edge_totals
from caseflow.sources.batch_store import TableWriter
from caseflow.streaming.history import OrderedLiveTable


class LiveProcessMap(OrderedLiveTable):
    """Aggregates event log rows into each edge's count, number of waits and mean wait time."""

    def revise(
        self,
        versioned_steps_df: DataFrame,
        new_events_df: DataFrame,
        write: TableWriter,
    ) -> None:
        totals_df = None if self.store.is_empty() else self.store.snapshot("edges")
        write("edges", update_edge_totals(totals_df, versioned_steps_df))

    def read(self) -> DataFrame:
        mean_wait_min = ticks_to_minutes(col("wait_ticks") / col("n"))
        return self.store.snapshot("edges").select(
            *EDGE, "n", "n_waited", mean_wait_min.alias("mean_wait_min")
        )
