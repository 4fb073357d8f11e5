"""Live dashboard tables built from plain streaming aggregations.

Spark partially aggregates each micro-batch before the shuffle, so even a busy hour or a very long case is one
row of state. Only the rows that a micro-batch changes are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from caseflow.operators.arrivals import hourly_metrics, hourly_totals, parse_arrivals
from caseflow.operators.cases import compute_case_bounds
from caseflow.operators.event_log import EVENT_ORDER, normalize_events
from caseflow.sources.batch_store import TableWriter
from caseflow.streaming.live_table import LiveTable


class _LiveTable(LiveTable):
    output_mode = "update"

    def update(self, batch_df: DataFrame, write: TableWriter) -> None:
        write("board", batch_df)

    def read(self) -> DataFrame:
        return self.store.upserted("board", self.growing_tables["board"])


class HourlyMetricsTable(_LiveTable):
    """Aggregates raw export rows into hourly procedure counts and durations compared with the target."""

    growing_tables = {"board": ["hour_ts"]}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return hourly_metrics(hourly_totals(parse_arrivals(stream_df)))


class CaseSummaryTable(_LiveTable):
    """Aggregates log rows into each case's time range, event count and latest procedure."""

    growing_tables = {"board": ["case_id"]}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_case_bounds(
            normalize_events(stream_df),
            max_by("activity", struct(*EVENT_ORDER)).alias("last_activity"),
        )
