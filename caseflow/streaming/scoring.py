"""Streaming duration predictions for incoming procedure lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.models.duration import score_procedures
from caseflow.models.registry import load_latest_model
from caseflow.sources.batch_store import TableWriter
from caseflow.sources.period_table import DEFAULT_PERIOD_DAYS, TimePartitionedTable
from caseflow.streaming.live_table import LiveTable


class RequestScorer(LiveTable):
    """Scores each ``request_id`` once, using the latest model in ``models`` at startup.

    Retries are deduplicated against stored predictions rather than streaming state, which would either grow
    unbounded or evict old requests. A retry keeps its original timestamp, so only that time partition is read.
    """

    growing_tables = {}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        models: str,
        period_days: int = DEFAULT_PERIOD_DAYS,
    ):
        super().__init__(spark, root)
        self.model = load_latest_model(spark, models)
        self._answers = TimePartitionedTable(
            self.store, "predictions", "requested_ts", period_days
        )

    def update(self, batch_df: DataFrame, write: TableWriter) -> None:
        batch_df = self._as_table(batch_df)
        requests_df = batch_df.dropDuplicates(["request_id"])
        if not self.store.is_empty():
            periods = (
                batch_df.select(self._answers.period_of("requested_ts"))
                .distinct()
                .collect()
            )
            requests_df = requests_df.join(
                self._answers.read(period for (period,) in periods),
                "request_id",
                "left_anti",
            )
        self._answers.add(score_procedures(self.model, requests_df), write)

    def read(self) -> DataFrame:
        return self._answers.read()
