"""Base class for streaming jobs with exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseflow.plans.lineage import materialize, scratch_tables
from caseflow.sources.batch_store import BatchStore, TableWriter


class LiveTable(ABC):
    """A materialized result updated incrementally from a stream, with its tables and checkpoint under ``root``.

    After a restart, Spark replays the last micro-batch with the same batch ID, and the store tracks whether
    that ID was already committed. No job sets a watermark, so late rows are never dropped.
    """

    output_mode = "append"

    # Tables that micro-batches write to but never read, mapped to their upsert key, or None if append-only.
    growing_tables: ClassVar[Mapping[str, Sequence[str] | None]]

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the Structured Streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, write: TableWriter) -> None:
        """Write one micro-batch's changes. Reads from the store see the previous state until the batch commits."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query on ``stream_df``; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply)
        )
        writer = writer.option("checkpointLocation", f"{self.store.root}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def compact(self) -> None:
        """Compact each of the ``growing_tables`` into one directory to speed up ``read``. Call between runs."""
        for table, key in self.growing_tables.items():
            self.store.compact(table, key)

    def _as_table(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch in the caller's session, since the streaming session has AQE disabled."""
        return materialize(batch_df, self.store.spark)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.has(batch_id):
            # A streaming aggregation saves its state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_tables(), self.store.batch(batch_id) as write:
            self.update(batch_df, write)
