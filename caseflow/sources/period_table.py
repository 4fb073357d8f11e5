"""A time-partitioned ``BatchStore`` table that lets a batch read only the partitions it affects."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, substring_index, unix_date

from caseflow.functions.columns import ColumnOrName, as_column
from caseflow.sources.batch_store import DELETED, BatchStore, TableWriter
from caseflow.sources.folders import list_names

DEFAULT_PERIOD_DAYS = 7

# Once this many batches have written to a partition, the next batch compacts it into one folder.
MAX_FOLDERS = 8

_PERIOD = "period"


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table partitioned on ``time_column`` into periods of ``days`` days.

    With a ``key``, rows are upserted and a key's ``time_column`` value must not change. Each batch also stores
    a manifest of every partition's folders, whose size is bounded by the date range of the data.
    """

    store: BatchStore
    name: str
    time_column: str
    days: int = DEFAULT_PERIOD_DAYS
    key: Sequence[str] = ()

    def period_of(self, timestamp: ColumnOrName) -> Column:
        """Return the number of the period that contains a timestamp."""
        return floor(unix_date(as_column(timestamp).cast("date")) / self.days)

    def read(
        self,
        periods: Iterable[int] | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows of ``periods`` (all by default). See ``BatchStore.upserted`` for ``prefilter``."""
        schema, folders = self._contents()
        partitions = [
            folders[period]
            for period in folders.keys()
            & (folders if periods is None else set(periods))
        ]
        return self._rows(schema, partitions, prefilter)

    def add(self, batch_df: DataFrame, write: TableWriter) -> None:
        """Write the current batch's rows and compact any partitions that have reached ``MAX_FOLDERS``."""
        schema, folders = (
            (batch_df.schema.toDDL(), {}) if self.store.is_empty() else self._contents()
        )
        partitions_to_compact = [
            folders.pop(period)
            for period in list(folders)
            if len(folders[period]) >= MAX_FOLDERS
        ]
        if partitions_to_compact:
            existing_df = self._rows(schema, partitions_to_compact, lambda df: df)
            if self.key:
                existing_df = existing_df.join(
                    batch_df, list(self.key), "left_anti"
                ).withColumn(DELETED, lit(False))
            batch_df = batch_df.unionByName(existing_df)

        folder = f"{write.folder}/{self.name}"
        partitioned_df = batch_df.withColumn(
            _PERIOD, self.period_of(self.time_column)
        ).hint("rebalance", _PERIOD)
        partitioned_df.sortWithinPartitions(
            _PERIOD, self.time_column
        ).write.partitionBy(_PERIOD).parquet(folder)
        for name in list_names(self.store.spark, folder):
            if name.startswith(f"{_PERIOD}="):
                partition_folders = folders.setdefault(int(name.partition("=")[2]), [])
                partition_folders.append(
                    f"{folder.removeprefix(self.store.root)}/{name}"
                )
        folder_map = pa.array(
            [list(folders.items())], pa.map_(pa.int64(), pa.list_(pa.string()))
        )
        manifest = pa.table(
            {"schema": [schema], "days": [self.days], "folders": folder_map}
        )
        write(f"{self.name}_folders", self.store.spark.createDataFrame(manifest))

    def _contents(self) -> tuple[str, dict[int, list[str]]]:
        manifest = self.store.snapshot(f"{self.name}_folders").first()
        if manifest.days != self.days:
            raise ValueError(
                f"The {self.name} in {self.store.root} are kept in periods of {manifest.days} days"
            )
        return manifest.schema, manifest.folders

    def _rows(
        self,
        schema: str,
        partitions: list[list[str]],
        prefilter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        def read_partitions(selected: Iterable[list[str]]) -> DataFrame:
            paths = [
                self.store.root + folder for folders in selected for folder in folders
            ]
            return self.store.spark.read.schema(schema).parquet(*paths)

        if not self.key:
            return prefilter(read_partitions(partitions))
        single_batch_df = prefilter(
            read_partitions(folders for folders in partitions if len(folders) == 1)
        )
        multi_batch_df = read_partitions(
            folders for folders in partitions if len(folders) > 1
        )
        multi_batch_df = prefilter(
            multi_batch_df.withColumn(
                "_batch", substring_index("_metadata.file_path", "/", -4)
            )
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        latest_df = (
            multi_batch_df.withColumn("_age", row_number)
            .filter(col("_age") == 1)
            .select(single_batch_df.columns)
        )
        return single_batch_df.union(latest_df).filter(~col(DELETED)).drop(DELETED)
