"""Plain Parquet tables that are committed together, one numbered batch at a time.

Each batch writes only new or changed rows to its own folder and becomes visible once it is published.
Incremental jobs skip batch IDs that are already published, which makes retries idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, substring_index

from caseflow.sources.folders import Version, VersionStore

# Tombstone flag: in an upsert table, a row with this flag set deletes its key.
DELETED = "is_deleted"


@dataclass(frozen=True)
class TableWriter:
    """Writes the tables of one batch into its ``folder``."""

    spark: SparkSession
    folder: str

    def __call__(self, table: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{table}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{table}")


class BatchStore:
    """Manages the tables under ``root``. Every batch must write every table, even if it has no rows for it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._batches = VersionStore(spark, f"{root}/batches")

    def is_empty(self) -> bool:
        """Return True if no batch has been published yet."""
        return self._newest() is None

    def has(self, batch_id: int) -> bool:
        """Return True if this batch has been published."""
        latest_version = self._newest(as_of=batch_id)
        return latest_version is not None and latest_version.number == batch_id

    def next_batch_id(self) -> int:
        """Return the ID that follows the latest published batch."""
        return self._batches.next_number()

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[TableWriter]:
        """Yield ``write(table, df)``, which returns the stored rows, and publish all tables on success."""
        if batch_id < self.next_batch_id():
            raise ValueError(
                f"Batch {batch_id} is not newer than those already in {self.root}"
            )
        with self._batches.writing(batch_id) as folder:
            yield TableWriter(self.spark, folder)

    def snapshot(self, table: str, as_of: int | None = None) -> DataFrame:
        """Read the rows written to a table by the latest batch, or by the latest batch up to ID ``as_of``."""
        version = self._newest(as_of)
        if version is None:
            raise FileNotFoundError(f"There is no {table} table in {self.root}")
        return self.spark.read.parquet(f"{self._batches.folder(version)}/{table}")

    def appended(self, table: str) -> DataFrame:
        """Read the rows written to a table across all batches."""
        return self.spark.read.parquet(*self._folders(table))

    def upserted(
        self,
        table: str,
        key: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row for each key, unless that row is flagged ``is_deleted``.

        ``prefilter`` is applied before any shuffle; if it keeps a row, it must keep all later rows for that key.
        The oldest folder holds the bulk of the table, so it is only anti-joined against the keys of later batches.
        """
        base_folder, *delta_folders = self._folders(table)
        base_df = self.spark.read.parquet(base_folder)
        df = prefilter(base_df)
        if delta_folders:
            batch_folder = substring_index("_metadata.file_path", "/", -3)
            delta_df = (
                self.spark.read.schema(base_df.schema)
                .parquet(*delta_folders)
                .withColumn("_batch", batch_folder)
            )
            delta_df = prefilter(delta_df)
            row_number = F.row_number().over(
                Window.partitionBy(*key).orderBy(desc("_batch"))
            )
            latest_df = (
                delta_df.withColumn("_age", row_number)
                .filter(col("_age") == 1)
                .select(df.columns)
            )
            df = latest_df.unionByName(
                df.join(delta_df.select(*key), list(key), "left_anti")
            )
        return df.filter(~col(DELETED)).drop(DELETED) if DELETED in df.columns else df

    def compact(self, table: str, key: Sequence[str] | None = None) -> None:
        """Compact a table's batches into one folder for faster reads, upserting by ``key`` or appending without one.

        Run it between batches. Earlier folders of this table are no longer read and may be expired.
        """
        df = self.appended(table)
        if key:
            df = (
                self.upserted(table, key)
                .withColumn(DELETED, lit(False))
                .select(df.columns)
            )
        with self._compacted(table).writing(self.next_batch_id() - 1) as folder:
            df.write.parquet(folder)

    def _newest(self, as_of: int | None = None) -> Version | None:
        return next(
            (
                v
                for v in self._batches.newest_first()
                if as_of is None or v.number <= as_of
            ),
            None,
        )

    def _compacted(self, table: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/compacted/{table}")

    def _folders(self, table: str) -> list[str]:
        """Return the latest compacted folder, if any, followed by the folders of all later batches."""
        compacted_store = self._compacted(table)
        bases = compacted_store.published()[-1:]
        last_compacted_id = bases[0].number if bases else -1
        deltas = sorted(
            takewhile(
                lambda version: version.number > last_compacted_id,
                self._batches.newest_first(),
            )
        )
        folders = [
            *map(compacted_store.folder, bases),
            *(f"{self._batches.folder(v)}/{table}" for v in deltas),
        ]
        if not folders:
            raise FileNotFoundError(f"There is no {table} table in {self.root}")
        return folders
