"""Folder utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark creates _SUCCESS in an output folder once the write completes; _temporary exists while it is in progress.
_SUCCESS_MARKER = "_SUCCESS"
_IN_PROGRESS_MARKER = "_temporary"

# Number of consecutive versions whose commit markers share a folder.
MARKERS_PER_PAGE = 100


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on every file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return True if the folder contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


@contextmanager
def reading(spark: SparkSession, what: str, path: str) -> Iterator[None]:
    """Raise a descriptive ``FileNotFoundError`` if the input is missing, empty or partially written."""
    if exists(spark, f"{path}/{_IN_PROGRESS_MARKER}") and not is_write_complete(
        spark, path
    ):
        raise FileNotFoundError(f"The {what} at {path} was not written to its end")
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"There is no {what} at {path}") from error
        raise


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode, raising if ``path`` contains anything other than Spark output."""
    spark_prefixes = ("part-", _SUCCESS_MARKER, _IN_PROGRESS_MARKER)
    if not all(
        name.startswith(spark_prefixes) for name in list_names(df.sparkSession, path)
    ):
        raise FileExistsError(
            f"{path} holds files that no Spark job wrote; choose another output path"
        )
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


class Version(NamedTuple):
    """Identifies one write attempt of a numbered version."""

    number: int
    attempt: str

    @property
    def name(self) -> str:
        """The name of this version's folder and commit marker."""
        return f"{self.number:08d}-{self.attempt}"


@dataclass(frozen=True)
class VersionStore:
    """Versioned outputs under ``root`` that become visible only when complete.

    Each attempt writes to its own folder and then creates a commit marker. Nothing is overwritten, so a failure
    at any point leaves the published versions intact. Concurrent writers are not supported.

    Markers are paginated, with a subfolder for each page after the first, so finding the latest lists only a few.
    """

    spark: SparkSession
    root: str

    def newest_first(self) -> Iterator[Version]:
        """Yield the published versions, newest first, listing marker pages lazily."""

        def parse_versions(names: list[str]) -> list[Version]:
            markers = (name.split("-") for name in names if not name.isdigit())
            return sorted(
                (Version(int(number), attempt) for number, attempt in markers),
                reverse=True,
            )

        first_page = list_names(self.spark, self._page(0))
        for page in sorted(map(int, filter(str.isdigit, first_page)), reverse=True):
            yield from parse_versions(list_names(self.spark, self._page(page)))
        yield from parse_versions(first_page)

    def published(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return sorted(self.newest_first())

    def next_number(self) -> int:
        """Return the number that follows the latest published version, or 0 if there is none."""
        return next((version.number + 1 for version in self.newest_first()), 0)

    def folder(self, version: Version) -> str:
        """Return the path of a version's data folder."""
        return f"{self.root}/{version.name}"

    @contextmanager
    def writing(self, number: int) -> Iterator[str]:
        """Yield a new folder path and publish it as version ``number`` if the block exits without error."""
        version = Version(number, uuid.uuid4().hex)
        yield self.folder(version)
        create_marker(
            self.spark, f"{self._page(number // MARKERS_PER_PAGE)}/{version.name}"
        )

    def _page(self, page: int) -> str:
        return (
            f"{self.root}/_published/{page}" if page > 0 else f"{self.root}/_published"
        )
