"""Materialization helpers that truncate lineage and avoid recomputation.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``, so they survive
executor loss. Each application has its own subdirectory, which should be cleaned up after the application ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from caseflow.sources.folders import get_file_size, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FEW_FILES = 64

_Arguments = ParamSpec("_Arguments")

_scratch_tables: ContextVar[list[tuple]] = ContextVar("scratch")
_materialized_tables: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()
_local_folder: str | None = None


def set_local_checkpoint_dir(path: str) -> None:
    """Set the fallback checkpoint directory for sessions with a local master and no ``spark.checkpoint.dir``.

    Intended for programs that receive an existing session. If unset, such sessions use their warehouse directory.
    """
    global _local_folder
    _local_folder = path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_folder or spark.conf.get("spark.sql.warehouse.dir")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_dir = f"caseflow-{spark.sparkContext.applicationId}"
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back, using the ``spark`` session if given.

    Uses Parquet rather than an RDD checkpoint, so later scans can prune columns and the planner has accurate
    size statistics. An already materialized DataFrame is returned unchanged unless ``spark`` is given.
    """
    if spark is None and rows in _materialized_tables:
        return rows
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.mode("errorifexists").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_tables[materialized_df] = resolve_hadoop_path(spark, path)
    _scratch_tables.get([]).append(_materialized_tables[materialized_df])
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete a table returned by ``materialize``, such as a previous iteration's state. No-op for other DataFrames."""
    if df in _materialized_tables:
        file_system, table_path = _materialized_tables.pop(df)
        file_system.delete(table_path, True)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote inside the block.

    Results must be saved elsewhere before the block ends. Can also be used as a decorator.
    """
    written_tables: list[tuple] = []
    token = _scratch_tables.set(written_tables)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for file_system, table_path in written_tables:
            file_system.delete(table_path, True)


def storing_only_result(
    function: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(function)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outer_tables = _scratch_tables.get([])
        with scratch_tables():
            result = materialize(function(*args, **kwargs))
            inner_tables = _scratch_tables.get()
            result_table = _materialized_tables[result]
            outer_tables.extend(
                table for table in inner_tables if table is result_table
            )
            inner_tables[:] = [
                table for table in inner_tables if table is not result_table
            ]
        return result

    return wrapper


def collect_as_literals(agg_df: DataFrame) -> list[Column]:
    """Collect a single-row aggregate as literals. Unlike a subquery, a literal lets a filter skip Parquet row groups."""
    # Collect values as strings because Spark would interpret a Python datetime in the system time zone.
    values = agg_df.select(
        *(agg_df[i].cast("string") for i in range(len(agg_df.columns)))
    ).first()
    return [
        lit(value).cast(field.dataType) for value, field in zip(values, agg_df.schema)
    ]


def is_input_size_within(rows: DataFrame, max_bytes: int) -> bool:
    """Check whether the input files of ``rows`` total at most ``max_bytes``, without running a Spark job.

    Returns False if the size cannot be determined cheaply.
    """
    if rows in _materialized_tables:
        file_system, table_path = _materialized_tables[rows]
        return file_system.getContentSummary(table_path).getLength() <= max_bytes
    files = rows.inputFiles()
    return (
        0 < len(files) <= _FEW_FILES
        and sum(get_file_size(rows.sparkSession, file) for file in files) <= max_bytes
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition a materialized table if it has fewer files than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown, so later filters do not re-evaluate them.

    Spark pushes a filter below a projection by inlining the projected expressions, but it does not push a
    filter below a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))
