"""Readers and writers for the hospital's CSV files: the raw export, the event log and the waiting report.

Row order in these files matters because it breaks ties between events. Readers record each row's position
as a sortable struct and writers sort their output, so the order is preserved across any number of part files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    inline,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_json,
    when,
)

from caseflow.functions.text import BYTE_ORDER_MARK
from caseflow.functions.times import format_utc, parse_utc
from caseflow.operators.event_log import LOG_COLUMNS, drop_incomplete, order_events
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize, with_pushdown_barrier
from caseflow.sources.csv_records import (
    POSITION_COLUMNS,
    assemble_records,
    with_file_position,
)
from caseflow.sources.folders import reading, safe_overwrite_writer

# Maps internal column names to raw export headers.
EXPORT_HEADERS = {
    "encounter": "ENCOUNTER",
    "start_text": "START",
    "stop_text": "STOP",
    "description": "DESCRIPTION",
}

# Maps internal column names to the XES-style headers that process-mining tools expect in an event log.
LOG_HEADERS = {
    "case_id": "case:concept:name",
    "activity": "concept:name",
    "start_ts": "start:timestamp",
    "end_ts": "end:timestamp",
}
LOG_TIME_HEADER = "time:timestamp"

# Quotes are escaped by doubling, and values keep their surrounding whitespace and line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With Spark's default nullValue (the empty string), a quoted empty value would be read as null.
_NULL_SENTINEL = "\0null\0"

# Splitting a multiline CSV file takes a second pass, so keep output files small.
_MAX_ROWS_PER_FILE = 1_000_000
_MIN_SPLIT_BYTES = 2**23


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace and a byte-order mark from the column names."""
    return df.toDF(*(name.lstrip(BYTE_ORDER_MARK).strip() for name in df.columns))


def _natural_sort_key(path: str) -> list[str | int]:
    """Return a natural sort key, so that part 99999 sorts before part 100000."""
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split(r"([0-9]+)", path))
    ]


def _with_position(df: DataFrame, files: Sequence[str], output_col: str) -> DataFrame:
    """Replace ``POSITION_COLUMNS`` with a struct that sorts rows by path, then by position within the file.

    The struct holds a file index instead of the path, which would double the row size in every shuffle. The
    planner knows the exact size of the index lookup table and broadcasts it only if it is small enough.
    """
    paths = sorted(
        (path.replace(":///", ":/", 1) for path in files), key=_natural_sort_key
    )
    lookup = pa.table(
        {
            "_path": pa.array(paths, pa.string()),
            "_file_no": pa.array(range(len(paths)), pa.int32()),
        }
    )
    indexed_df = df.join(df.sparkSession.createDataFrame(lookup), "_path", "left")
    file_no = coalesce(
        "_file_no", raise_error(concat(lit("Unlisted input file: "), "_path"))
    )
    position = struct(
        file_no.alias("file_no"), col("_block").alias("block"), col("_row").alias("row")
    )
    return indexed_df.withColumn(output_col, position).drop(
        "_file_no", *POSITION_COLUMNS
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    """Return True if any file is more than twice the split size that Spark would assign to one task."""
    max_bytes, total_bytes = (
        spark.read.format("binaryFile")
        .load(path)
        .agg(F.max("length"), F.sum("length"))
        .first()
    )
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = (total_bytes or 0) / spark.sparkContext.defaultParallelism
    return (max_bytes or 0) > 2 * min(
        sql_conf.filesMaxPartitionBytes(), max(_MIN_SPLIT_BYTES, bytes_per_core)
    )


def _parse_in_splits(
    spark: SparkSession, path: str, names: Sequence[str], options: dict[str, str]
) -> DataFrame:
    """Parse CSV splits in parallel, returning the same rows as Spark's reader plus ``POSITION_COLUMNS``."""
    records_df = assemble_records(spark.read.text(path, lineSep="\n"), options["sep"])
    fields = from_csv(
        "record", lit(", ".join(f"c{i} string" for i in range(len(names)))), options
    )
    position = struct("_block", "_row")
    header_aggs = F.min(position).alias("_header"), min_by("record", position).alias(
        "record"
    )
    headers_df = materialize(
        records_df.filter(col("_block") == 0).groupBy("_path").agg(*header_aggs)
    )
    if headers_df.select(lower(to_json(fields))).distinct().count() > 1:
        raise ValueError(f"The files at {path} have different headers")
    if not headers_df.filter(col("record").contains("\r")).isEmpty():
        raise ValueError(f"The lines of the files at {path} must end in a line feed")
    data_df = records_df.join(headers_df.drop("record"), "_path").filter(
        position != col("_header")
    )
    return data_df.select(inline(array(fields)), *POSITION_COLUMNS).toDF(
        *names, *POSITION_COLUMNS
    )


def _scan_csv(
    spark: SparkSession,
    path: str,
    source_name: str,
    sep: str,
    multiline: bool,
    position: str | None = None,
) -> DataFrame:
    """Read all columns as strings, adding a ``position`` column if one is named. Mismatched headers fail the read."""
    options = {
        name: str(value)
        for name, value in {
            **CSV_OPTIONS,
            "sep": sep,
            "nullValue": _NULL_SENTINEL,
        }.items()
    }
    with reading(spark, source_name, path):
        scan_df = spark.read.options(**options).csv(
            path, multiLine=multiline, enforceSchema=False
        )
    if multiline and len(sep.encode()) == 1 and _has_large_file(spark, path):
        df = _parse_in_splits(spark, path, scan_df.columns, options)
    else:
        df = with_file_position(scan_df)
    return (
        _with_position(df, scan_df.inputFiles(), position)
        if position
        else df.drop(*POSITION_COLUMNS)
    )


def _rename_required_columns(
    df: DataFrame, headers: Mapping[str, str], source_name: str, path: str
) -> DataFrame:
    """Rename the required ``headers`` to internal column names, raising if any is missing."""
    df = trim_column_names(df)
    missing_headers = [
        header for header in headers.values() if header not in df.columns
    ]
    if missing_headers:
        raise ValueError(
            f"The {source_name} at {path} has no column {', '.join(missing_headers)}"
        )
    return df.withColumnsRenamed({header: name for name, header in headers.items()})


def read_raw_events(
    spark: SparkSession, path: str, sep: str = ";", multiline: bool = True
) -> DataFrame:
    """Read a raw export as text: ``row_id``, ``encounter``, ``start_text``, ``stop_text`` and ``description``.

    Large files are read in parallel. Pass ``multiline=False`` if no value contains a line break, to skip the
    extra pass that finds their record boundaries.
    """
    df = _scan_csv(spark, path, "raw export", sep, multiline, position="row_id")
    return _rename_required_columns(df, EXPORT_HEADERS, "raw export", path).select(
        "row_id", *EXPORT_HEADERS
    )


def read_arrivals(
    spark: SparkSession, path: str, sep: str = ";", multiline: bool = True
) -> DataFrame:
    """Read all columns of a raw export as strings; only ``start_text`` and ``stop_text`` are required."""
    headers = {name: EXPORT_HEADERS[name] for name in ("start_text", "stop_text")}
    return _rename_required_columns(
        _scan_csv(spark, path, "raw export", sep, multiline),
        headers,
        "raw export",
        path,
    )


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``file_name`` of each file in an export folder without reading its contents."""
    with reading(spark, "folder of exports", folder):
        return (
            spark.read.format("binaryFile")
            .load(folder)
            .select("path", "_metadata.file_name")
        )


def read_export_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read export files as ``line_id`` (the line number within the file), ``file_name`` and ``line_text``."""
    block = col("_metadata.file_block_start").alias("block")
    scan_df = spark.read.text(list(paths)).select(
        "_metadata.file_name", block, col("value").alias("line_text")
    )
    lines_df = materialize(scan_df.withColumn("row", monotonically_increasing_id()))
    # IDs are consecutive within a file block, so one offset per block converts them to line numbers.
    cumulative_lines = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = lines_df.groupBy("file_name", "block").agg(
        (cumulative_lines - F.max("row")).alias("shift")
    )
    joined_df = join_lookup(lines_df, offsets_df, ["file_name", "block"])
    return joined_df.select(
        (col("row") + col("shift")).alias("line_id"), "file_name", "line_text"
    )


def read_event_log(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    columns: Sequence[str] = LOG_COLUMNS,
    multiline: bool = True,
) -> DataFrame:
    """Read the complete events of a CSV log. An invalid timestamp drops the event, or fails the job if ``strict``.

    ``columns`` may include ``seq`` (the event's position in the log) and ``time_ts`` (its ``time:timestamp``).
    Materialize the result before reusing it, so the text is parsed only once and the positions stay stable.
    """
    headers = (
        {**LOG_HEADERS, "time_ts": LOG_TIME_HEADER}
        if "time_ts" in columns
        else LOG_HEADERS
    )
    df = _scan_csv(
        spark,
        path,
        "event log",
        ",",
        multiline,
        position="seq" if "seq" in columns else None,
    )
    df = _rename_required_columns(df, headers, "event log", path)
    text_columns = {name: f"_{name}_text" for name in headers if name.endswith("_ts")}
    timestamp_exprs = {
        name: parse_utc(text_col, strict) for name, text_col in text_columns.items()
    }
    return drop_incomplete(
        with_pushdown_barrier(df.withColumnsRenamed(text_columns), **timestamp_exprs)
    ).select(*columns)


def _write_in_event_order(df: DataFrame, columns: Sequence[Column], path: str) -> None:
    """Write CSV in event order. The sort range-partitions on the full key, so a very long case spans several files."""
    writer = safe_overwrite_writer(order_events(df).select(*columns), path)
    writer.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).csv(path, **CSV_OPTIONS)


def write_event_log(log_df: DataFrame, path: str) -> None:
    """Overwrite the CSV log at ``path``, ordered by case, start, end and ``seq``."""
    columns = [
        col("case_id").alias(LOG_HEADERS["case_id"]),
        col("activity").alias(LOG_HEADERS["activity"]),
        format_utc("start_ts").alias(LOG_HEADERS["start_ts"]),
        format_utc("end_ts").alias(LOG_HEADERS["end_ts"]),
        format_utc("start_ts").alias(LOG_TIME_HEADER),
    ]
    _write_in_event_order(log_df, columns, path)


def write_transitions(report_df: DataFrame, path: str) -> None:
    """Overwrite the CSV report from ``build_waiting_transitions`` at ``path``, in case and event order."""
    columns = [
        col("case_id").alias(LOG_HEADERS["case_id"]),
        col("activity").alias(LOG_HEADERS["activity"]),
        col("next_activity"),
        format_utc("start_ts").alias(LOG_HEADERS["start_ts"]),
        format_utc("end_ts").alias(LOG_HEADERS["end_ts"]),
        format_utc("next_start").alias("next_start"),
        col("raw_gap_min"),
        col("waiting_min"),
        col("start_date").alias("date"),
        *(
            when(col(flag), "True").otherwise("False").alias(flag)
            for flag in ("is_holiday", "is_weekend")
        ),
        col("day_type"),
    ]
    _write_in_event_order(report_df, columns, path)
