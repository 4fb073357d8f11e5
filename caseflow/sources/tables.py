"""Parquet I/O for the hospital's source tables, which are read with explicit schemas, and for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources.folders import exists, reading, safe_overwrite_writer

_EVENT_FIELDS_DDL = (
    "case_id string, activity string, start_ts timestamp_ntz, end_ts timestamp_ntz"
)

SCHEMAS = {
    "journey_log": f"seq bigint, {_EVENT_FIELDS_DDL}",
    "journey_updates": f"update_id bigint, seq bigint, changed_ts timestamp_ntz, is_void boolean, {_EVENT_FIELDS_DDL}",
    "raw_procedures": (
        "row_id bigint, start_text string, stop_text string, patient string, encounter string, "
        "procedure_code string, description string, remark string"
    ),
    "export_lines": "line_id bigint, file_name string, line_text string",
    "procedure_requests": "request_id bigint, requested_ts timestamp_ntz, procedure_names array<string>",
    "stay_estimates": (
        "estimate_id bigint, case_id string, estimator string, issued_ts timestamp_ntz, estimate_minutes double"
    ),
    "pathway_edges": "edge_id bigint, pathway string, from_name string, to_name string, max_wait_min int",
    "site_rules": "rule_id bigint, term string, group_name string",
    "site_calendar": "calendar_date date, occasion string",
}

DEFAULT_BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    path = f"{folder}/{name}.parquet"
    with reading(spark, f"{name} table", path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a file stream, oldest file first, including files added later."""
    if not exists(spark, f"{folder}/{name}.parquet"):
        raise FileNotFoundError(f"There is no {name} table in {folder}")
    # A streaming source path must be a folder or a glob; the braces make it a glob, so a single file works too.
    pattern = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )


def read_output(spark: SparkSession, path: str, source_name: str) -> DataFrame:
    """Read a job's Parquet output; ``source_name`` identifies it in the error if it is missing."""
    with reading(spark, source_name, path):
        return spark.read.parquet(path)


def write_output(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table. Each count column's metadata names the activity that it counts."""
    return read_output(spark, path, "feature table")


def write_features(features_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the feature table, including column metadata, and read it back."""
    safe_overwrite_writer(features_df, path).parquet(path)
    return read_features(features_df.sparkSession, path)
