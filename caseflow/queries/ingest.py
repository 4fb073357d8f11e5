"""Ingestion and data quality checks for raw exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseflow.jobs.ingest import ExportLoader, audit_export
from caseflow.jobs.recovery import MONTH_FIRST_FORMATS, RecoverableLog
from caseflow.operators.cleaning import DEFAULT_COHORT_SIZE, clean_first_cases
from caseflow.plans.lineage import new_scratch_path
from caseflow.queries import shared_sql as sql
from caseflow.sources.tables import read_table


def ingest_export_files(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Load export files with differing headers into one log under ``root``, quarantining invalid files and lines."""
    loader = ExportLoader(spark, root or new_scratch_path(spark, "loaded-exports"))
    loader.load(read_table(spark, sf_dir, "export_lines"))
    return loader.events()


EXPORT_FILE_EVENTS_SQL = f"""
WITH lines AS (
    SELECT line_id, file_name, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) || ';' AS ended
    FROM export_lines
),
records AS (
    SELECT line_id, file_name, is_header,
           [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(ended, '("(?:[^"]|"")*"|[^";]*);', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(ended, '(("([^"]|"")*"|[^";]*);)*')
),
headers AS (SELECT file_name, [trim(f, ' ') FOR f IN fields] AS titles FROM records WHERE is_header),
raw AS (
    SELECT line_id, file_name,
           fields[list_position(titles, 'ENCOUNTER')] AS encounter,
           fields[list_position(titles, 'DESCRIPTION')] AS description,
           fields[list_position(titles, 'START')] AS start_text,
           fields[list_position(titles, 'STOP')] AS stop_text
    FROM records JOIN headers USING (file_name)
    WHERE NOT is_header AND len(fields) = len(titles) AND list_contains(titles, 'DESCRIPTION')
)
SELECT line_id, file_name, {sql.null_if_missing('encounter')} AS case_id,
       coalesce({sql.null_if_missing('description')}, 'UNKNOWN_ACTIVITY') AS activity,
       {sql.try_parse_timestamp('start_text')} AS start_ts, {sql.try_parse_timestamp('stop_text')} AS end_ts
FROM raw
WHERE case_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
"""


def cohort_first_cases(
    spark: SparkSession, sf_dir: str, n_cases: int = DEFAULT_COHORT_SIZE
) -> DataFrame:
    """Return all cleaned events of the first ``n_cases`` encounters in export order."""
    return clean_first_cases(read_table(spark, sf_dir, "raw_procedures"), n_cases)


FIRST_CASES_SQL = f"""
WITH {sql.RAW},
ranked AS (SELECT case_id, (row_number() OVER (ORDER BY min(seq)))::INT AS case_rank FROM cleaned GROUP BY case_id)
SELECT seq AS row_id, case_rank, case_id, activity, start_ts, end_ts
FROM cleaned JOIN ranked USING (case_id)
WHERE case_rank <= 50
"""


def raw_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data quality issues in the raw export, and count and quarantine the rows dropped by cleaning."""
    return audit_export(
        read_table(spark, sf_dir, "raw_procedures"),
        new_scratch_path(spark, "quarantine"),
    )


RAW_QUALITY_SQL = f"""
WITH {sql.RAW},
flawed AS (
    SELECT row_id, unnest([
        if(case_id IS NULL, 'missing_encounter', NULL),
        if({sql.null_if_missing('description')} IS NULL, 'missing_description', NULL),
        if(start_ts IS NULL, 'bad_start', NULL),
        if(end_ts IS NULL, 'bad_stop', NULL),
        if(end_ts < start_ts, 'stop_before_start', NULL),
        if(end_ts = start_ts, 'zero_length', NULL),
        if(row_id > min(row_id) OVER (PARTITION BY encounter, description, start_text, stop_text), 'repeated', NULL),
        if(case_id IS NULL OR start_ts IS NULL OR end_ts IS NULL, 'dropped', NULL)]) AS issue
    FROM parsed
),
issues AS (
    SELECT unnest(['missing_encounter', 'missing_description', 'bad_start', 'bad_stop',
                   'stop_before_start', 'zero_length', 'repeated', 'dropped']) AS issue
)
SELECT issue, count(row_id) AS n_rows, n_rows / (SELECT greatest(count(*), 1) FROM raw_procedures) AS share,
       min(row_id) AS first_row_id
FROM issues LEFT JOIN flawed USING (issue)
GROUP BY issue
"""


def recover_quarantined_rows(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    timestamp_formats: Sequence[str] = MONTH_FIRST_FORMATS,
) -> DataFrame:
    """Reparse quarantined rows with additional ``timestamp_formats`` and return the outcome for each row."""
    event_log = RecoverableLog(spark, root or new_scratch_path(spark, "recovered-log"))
    event_log.ingest(read_table(spark, sf_dir, "raw_procedures"))
    event_log.recover(timestamp_formats)
    return event_log.outcomes()
