"""Incremental updates that apply late events, corrections and cancellations to stored tables.

``root`` is the table's storage path. Rerunning with the same ``root``, even after an interruption, applies only
new updates and produces the same table and report as a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.jobs.corrections import (
    CaseSummaryTable,
    EventLogTable,
    ProcessMapTable,
    split_update_batches,
)
from caseflow.plans.lineage import new_scratch_path
from caseflow.queries import shared_sql as sql
from caseflow.sources.tables import read_table

_MERGED_CTE = """
winners AS (SELECT DISTINCT ON (seq) * FROM journey_updates ORDER BY seq, changed_ts DESC, update_id DESC),
merged AS (
    SELECT seq, case_id, activity, start_ts, end_ts, 'original' AS origin FROM journey_log ANTI JOIN winners USING (seq)
    UNION ALL
    SELECT seq, case_id, activity, start_ts, end_ts, if(seq IN (SELECT seq FROM journey_log), 'corrected', 'added')
    FROM winners
    WHERE NOT is_void
)"""

_OLD_AND_NEW_CTE = f"{_MERGED_CTE}, {sql.build_log_ctes(prefix='old_')}, {sql.build_log_ctes('merged', prefix='new_')}"


def merge_log_updates(
    spark: SparkSession, sf_dir: str, root: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Write the event log, merge the updates in arrival order, and return the resulting table."""
    table = EventLogTable(spark, root or new_scratch_path(spark, "log"))
    table.create(read_table(spark, sf_dir, "journey_log"))
    for batch in split_update_batches(
        read_table(spark, sf_dir, "journey_updates"), n_batches
    ):
        table.merge(batch)
    return table.read()


MERGED_LOG_SQL = f"WITH {_MERGED_CTE} FROM merged"


def refresh_case_summaries(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored encounter summaries and return the changes."""
    log_df = read_table(spark, sf_dir, "journey_log")
    table = CaseSummaryTable(spark, root or new_scratch_path(spark, "case-summaries"))
    table.create(log_df)
    return table.refresh(log_df, read_table(spark, sf_dir, "journey_updates"))


SUMMARY_CHANGES_SQL = f"""
WITH {_OLD_AND_NEW_CTE}
SELECT case_id,
       CASE WHEN o.event_count IS NULL THEN 'added' WHEN n.event_count IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       n.encounter_start, n.encounter_end, n.event_count, n.duration_min, o.duration_min AS old_duration_min
FROM old_cases o FULL JOIN new_cases n USING (case_id)
WHERE (o.encounter_start, o.encounter_end, o.event_count)
      IS DISTINCT FROM (n.encounter_start, n.encounter_end, n.event_count)
"""


def refresh_process_map(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored process map, recomputing only the encounters affected by updates."""
    log_df = read_table(spark, sf_dir, "journey_log")
    table = ProcessMapTable(spark, root or new_scratch_path(spark, "process-map"))
    table.create(log_df)
    return table.refresh(log_df, read_table(spark, sf_dir, "journey_updates"))


EDGE_CHANGES_SQL = f"""
WITH {_OLD_AND_NEW_CTE}
SELECT activity, next_activity, count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_after
FROM (SELECT *, false AS is_new FROM old_transitions UNION ALL SELECT *, true FROM new_transitions)
GROUP BY activity, next_activity
"""
