"""Streaming jobs that process all available files of a source table and then stop.

``root`` is the directory where a job stores its tables. Rerunning with the same ``root`` resumes the job;
omitting it starts a new run in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.lineage import new_scratch_path
from caseflow.queries import shared_sql as sql
from caseflow.queries.models import ensure_serving_model
from caseflow.sources.tables import read_table, stream_table
from caseflow.streaming.alerts import StallAlerts
from caseflow.streaming.boards import CaseSummaryTable, HourlyMetricsTable
from caseflow.streaming.episodes import EpisodeTable
from caseflow.streaming.ingest import LiveLog
from caseflow.streaming.process_map import LiveProcessMap
from caseflow.streaming.scoring import RequestScorer


def stream_ingest(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Clean raw export files as they arrive and append them to the event log exactly once."""
    job = LiveLog(spark, root or new_scratch_path(spark, "live-log"))
    return job.catch_up(stream_table(spark, sf_dir, "raw_procedures"))


CLEAN_EVENTS_SQL = f"WITH {sql.RAW} FROM cleaned"


def stream_hourly_dashboard(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a live table of hourly procedure counts and mean durations against the 60-minute target."""
    job = HourlyMetricsTable(spark, root or new_scratch_path(spark, "hourly-board"))
    return job.catch_up(stream_table(spark, sf_dir, "raw_procedures"))


HOURLY_FIGURES_SQL = f"""
WITH {sql.RAW}
SELECT date_trunc('hour', start_ts) AS hour_ts, count(*) AS n_events, avg(duration_min) AS mean_min,
       max(duration_min) AS max_min, round(mean_min, 10) > 60 AS over_target
FROM arrivals
GROUP BY 1
"""


def stream_case_summaries(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a live table of each encounter's time span, event count and latest procedure."""
    job = CaseSummaryTable(spark, root or new_scratch_path(spark, "case-board"))
    return job.catch_up(stream_table(spark, sf_dir, "journey_log"))


CASE_BOARD_SQL = f"""
WITH {sql.LOG}
SELECT extents.*, activity AS last_activity FROM extents JOIN steps USING (case_id) WHERE next_start IS NULL
"""


def stream_process_map(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the process map and its wait times, handling out-of-order events."""
    job = LiveProcessMap(spark, root or new_scratch_path(spark, "live-map"))
    return job.catch_up(stream_table(spark, sf_dir, "journey_log"))


EDGE_WAITS_SQL = f"""
WITH {sql.LOG}
SELECT activity, next_activity, count(*) AS n, count(*) FILTER (waiting_min > 0) AS n_waited,
       avg(waiting_min) AS mean_wait_min
FROM transitions
GROUP BY activity, next_activity
"""


def stream_case_episodes(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each encounter's incoming events into episodes of care, splitting on gaps of over an hour."""
    job = EpisodeTable(spark, root or new_scratch_path(spark, "episodes"))
    return job.catch_up(stream_table(spark, sf_dir, "journey_log"))


EPISODES_SQL = f"""
WITH {sql.LOG},
marked AS (
    SELECT *, start_ts > INTERVAL 60 MINUTES + max(greatest(start_ts, end_ts)) OVER (
        PARTITION BY case_id ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_pause
    FROM steps
)
SELECT case_id, min(start_ts) AS episode_start, max(greatest(start_ts, end_ts)) AS episode_end, count(*) AS n_events
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY case_id ORDER BY step_no) AS episode_no FROM marked)
GROUP BY case_id, episode_no
"""


def stream_stalled_case_alerts(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Emit live alerts for patients who wait more than 60 minutes after a procedure."""
    job = StallAlerts(
        spark,
        root or new_scratch_path(spark, "alerts"),
        read_table(spark, sf_dir, "pathway_edges"),
    )
    return job.catch_up(stream_table(spark, sf_dir, "journey_log"))


STALL_ALERTS_SQL = f"""
WITH {sql.LOG}
SELECT seq, case_id, activity, end_ts + INTERVAL 60 MINUTES AS due_ts,
       if(next_start IS NULL, 'open', 'resumed') AS status, next_start AS resumed_ts
FROM steps
WHERE next_start > due_ts
   OR (next_start IS NULL AND (SELECT max(start_ts) FROM events) > due_ts
       AND NOT EXISTS (FROM pathway_edges WHERE from_name = activity AND to_name IS NULL))
"""


def stream_score_requests(
    spark: SparkSession, sf_dir: str, root: str | None = None, models: str | None = None
) -> DataFrame:
    """Score a stream of procedure lists with the saved model, once per request.

    Uses the latest model in ``models`` (default: ``<root>/models``). A model is trained only if none exists.
    """
    root = root or new_scratch_path(spark, "live-predictions")
    job = RequestScorer(
        spark, root, ensure_serving_model(spark, sf_dir, models or f"{root}/models")
    )
    predictions = job.catch_up(stream_table(spark, sf_dir, "procedure_requests"))
    return predictions.select(
        "request_id", "requested_ts", "event_count", "prediction_minutes"
    )
