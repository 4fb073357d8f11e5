"""Model inputs: vocabularies, feature rows, splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseflow.models.monitoring import input_drift
from caseflow.operators import splits
from caseflow.operators.activities import activity_coverage
from caseflow.operators.cases import summarize_cases, get_positive_duration_cases
from caseflow.operators.features import (
    Vocabulary,
    build_case_features,
    featurize_procedures,
    pack_counts,
)
from caseflow.operators.histories import build_history_features
from caseflow.plans.lineage import materialize
from caseflow.queries import inputs
from caseflow.queries import shared_sql as sql
from caseflow.sources.tables import read_table


def encounter_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each encounter's start, end, event count and duration."""
    return summarize_cases(inputs.read_complete_events(spark, sf_dir))


ENCOUNTER_SUMMARIES_SQL = f"""
WITH {sql.LOG}
SELECT case_id, encounter_start, encounter_end, event_count,
       duration_min AS encounter_duration_minutes, duration_min / 60 AS total_hours
FROM cases
"""


def top_activities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most frequent procedures (the feature vocabulary) and their cumulative share of events."""
    return activity_coverage(inputs.read_procedures(spark, sf_dir))


TOP_ACTIVITIES_SQL = f"""
WITH {sql.LOG}
SELECT procedure_name AS activity, (row_number() OVER by_count)::INT AS activity_rank, count(*) AS n_events,
       count(DISTINCT case_id) AS n_cases, sum(count(*)) OVER by_count / sum(count(*)) OVER () AS cumulative_share
FROM events
GROUP BY procedure_name
WINDOW by_count AS (ORDER BY count(*) DESC, procedure_name)
QUALIFY activity_rank <= 50
"""


def featurize_procedure_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert submitted procedure lists to feature rows using the training vocabulary."""
    requests_df = read_table(spark, sf_dir, "procedure_requests").dropDuplicates(
        ["request_id"]
    )
    df = pack_counts(
        featurize_procedures(
            requests_df, Vocabulary.of_events(inputs.read_procedures(spark, sf_dir))
        )
    )
    unknown_count = (col("event_count") - col("known_count")).alias("unknown_count")
    return df.select("request_id", "event_count", "proc_counts", unknown_count)


REQUEST_FEATURES_SQL = f"""
WITH {sql.LOG}, {sql.VOCABULARY},
requests AS (
    SELECT DISTINCT request_id,
           [{sql.trimmed('entry')} FOR entry IN coalesce(procedure_names, []) IF entry IS NOT NULL] AS entries,
           (SELECT coalesce(list(term ORDER BY term), []) FROM vocabulary) AS terms
    FROM procedure_requests
)
SELECT request_id, len(entries) AS event_count,
       [len([entry FOR entry IN entries IF entry = term]) FOR term IN terms] AS proc_counts,
       len([entry FOR entry IN entries IF NOT list_contains(terms, entry)]) AS unknown_count
FROM requests
"""


def event_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per event with point-in-time features and prediction targets."""
    return build_history_features(inputs.events(spark, sf_dir)).drop("encounter_start")


EVENT_FEATURES_SQL = f"""
WITH {sql.LOG}
SELECT seq, case_id, step_no, activity, prev_activity,
       lag(waiting_min) OVER (PARTITION BY case_id ORDER BY step_no) AS prev_wait_min,
       {sql.minutes('encounter_start', 'start_ts')} AS elapsed_min,
       row_number() OVER (PARTITION BY case_id, activity ORDER BY step_no) - 1 AS n_same_before,
       (isodow(start_ts) - 1)::INT AS weekday_no, hour(start_ts)::INT AS start_hour,
       next_activity, waiting_min, {sql.minutes('end_ts', 'encounter_end')} AS remaining_min
FROM steps JOIN extents USING (case_id) LEFT JOIN (SELECT seq, waiting_min FROM transitions) USING (seq)
"""


def split_random(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible random split of encounters into 80% training and 20% validation."""
    cases_df = get_positive_duration_cases(inputs.read_complete_events(spark, sf_dir))
    return splits.split_random(cases_df).select(
        "case_id", "encounter_start", "duration_min", "split"
    )


RANDOM_SPLIT_SQL = f"""
WITH {sql.LOG}
SELECT case_id, encounter_start, duration_min,
       if(('0x' || md5('42:' || case_id)[:8])::BIGINT < 0.2 * 2 ** 32, 'validation', 'train') AS split
FROM cases
"""


def split_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out the latest 20% of encounters for validation; every training encounter starts earlier."""
    cases_df = get_positive_duration_cases(
        inputs.read_complete_events(spark, sf_dir)
    ).select("case_id", "encounter_start")
    return splits.split_by_time(materialize(cases_df))


TIME_SPLIT_SQL = f"WITH {sql.LOG}, {sql.TIME_SPLIT} SELECT case_id, encounter_start, split FROM split_cases"


def sample_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible 10% sample of whole encounters, which is less biased than the first N in the file."""
    return splits.sample_whole_cases(inputs.read_complete_events(spark, sf_dir))


CASE_SAMPLE_SQL = """
FROM journey_log
WHERE COLUMNS(*) IS NOT NULL AND ('0x' || md5('sample-42:' || case_id)[:8])::BIGINT < 0.1 * 2 ** 32
"""


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature drift between the training set and the most recent encounters."""
    return input_drift(
        splits.split_by_time(
            materialize(build_case_features(inputs.read_procedures(spark, sf_dir)))
        )
    )


FEATURE_DRIFT_SQL = f"""
WITH {sql.LOG}, {sql.VOCABULARY}, {sql.TIME_SPLIT},
observed AS (
    SELECT 'event_count' AS feature, event_count AS n, split FROM split_cases
    UNION ALL
    SELECT 'proc_count__' || term, n, split FROM split_cases JOIN term_counts USING (case_id)
),
shares AS (
    SELECT feature, n,
           count(*) FILTER (split = 'train') / (SELECT nullif(count(*), 0) FROM split_cases WHERE split = 'train') AS t,
           count(*) FILTER (split <> 'train') / (SELECT count(*) FROM split_cases WHERE split <> 'train') AS v
    FROM observed
    GROUP BY feature, n
)
SELECT feature, sum(n * t) AS train_mean, sum(n * v) AS validation_mean, sum(abs(t - v)) / 2 AS distance
FROM shares
GROUP BY feature
"""
