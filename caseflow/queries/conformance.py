"""Conformance checks against the care standard, and anomaly scores based on observed paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import conformance
from caseflow.operators.alignment import alignment_costs
from caseflow.queries import inputs
from caseflow.queries import shared_sql as sql
from caseflow.sources.tables import read_table

_ALLOWED_EDGES_CTE = f"""{sql.LOG},
listed AS (SELECT from_name, to_name, list(DISTINCT pathway) AS pathways FROM pathway_edges GROUP BY ALL),
checked AS (
    SELECT m.*, pathways
    FROM moves m
    LEFT JOIN listed l ON l.from_name IS NOT DISTINCT FROM m.from_name AND l.to_name IS NOT DISTINCT FROM m.to_name
)"""


def _read_pathway_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pathway_edges")


def conformance_case_fitness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each encounter by the fraction of its moves that the care standard allows."""
    return conformance.case_fitness(
        inputs.events(spark, sf_dir), _read_pathway_edges(spark, sf_dir)
    )


CASE_FITNESS_SQL = f"""
WITH {_ALLOWED_EDGES_CTE}
SELECT case_id, count(*) AS n_moves, count(*) - count(pathways) AS n_deviations, count(pathways) / count(*) AS fitness,
       min(move_no) FILTER (pathways IS NULL) AS first_deviation
FROM checked
GROUP BY case_id
"""


def conformance_deviations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify moves as conforming, deviating or unused relative to the care standard."""
    return conformance.move_deviations(
        inputs.steps(spark, sf_dir), _read_pathway_edges(spark, sf_dir)
    )


MOVE_DEVIATIONS_SQL = f"""
WITH {_ALLOWED_EDGES_CTE}
SELECT from_name, to_name, if(pathways IS NULL, 'deviation', 'conforming') AS status, count(*) AS n_moves,
       count(DISTINCT case_id) AS n_cases, coalesce(len(pathways), 0) AS n_pathways
FROM checked
GROUP BY from_name, to_name, pathways
UNION ALL
SELECT from_name, to_name, 'unused', 0, 0, len(pathways)
FROM listed l
ANTI JOIN moves m ON l.from_name IS NOT DISTINCT FROM m.from_name AND l.to_name IS NOT DISTINCT FROM m.to_name
"""


def pathway_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each encounter to the care pathway that matches the largest number of its moves."""
    return conformance.assign_pathways(
        inputs.steps(spark, sf_dir), _read_pathway_edges(spark, sf_dir)
    )


PATHWAY_ASSIGNMENT_SQL = f"""
WITH {_ALLOWED_EDGES_CTE},
best AS (
    SELECT case_id, pathway, count(*) AS votes
    FROM (SELECT case_id, unnest(pathways) AS pathway FROM checked)
    GROUP BY case_id, pathway
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY votes DESC, pathway) = 1
)
SELECT case_id, pathway, event_count + 1 AS n_moves, coalesce(votes, 0) AS n_explained,
       n_explained = n_moves AS fits_fully
FROM extents LEFT JOIN best USING (case_id)
"""


def pathway_wait_breaches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the transitions whose waiting time exceeds the care standard's limit."""
    return conformance.wait_breaches(
        inputs.steps(spark, sf_dir), _read_pathway_edges(spark, sf_dir)
    )


WAIT_BREACHES_SQL = f"""
WITH {sql.LOG}
SELECT seq, case_id, activity, next_activity, waiting_min, min(max_wait_min) AS limit_min
FROM transitions JOIN pathway_edges ON from_name = activity AND to_name = next_activity
WHERE waiting_min > max_wait_min
GROUP BY ALL
"""


def conformance_alignment_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum number of skipped and extra steps to align each encounter with an allowed path."""
    return alignment_costs(
        inputs.events(spark, sf_dir), _read_pathway_edges(spark, sf_dir)
    )


def unusual_path_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each encounter's path by surprisal to detect anomalies without a care standard."""
    return conformance.path_surprise(inputs.steps(spark, sf_dir))


PATH_SURPRISE_SQL = f"""
WITH {sql.LOG}
SELECT case_id, count(*) AS n_moves, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM (
    SELECT case_id,
           ln(count(*) OVER (PARTITION BY from_name) / count(*) OVER (PARTITION BY from_name, to_name)) AS surprise
    FROM moves
)
GROUP BY case_id
"""
