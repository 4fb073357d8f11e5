"""Path variant and pattern mining queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.jobs.release import DEFAULT_MIN_CASES, release_log
from caseflow.operators import patterns, variants
from caseflow.operators.eventual_order import count_eventually_follows
from caseflow.plans.lineage import new_scratch_path
from caseflow.queries import inputs
from caseflow.queries import shared_sql as sql

_PATHS_CTE = f"{sql.LOG}, paths AS (SELECT case_id, list(activity ORDER BY step_no) AS path FROM steps GROUP BY case_id)"


def path_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the path variants shared by multiple encounters, with their frequency and mean duration."""
    return variants.find_frequent_variants(inputs.events(spark, sf_dir))


SHARED_PATHS_SQL = f"""
WITH {_PATHS_CTE}
SELECT min(case_id) AS first_case_id, path, count(*) AS n_cases, count(*) / (SELECT count(*) FROM paths) AS case_share,
       avg(greatest(duration_min, 0)) AS mean_duration_min
FROM paths JOIN extents USING (case_id)
GROUP BY path
HAVING count(*) >= 2
"""


def case_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag each encounter with its path variant, flagging the top variants covering 80% of encounters as mainstream."""
    return variants.tag_variants(inputs.events(spark, sf_dir))


CASE_VARIANTS_SQL = f"""
WITH {_PATHS_CTE},
variants AS (
    SELECT path, min(case_id) AS variant_id, count(*) AS variant_size, row_number() OVER by_size AS variant_rank,
           5 * (sum(count(*)) OVER by_size - count(*)) < 4 * sum(count(*)) OVER () AS is_mainstream
    FROM paths
    GROUP BY path
    WINDOW by_size AS (ORDER BY count(*) DESC, min(case_id))
)
SELECT case_id, len(path) AS n_events, variant_id, variant_size, variant_rank, is_mainstream
FROM paths JOIN variants USING (path)
"""


def frequent_subpaths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find subpaths of three to five consecutive procedures that recur across encounters."""
    return patterns.mine_frequent_subpaths(inputs.events(spark, sf_dir))


COMMON_SUBPATHS_SQL = f"""
WITH {sql.LOG},
ahead AS (
    SELECT case_id, list(activity) OVER five AS following_names, list(start_ts) OVER five AS starts
    FROM steps
    WINDOW five AS (PARTITION BY case_id ORDER BY step_no ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
)
SELECT following_names[:k] AS subpath, count(*) AS n, count(DISTINCT case_id) AS n_cases,
       avg({sql.minutes('starts[1]', 'starts[k]')}) AS mean_min
FROM (SELECT *, unnest(range(3, len(starts) + 1)) AS k FROM ahead)
GROUP BY subpath
HAVING n_cases >= 2 AND 100 * n_cases >= (SELECT count(*) FROM extents)
"""


def eventually_follows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count procedure pairs where one follows the other, directly or indirectly, within an encounter."""
    return count_eventually_follows(inputs.events(spark, sf_dir))


def frequent_activity_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four procedures that co-occur in encounters, in any order."""
    return patterns.mine_frequent_itemsets(inputs.events(spark, sf_dir))


def frequent_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent sequences of two to four procedures, allowing other procedures in between."""
    return patterns.mine_frequent_sequences(inputs.events(spark, sf_dir))


def release_pseudonymous_log(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    secret: str = "release-42:",
    min_cases: int = DEFAULT_MIN_CASES,
) -> DataFrame:
    """Publish a log to ``root`` without original IDs, exact dates or paths with fewer than ``min_cases`` encounters.

    The default ``secret`` is for testing only: anyone who knows it can run a dictionary attack on encounter IDs.
    """
    return release_log(
        inputs.events(spark, sf_dir),
        root or new_scratch_path(spark, "release"),
        secret,
        min_cases,
    ).log
