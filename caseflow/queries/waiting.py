"""Queries for wait times between consecutive procedures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.calendar import is_weekend, time_of_day
from caseflow.jobs.discovery import write_transitions_report
from caseflow.operators import waiting
from caseflow.operators.calendars import count_rows_by_holiday
from caseflow.plans.lineage import new_scratch_path
from caseflow.queries import inputs
from caseflow.queries import shared_sql as sql
from caseflow.sources.tables import read_table

_FLAGGED_CTE = f"""{sql.HOLIDAYS},
flagged AS (
    SELECT *, start_ts::DATE AS start_date, start_date IN (FROM holidays) AS is_holiday,
           isodow(start_ts) >= 6 AS is_weekend, if(is_weekend, 'weekend', 'weekday') AS week_part
    FROM transitions
)"""

_SEGMENTED_CTE = f"""{sql.LOG}, {_FLAGGED_CTE},
segmented AS (
    SELECT unnest(['time_of_day', 'week_part', 'day_type']) AS dimension,
           unnest([{sql.time_of_day('start_ts')}, week_part, if(is_holiday, 'holiday', week_part)]) AS segment,
           waiting_min
    FROM flagged
    WHERE waiting_min > 0
)"""


def holiday_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the log rows starting on each US and Massachusetts holiday in the years that the log covers."""
    return count_rows_by_holiday(read_table(spark, sf_dir, "journey_log"))


HOLIDAY_CALENDAR_SQL = f"""
WITH {sql.HOLIDAYS}
SELECT holiday_date, count(seq) AS n_rows
FROM holidays LEFT JOIN journey_log ON start_ts::DATE = holiday_date
GROUP BY holiday_date
"""


def waiting_transitions_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the CSV report of wait times between grouped procedures, with holiday and weekend flags."""
    return write_transitions_report(
        inputs.read_grouped_steps(spark, sf_dir), new_scratch_path(spark, "reports")
    )


WAITING_TRANSITIONS_SQL = f"""
WITH {sql.GROUPED_LOG}, {_FLAGGED_CTE}
SELECT seq, case_id, activity, next_activity, start_ts, end_ts, next_start, raw_gap_min, waiting_min,
       start_date, is_holiday, is_weekend, if(is_holiday, 'holiday', week_part) AS day_type
FROM flagged
"""


def waiting_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median, p90, p95 and p99 wait times by day/night, weekday/weekend and holiday."""
    return waiting.wait_summary(
        waiting.compute_segment_wait_distribution(inputs.steps(spark, sf_dir))
    )


WAIT_SUMMARY_SQL = f"""
WITH {_SEGMENTED_CTE},
segments(dimension, segment) AS (
    VALUES ('time_of_day', 'day'), ('time_of_day', 'night'), ('week_part', 'weekday'), ('week_part', 'weekend'),
           ('day_type', 'holiday'), ('day_type', 'weekend'), ('day_type', 'weekday')
),
figures AS (
    SELECT dimension, segment, count(waiting_min) AS n,
           [round_even(round(q * 100, 4), 0) / 100 FOR q IN quantile_cont(waiting_min, [0.5, 0.9, 0.95, 0.99])] AS p
    FROM segments LEFT JOIN segmented USING (dimension, segment)
    GROUP BY dimension, segment
)
SELECT dimension, segment, n, p[1] AS median, p[2] AS p90, p[3] AS p95, p[4] AS p99 FROM figures
"""


def waiting_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics of log-scaled wait times for each calendar segment."""
    return waiting.wait_box_stats(
        waiting.compute_segment_wait_distribution(inputs.steps(spark, sf_dir))
    )


WAIT_BOX_STATS_SQL = f"""
WITH {_SEGMENTED_CTE},
scaled AS (SELECT dimension, segment, ln(1 + waiting_min) AS v FROM segmented),
boxes AS (
    SELECT dimension, segment, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM scaled
    GROUP BY dimension, segment
)
SELECT dimension, segment, count(*) AS n, avg(v) AS mean, q1, median, q3,
       least(min(v) FILTER (v >= low), q1) AS whisker_lo, greatest(max(v) FILTER (v <= high), q3) AS whisker_hi,
       count(*) FILTER (v < low - 1e-12 OR v > high + 1e-12) AS n_outliers
FROM scaled JOIN boxes USING (dimension, segment)
GROUP BY dimension, segment, q1, median, q3
"""


def waiting_ecdf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the empirical cumulative distribution (ECDF) of wait times for each calendar segment."""
    return waiting.wait_ecdf(
        waiting.compute_segment_wait_distribution(inputs.steps(spark, sf_dir))
    )


WAIT_ECDF_SQL = f"""
WITH {_SEGMENTED_CTE}
SELECT dimension, segment, waiting_min, count(*) AS n, ecdf
FROM (SELECT *, cume_dist() OVER (PARTITION BY dimension, segment ORDER BY waiting_min) AS ecdf FROM segmented)
GROUP BY ALL
"""


def approx_wait_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate day and night wait time percentiles, per month and overall."""
    return waiting.estimate_monthly_wait_percentiles(inputs.steps(spark, sf_dir))


def wait_distribution_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the distance between wait time distributions for night vs. day and weekend vs. weekday."""
    return waiting.compare_waits(
        inputs.steps(spark, sf_dir),
        night_vs_day=time_of_day("start_ts") == "night",
        weekend_vs_weekday=is_weekend("start_ts"),
    )


WAIT_DISTANCES_SQL = f"""
WITH {sql.LOG},
sides AS (
    SELECT unnest(['night_vs_day', 'weekend_vs_weekday']) AS comparison,
           unnest([{sql.time_of_day('start_ts')} = 'night', isodow(start_ts) >= 6]) AS is_a, waiting_min
    FROM transitions
    WHERE waiting_min > 0
),
ranked AS (
    SELECT comparison, is_a, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           abs(count(*) FILTER (is_a) OVER rising / nullif(count(*) FILTER (is_a) OVER whole, 0)
               - count(*) FILTER (NOT is_a) OVER rising / nullif(count(*) FILTER (NOT is_a) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY comparison), rising AS (PARTITION BY comparison ORDER BY waiting_min)
)
SELECT comparison, count(*) FILTER (is_a) AS n_a, count(*) FILTER (NOT is_a) AS n_b, max(gap) AS max_ecdf_gap,
       (sum(mid_rank) FILTER (is_a) - n_a * (n_a + 1) / 2) / nullif(n_a * n_b, 0) AS prob_a_longer
FROM (SELECT unnest(['night_vs_day', 'weekend_vs_weekday']) AS comparison) LEFT JOIN ranked USING (comparison)
GROUP BY comparison
"""


def site_calendar_waits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare wait times on special days in the hospital's site calendar with those on ordinary days."""
    return waiting.summarize_waits_by_occasion(
        inputs.steps(spark, sf_dir), read_table(spark, sf_dir, "site_calendar")
    )


WAITS_BY_OCCASION_SQL = f"""
WITH {sql.LOG},
occasions AS (SELECT DISTINCT calendar_date, coalesce(occasion, 'unnamed') AS listed FROM site_calendar)
SELECT listed IS NOT NULL AS is_special, coalesce(listed, 'ordinary') AS occasion,
       count(DISTINCT start_ts::DATE) AS n_days, count(*) AS n,
       avg(waiting_min) AS mean_min, median(waiting_min) AS median_min
FROM transitions LEFT JOIN occasions ON calendar_date = start_ts::DATE
WHERE waiting_min > 0
GROUP BY listed
"""
