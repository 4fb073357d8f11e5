"""Dashboard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.calendar import ALL_DAY, ALL_WEEKS
from caseflow.jobs.dashboard import Dashboard
from caseflow.operators import arrivals
from caseflow.queries import inputs
from caseflow.queries import shared_sql as sql
from caseflow.sources.tables import read_table


def _load_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    return Dashboard(read_table(spark, data_dir, "raw_procedures"))


def arrival_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw procedure's duration and the calendar labels used by the dashboard filters."""
    return arrivals.with_arrival_labels(
        arrivals.parse_arrivals(read_table(spark, sf_dir, "raw_procedures"))
    )


ARRIVAL_VIEW_SQL = f"""
WITH {sql.RAW}
SELECT row_id, start_ts, duration_min, start_ts::DATE AS arrival_date, hour(start_ts)::INT AS arrival_hour,
       time_of_day, dayname(start_ts) AS day_name, strftime(start_ts, '%A, %d-%m') AS day_label,
       week_label AS year_week
FROM arrivals
"""


def dashboard_selected_week(
    spark: SparkSession, sf_dir: str, day_part: str = "night", week: str | None = None
) -> DataFrame:
    """Return the daily mean procedure duration for one time of day and week (by default, the busiest week)."""
    return _load_dashboard(spark, sf_dir).by_day(day_part, week)


BUSIEST_NIGHT_WEEK_SQL = f"""
WITH {sql.RAW},
nights AS (FROM arrivals WHERE time_of_day = 'night')
SELECT week_label AS year_week, strftime(start_ts, '%A, %d-%m') AS day_label, dayname(start_ts) AS day_name,
       (isodow(start_ts) - 1)::INT AS sort_order, count(*) AS n_events, avg(duration_min) AS mean_min,
       (sum(count(*)) OVER ())::BIGINT AS total_events
FROM nights
WHERE week_label = (SELECT week_label FROM nights GROUP BY week_label ORDER BY count(*) DESC, week_label LIMIT 1)
GROUP BY 1, 2, 3, 4
"""


def dashboard_total(
    spark: SparkSession, sf_dir: str, day_part: str = ALL_DAY, week: str = ALL_WEEKS
) -> DataFrame:
    """Count the procedures that match the time-of-day and week filters."""
    return _load_dashboard(spark, sf_dir).total(day_part, week)


EVENT_TOTAL_SQL = f"WITH {sql.RAW} SELECT count(*) AS n_events FROM arrivals"


def dashboard_weeks(
    spark: SparkSession, sf_dir: str, day_part: str = ALL_DAY
) -> DataFrame:
    """Return the available weeks for a time of day, in order, with their event counts."""
    return _load_dashboard(spark, sf_dir).weeks(day_part)


AVAILABLE_WEEKS_SQL = f"""
WITH {sql.RAW}
SELECT week_label AS year_week, count(*) AS n_events FROM arrivals GROUP BY week_label
"""


def dashboard_weekdays(
    spark: SparkSession, sf_dir: str, day_part: str = ALL_DAY
) -> DataFrame:
    """Return the mean procedure duration by day of week, Monday to Sunday, across all weeks."""
    return _load_dashboard(spark, sf_dir).by_weekday(day_part)


MEAN_BY_WEEKDAY_SQL = f"""
WITH {sql.RAW}
SELECT dayname(start_ts) AS day_name, (isodow(start_ts) - 1)::INT AS sort_order,
       count(*) AS n_events, avg(duration_min) AS mean_min
FROM arrivals
GROUP BY 1, 2
"""


def dashboard_hours(
    spark: SparkSession, sf_dir: str, day_part: str = ALL_DAY, week: str = ALL_WEEKS
) -> DataFrame:
    """Return the mean procedure duration by hour of day, flagging means above the 60-minute target."""
    return _load_dashboard(spark, sf_dir).by_hour(day_part, week)


MEAN_BY_HOUR_SQL = f"""
WITH {sql.RAW}
SELECT hour(start_ts)::INT AS arrival_hour, count(*) AS n_events, avg(duration_min) AS mean_min,
       round(mean_min, 10) > 60 AS over_target
FROM arrivals
GROUP BY 1
"""


def approx_distinct_encounters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct encounter count for each combination of week and time-of-day filters."""
    return arrivals.estimate_encounters_by_filter(
        inputs.read_complete_events(spark, sf_dir)
    )
