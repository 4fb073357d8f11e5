"""Throughput, bottleneck, occupancy and timing outlier queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import bottlenecks, cases, occupancy, stay_factors, visits
from caseflow.queries import inputs
from caseflow.queries import shared_sql as sql
from caseflow.sources.tables import read_table


def bottleneck_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank transitions between procedures by total wait time."""
    return bottlenecks.rank_bottlenecks(inputs.steps(spark, sf_dir))


BOTTLENECKS_SQL = f"""
WITH {sql.LOG}
SELECT activity, next_activity, count(*) AS n, count(nullif(waiting_min, 0)) AS n_waited,
       sum(round(waiting_min * 100)) / 100 AS total_wait_min,
       quantile_cont(nullif(waiting_min, 0), 0.5) AS median_min, quantile_cont(nullif(waiting_min, 0), 0.9) AS p90_min,
       rank() OVER (ORDER BY total_wait_min DESC) AS wait_rank
FROM transitions
GROUP BY activity, next_activity
"""


def activity_service_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize service time and its variability for each procedure."""
    return bottlenecks.summarize_service_times(inputs.events(spark, sf_dir))


SERVICE_TIMES_SQL = f"""
WITH {sql.LOG}
SELECT activity, count(*) AS n, count(*) FILTER (end_ts < start_ts) AS n_reversed, sum(m) AS total_min,
       avg(m) AS mean_min, stddev_samp(m) AS stddev_min, median(m) AS median_min, quantile_cont(m, 0.95) AS p95_min
FROM (SELECT *, greatest({sql.minutes('start_ts', 'end_ts')}, 0) AS m FROM events)
GROUP BY activity
"""


def wait_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find waits that are unusually long for their transition type."""
    return bottlenecks.find_wait_outliers(inputs.steps(spark, sf_dir))


WAIT_OUTLIERS_SQL = f"""
WITH {sql.LOG},
waits AS (SELECT *, ln(1 + waiting_min) AS v FROM transitions WHERE waiting_min > 0),
fences AS (
    SELECT activity, next_activity, 2.5 * quantile_cont(v, 0.75) - 1.5 * quantile_cont(v, 0.25) AS fence
    FROM waits
    GROUP BY activity, next_activity
    HAVING count(*) >= 20
)
SELECT seq, case_id, activity, next_activity, waiting_min, exp(fence) - 1 AS fence_min
FROM waits JOIN fences USING (activity, next_activity)
WHERE v > fence + 1e-9
"""


def target_breach_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day share of procedures lasting over 60 minutes, by day and night."""
    return bottlenecks.compute_breach_trend(inputs.read_complete_events(spark, sf_dir))


BREACH_TREND_SQL = f"""
WITH {sql.LOG},
daily AS (
    SELECT start_ts::DATE AS start_date, {sql.time_of_day('start_ts')} AS time_of_day, count(*) AS n_events,
           count(*) FILTER (end_ts > start_ts + INTERVAL 60 MINUTES) AS n_over
    FROM events
    GROUP BY 1, 2
)
SELECT *, n_over / n_events AS over_share, sum(n_over) OVER recent / sum(n_events) OVER recent AS over_share_7d
FROM daily
WINDOW recent AS (PARTITION BY time_of_day ORDER BY start_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def case_size_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of events per encounter, flagging the sizes that qualify for process discovery."""
    return cases.compute_case_size_distribution(
        inputs.read_complete_events(spark, sf_dir)
    )


CASE_SIZES_SQL = f"""
WITH {sql.LOG}
SELECT event_count AS case_size, count(*) AS n_cases, count(*) / (SELECT count(*) FROM extents) AS case_share,
       sum(event_count) / (SELECT count(*) FROM events) AS event_share, event_count >= 2 AS in_discovery
FROM extents
GROUP BY event_count
"""


def multi_event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the log to encounters with at least two events, the minimum for a transition."""
    return cases.filter_case_size(inputs.read_complete_events(spark, sf_dir))


MULTI_EVENT_LOG_SQL = "FROM journey_log WHERE COLUMNS(*) IS NOT NULL QUALIFY count(*) OVER (PARTITION BY case_id) >= 2"


def throughput_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize encounter durations by month and first procedure."""
    return cases.compute_monthly_throughput(inputs.events(spark, sf_dir))


MONTHLY_THROUGHPUT_SQL = f"""
WITH {sql.LOG}
SELECT date_trunc('month', encounter_start)::DATE AS month_start, activity AS first_activity, count(*) AS n,
       avg(duration_min) AS mean_min, median(duration_min) AS median_min,
       quantile_cont(duration_min, 0.9) AS p90_min, max(duration_min) AS max_min
FROM cases JOIN steps USING (case_id)
WHERE step_no = 1
GROUP BY ROLLUP (month_start, first_activity)
HAVING count(*) > 0
"""


def case_duration_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find encounters that are unusually short or long."""
    return cases.find_duration_outliers(inputs.read_complete_events(spark, sf_dir))


DURATION_OUTLIERS_SQL = f"""
WITH {sql.LOG},
boxed AS (
    SELECT *, ln(1 + duration_min) AS v,
           quantile_cont(ln(1 + duration_min), 0.25) OVER () AS q1,
           quantile_cont(ln(1 + duration_min), 0.75) OVER () AS q3
    FROM cases
),
fenced AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM boxed)
SELECT case_id, event_count, duration_min, if(v < low, 'short', 'long') AS side,
       exp(if(v < low, low, high)) - 1 AS fence_min
FROM fenced
WHERE v < low - 1e-9 OR v > high + 1e-9
"""


def time_to_first_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the time from arrival to the first occurrence of each procedure, such as triage or a consultation."""
    return cases.compute_first_activity_delays(inputs.events(spark, sf_dir))


FIRST_ACTIVITY_DELAYS_SQL = f"""
WITH {sql.LOG},
delays AS (
    SELECT activity, {sql.minutes('encounter_start', 'min(start_ts)')} AS delay
    FROM events JOIN extents USING (case_id)
    GROUP BY case_id, encounter_start, activity
)
SELECT activity, count(*) AS n, count(*) / (SELECT count(*) FROM extents) AS case_share, median(delay) AS median_min,
       quantile_cont(delay, 0.9) AS p90_min, count(*) FILTER (delay <= 60) / count(*) AS within_60_share
FROM delays
GROUP BY activity
"""


def case_time_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each encounter's duration into time under care and idle time, counting overlaps once."""
    return occupancy.compute_time_under_care(inputs.read_complete_events(spark, sf_dir))


TIME_UNDER_CARE_SQL = f"""
WITH {sql.LOG},
instants AS (SELECT DISTINCT case_id, unnest([start_ts, end_ts]) AS t FROM events),
spans AS (
    SELECT *, {sql.minutes('t', 'lead(t) OVER (PARTITION BY case_id ORDER BY t)')} AS m,
           (SELECT count(*) FROM events e
            WHERE e.case_id = instants.case_id AND start_ts <= t AND t < end_ts) AS running
    FROM instants
)
SELECT case_id, duration_min, sum(if(running >= 1, m, 0)) AS busy_min, sum(if(running >= 2, m, 0)) AS parallel_min,
       duration_min - busy_min AS idle_min, busy_min / duration_min AS busy_share
FROM cases JOIN spans USING (case_id)
GROUP BY case_id, duration_min
"""


def hourly_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count arrivals, departures and active encounters per hour."""
    return occupancy.compute_hourly_census(inputs.read_complete_events(spark, sf_dir))


HOURLY_CENSUS_SQL = f"""
WITH {sql.LOG},
borders AS (SELECT unnest([encounter_start, encounter_end]) AS t, unnest([1, -1]) AS change FROM cases),
probes AS (FROM borders UNION ALL SELECT DISTINCT date_trunc('hour', t), 0 FROM borders),
counted AS (
    SELECT *, (SELECT count(*) FROM cases WHERE encounter_start <= t AND t < encounter_end) AS present FROM probes
)
SELECT date_trunc('hour', t) AS hour_ts, count(*) FILTER (change = 1) AS arrivals,
       count(*) FILTER (change = -1) AS departures, (sum(sum(change)) OVER (ORDER BY hour_ts))::BIGINT AS census,
       max(present) AS peak_census
FROM counted
GROUP BY hour_ts
"""


def activity_peak_concurrency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily peak concurrency per procedure to identify capacity constraints."""
    return occupancy.compute_daily_peak_concurrency(inputs.events(spark, sf_dir))


PEAK_LOAD_SQL = f"""
WITH {sql.LOG},
loads AS (
    SELECT activity, start_ts,
           (SELECT count(*) FROM events other
            WHERE other.activity = e.activity AND other.start_ts <= e.start_ts AND e.start_ts < other.end_ts) AS running
    FROM events e
    WHERE end_ts > start_ts
)
SELECT activity, start_ts::DATE AS start_date, count(*) AS n_started, max(running) AS peak_load,
       first(start_ts ORDER BY running DESC, start_ts) AS peak_ts
FROM loads
GROUP BY 1, 2
"""


def activity_peak_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily peak queue length per procedure to show where queues build up."""
    return occupancy.compute_daily_peak_queue(inputs.steps(spark, sf_dir))


PEAK_QUEUE_SQL = f"""
WITH {sql.LOG},
queues AS (
    SELECT next_activity, end_ts,
           (SELECT count(*) FROM transitions other
            WHERE other.next_activity = t.next_activity AND other.end_ts <= t.end_ts AND t.end_ts < other.next_start
           ) AS queued
    FROM transitions t
    WHERE next_start > end_ts
)
SELECT next_activity AS activity, end_ts::DATE AS start_date, count(*) AS n_joined, max(queued) AS peak_queue,
       first(end_ts ORDER BY queued DESC, end_ts) AS peak_ts
FROM queues
GROUP BY 1, 2
"""


def wait_by_crowding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize wait times by the number of active encounters at the start of the wait."""
    return occupancy.summarize_waits_by_occupancy(
        inputs.read_complete_events(spark, sf_dir)
    )


WAITS_BY_CROWD_SQL = f"""
WITH {sql.LOG},
crowded AS (
    SELECT waiting_min, (SELECT count(*) FROM cases WHERE encounter_start <= end_ts AND end_ts < encounter_end) AS crowd
    FROM transitions
)
SELECT crowd, count(*) AS n, avg(waiting_min) AS mean_wait_min,
       count(*) FILTER (waiting_min > 60) / count(*) AS over_60_share
FROM crowded
GROUP BY crowd
"""


def patient_return_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequence each patient's encounters and flag those followed by a return visit within 72 hours."""
    flagged_visits = visits.with_return_visits(
        visits.build_patient_visits(read_table(spark, sf_dir, "raw_procedures")),
        within_hours=72,
    )
    return flagged_visits.withColumnRenamed("returned", "returned_72h")


def long_stay_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare stays with and without each factor: procedure, repeated procedure and arrival time category."""
    return stay_factors.compare_long_stay_factors(inputs.events(spark, sf_dir))
