"""SQL expressions and common table expressions (CTEs) shared by the report queries."""

from __future__ import annotations

from caseflow.functions.grouping import CLINICAL_RULES


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``text``."""
    return (
        rf"regexp_replace({text}, '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g')"
    )


def minutes(start: str, end: str) -> str:
    """Return SQL for the fractional minutes from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 60000000)"


def time_of_day(timestamp: str) -> str:
    """Return SQL that labels ``timestamp`` as ``day`` (06:00-17:59) or ``night``."""
    return f"if(hour({timestamp}) BETWEEN 6 AND 17, 'day', 'night')"


def null_if_missing(text: str) -> str:
    """Return SQL that converts ``text`` to null if it is a missing-value placeholder."""
    return f"if({text} IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, {text})"


def try_parse_timestamp(text: str) -> str:
    """Return SQL that parses ``text`` into a UTC timestamp, or null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    timestamp_pattern = rf"\d{{4}}-\d\d-\d\d[T ]{time_pattern}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{time_pattern})?"
    return rf"""CASE WHEN regexp_full_match({text}, '{timestamp_pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(coalesce(
            (CASE {text}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END)
            * (60 * try_cast({text}[-5:-4] AS INT) + try_cast({text}[-2:] AS INT)), 0)) END"""


def r2(actual: str, predicted: str) -> str:
    """Return a SQL aggregate for R-squared (1 - SSE/SST)."""
    return f"""if(min({actual}) < max({actual}),
        1 - avg(pow({predicted} - {actual}, 2)) / var_pop({actual}), bool_and({predicted} = {actual})::DOUBLE)"""


NORMALIZED_ACTIVITY = f"lower({trimmed('activity')})"


def clinical_group(name: str = NORMALIZED_ACTIVITY) -> str:
    """Return SQL that maps a trimmed, lowercase ``name`` to its clinical category, falling back to ``name``."""
    branches = []
    for rule in CLINICAL_RULES:
        conditions = [
            f"contains({name}, '{term}')" for term in (rule.label, *rule.terms)
        ]
        conditions += [
            rf"regexp_matches({name}, '(^|[^\pL\pN_]){word}($|[^\pL\pN_])')"
            for word in rule.words
        ]
        branches.append(f"WHEN {' OR '.join(conditions)} THEN '{rule.label}'")
    return f"CASE {' '.join(branches)} ELSE {name} END"


def build_log_ctes(
    log_table: str = "journey_log", name: str = NORMALIZED_ACTIVITY, prefix: str = ""
) -> str:
    """Build the ``events``, ``steps``, ``transitions``, ``moves``, ``extents`` and positive-duration ``cases`` CTEs."""
    return f"""
{prefix}events AS (
    SELECT seq, case_id, {name} AS activity, {trimmed('activity')} AS procedure_name, start_ts, end_ts
    FROM {log_table}
    WHERE case_id IS NOT NULL AND activity IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
),
{prefix}steps AS (
    SELECT *,
           row_number() OVER in_case AS step_no,
           lag(activity) OVER in_case AS prev_activity,
           lead(activity) OVER in_case AS next_activity,
           lead(start_ts) OVER in_case AS next_start
    FROM {prefix}events
    WINDOW in_case AS (PARTITION BY case_id ORDER BY start_ts, end_ts, seq)
),
{prefix}transitions AS (
    SELECT *,
           {minutes('start_ts', 'next_start')} AS step_min,
           round_even((epoch_us(next_start) - epoch_us(end_ts)) / 600000, 0) / 100 AS raw_gap_min,
           greatest(raw_gap_min, 0) AS waiting_min
    FROM {prefix}steps
    WHERE next_start IS NOT NULL
),
{prefix}moves AS (
    SELECT case_id, 1 AS move_no, NULL AS from_name, activity AS to_name FROM {prefix}steps WHERE step_no = 1
    UNION ALL
    SELECT case_id, step_no + 1, activity, next_activity FROM {prefix}steps
),
{prefix}extents AS (
    SELECT case_id, min(start_ts) AS encounter_start, max(end_ts) AS encounter_end, count(*) AS event_count,
           {minutes('min(start_ts)', 'max(end_ts)')} AS duration_min
    FROM {prefix}events
    GROUP BY case_id
),
{prefix}cases AS (FROM {prefix}extents WHERE duration_min > 0)"""


LOG = build_log_ctes()
GROUPED_LOG = build_log_ctes(name=clinical_group())

RAW = f"""
parsed AS (
    SELECT *,
           {null_if_missing('encounter')} AS case_id,
           coalesce({null_if_missing('description')}, 'UNKNOWN_ACTIVITY') AS activity,
           {try_parse_timestamp('start_text')} AS start_ts,
           {try_parse_timestamp('stop_text')} AS end_ts
    FROM raw_procedures
),
arrivals AS (
    SELECT *, greatest({minutes('start_ts', 'end_ts')}, 0) AS duration_min,
           {time_of_day('start_ts')} AS time_of_day, strftime(start_ts, '%Y - Week %U') AS week_label
    FROM parsed
    WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
),
cleaned AS (SELECT row_id AS seq, case_id, activity, start_ts, end_ts FROM arrivals WHERE case_id IS NOT NULL)"""

HOLIDAYS = """
years AS (SELECT DISTINCT year(start_ts) AS y FROM journey_log WHERE start_ts IS NOT NULL),
fixed_days AS (
    SELECT unnest([make_date(y, 1, 1), if(y >= 2021, make_date(y, 6, 19), NULL), make_date(y, 7, 4),
                   make_date(y, 11, 11), make_date(y, 12, 25), make_date(y + 1, 1, 1)]) AS d
    FROM years
),
mondays_from AS (
    SELECT unnest([if(y >= 1986, make_date(y, 1, 15), NULL), make_date(y, 2, 15), make_date(y, 4, 15),
                   make_date(y, 5, 25), make_date(y, 9, 1), make_date(y, 10, 8),
                   if(isodow(make_date(y, 3, 17)) >= 6, make_date(y, 3, 17), NULL)]) AS d
    FROM years
),
holidays AS (
    SELECT d AS holiday_date
    FROM (
        FROM fixed_days
        UNION SELECT d + (CASE isodow(d) WHEN 6 THEN -1 WHEN 7 THEN 1 END) FROM fixed_days
        UNION SELECT d + ((8 - isodow(d)) % 7)::INT FROM mondays_from
        UNION SELECT make_date(y, 11, 22) + ((11 - isodow(make_date(y, 11, 22))) % 7)::INT FROM years
        UNION SELECT make_date(y, 3, 17) FROM years
    )
    WHERE year(d) IN (FROM years)
)"""

VOCABULARY = """
vocabulary AS (
    SELECT procedure_name AS term FROM events GROUP BY term ORDER BY count(*) DESC, term LIMIT 50
),
term_counts AS (
    SELECT case_id, term, count(*) FILTER (procedure_name = term) AS n
    FROM (SELECT *, unnest((SELECT list(term) FROM vocabulary)) AS term FROM events)
    GROUP BY case_id, term
)"""

TIME_SPLIT = """
split_cases AS (
    SELECT *, if(rank() OVER (ORDER BY encounter_start DESC) <= (count(*) OVER () + 4) // 5,
                 'validation', 'train') AS split
    FROM cases
)"""
