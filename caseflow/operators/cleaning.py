"""Parse, validate and clean a raw export into events.

The raw schema is ``row_id``, ``encounter``, ``description``, ``start_text`` and ``stop_text``. All columns
except ``row_id`` are strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from caseflow.functions.columns import ColumnOrName, as_column, coalesce_zero
from caseflow.functions.text import MISSING_TOKENS, is_missing
from caseflow.functions.times import parse_utc
from caseflow.operators.event_log import EVENT_COLUMNS, drop_incomplete
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import with_pushdown_barrier

UNKNOWN_ACTIVITY = "UNKNOWN_ACTIVITY"
DEFAULT_COHORT_SIZE = 50

# Maps each drop reason to the parsed column that is null when it applies.
DROP_REASONS = {
    "missing_encounter": "case_id",
    "bad_start": "start_ts",
    "bad_stop": "end_ts",
}


def fill_activity(
    description: ColumnOrName,
    default: str = UNKNOWN_ACTIVITY,
    missing: Sequence[str] = MISSING_TOKENS,
) -> Column:
    """Return the description unchanged, or ``default`` if it is missing."""
    return when(is_missing(description, missing), default).otherwise(
        as_column(description)
    )


def parse_raw(
    raw: DataFrame, fmt: str | None = None, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Add the event columns to raw rows. Missing encounters and invalid timestamps become null."""
    return with_pushdown_barrier(
        raw,
        case_id=when(~is_missing("encounter", missing), col("encounter")),
        activity=fill_activity("description", missing=missing),
        start_ts=parse_utc("start_text", fmt=fmt),
        end_ts=parse_utc("stop_text", fmt=fmt),
    )


def drop_reasons() -> Column:
    """Return an array of drop reasons for each ``parse_raw`` row. The array is empty for valid rows."""
    reasons = (
        when(col(column).isNull(), reason) for reason, column in DROP_REASONS.items()
    )
    return array_remove(array(*(reason.otherwise("") for reason in reasons)), "")


def clean_events(
    raw: DataFrame, fmt: str | None = None, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Build a log from rows with an encounter and valid timestamps. Duplicates and negative durations are kept."""
    return drop_incomplete(parse_raw(raw, fmt, missing)).select(
        col("row_id").alias("seq"), *EVENT_COLUMNS
    )


def get_rejected_rows(
    raw: DataFrame, fmt: str | None = None, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Return the raw rows that ``clean_events`` drops, unchanged, with their ``reasons``."""
    parsed = parse_raw(raw, fmt, missing)
    return parsed.select(*raw.columns, drop_reasons().alias("reasons")).filter(
        size("reasons") > 0
    )


def _first_cases(events: DataFrame, n: int) -> DataFrame:
    if n < 1:
        raise ValueError(f"A cohort needs at least one case, not {n}")
    cohort = (
        events.groupBy("case_id")
        .agg(F.min("seq").alias("first_seq"))
        .orderBy("first_seq")
        .limit(n)
    )
    return cohort.select(
        "case_id", row_number().over(Window.orderBy("first_seq")).alias("case_rank")
    )


def select_first_n_cases(events: DataFrame, n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Return all events of the first ``n`` cases by ``seq``, with a 1-based ``case_rank``."""
    return join_lookup(events, _first_cases(events, n), ["case_id"])


def clean_first_cases(raw: DataFrame, n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Build the ``select_first_n_cases`` cohort from raw rows. The second pass parses only the cohort's rows."""
    case_ranks = _first_cases(clean_events(raw), n).withColumnRenamed(
        "case_id", "encounter"
    )
    return drop_incomplete(
        parse_raw(join_lookup(raw, case_ranks, ["encounter"]))
    ).select("row_id", "case_rank", *EVENT_COLUMNS)


def _issue_struct(name: str, n_rows: Column, first_row_id: Column) -> Column:
    return struct(
        lit(name).alias("issue"),
        n_rows.alias("n_rows"),
        first_row_id.alias("first_row_id"),
    )


def _duplicate_stats(raw: DataFrame) -> Column:
    """Return a scalar subquery with ``n`` (distinct row count) and ``first_repeat`` (row_id of the first duplicate).

    Only the first two rows of each duplicate group are needed, and Spark drops the rest before the shuffle.
    """
    duplicate_window = Window.partitionBy(
        "encounter", "description", "start_text", "stop_text"
    ).orderBy("row_id")
    row_num = col("copy_no")
    first_two_rows = raw.select(
        "row_id", row_number().over(duplicate_window).alias("copy_no")
    ).filter(row_num <= 2)
    first_duplicate_id = F.min(when(row_num == 2, col("row_id")))
    return first_two_rows.agg(
        struct(
            count_if(row_num == 1).alias("n"), first_duplicate_id.alias("first_repeat")
        )
    ).scalar()


def build_quality_report(raw: DataFrame) -> DataFrame:
    """Return one row per data quality issue, with the count, share and first row ID of the affected raw rows."""
    checks = {
        **{reason: col(column).isNull() for reason, column in DROP_REASONS.items()},
        "missing_description": is_missing("description"),
        "stop_before_start": col("end_ts") < col("start_ts"),
        "zero_length": col("end_ts") == col("start_ts"),
        "dropped": size(drop_reasons()) > 0,
    }
    issues = [
        _issue_struct(name, count_if(has_issue), F.min(when(has_issue, col("row_id"))))
        for name, has_issue in checks.items()
    ]
    issue_counts = parse_raw(raw).agg(
        count("*").alias("n_all"), array(*issues).alias("issues")
    )
    duplicate_issue = _issue_struct(
        "repeated", col("n_all") - col("distinct.n"), col("distinct.first_repeat")
    )
    return (
        issue_counts.withColumn("distinct", _duplicate_stats(raw))
        .select("n_all", inline(array_append("issues", duplicate_issue)))
        .select(
            "issue",
            "n_rows",
            coalesce_zero(try_divide("n_rows", "n_all")).alias("share"),
            "first_row_id",
        )
    )
