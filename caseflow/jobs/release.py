"""De-identify an event log for external analysts: hash encounter ids, generalize dates and suppress rare paths."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    sha2,
    substring,
)

from caseflow.functions.calendar import month_start
from caseflow.functions.columns import int_divide
from caseflow.functions.times import (
    MICROS_PER_MINUTE,
    event_duration_micros,
    micros_between,
)
from caseflow.operators.event_log import partition_by_case
from caseflow.plans.joins import join_lookup
from caseflow.plans.lineage import materialize, scratch_tables
from caseflow.plans.ordered_groups import OrderedGroups, position, running_aggregate
from caseflow.sources.tables import write_output

logger = logging.getLogger(__name__)

DEFAULT_MIN_CASES = 5

_SIGNATURE_COLS = [f"signature_{i}" for i in range(3)]
_PATH_KEY_COLS = ["step_no", *_SIGNATURE_COLS]


class ReleaseResult(NamedTuple):
    """The published log as stored, with counts of released and withheld cases and events."""

    log: DataFrame
    released_cases: int
    withheld_cases: int
    released_events: int
    withheld_events: int


def _with_path_signatures(steps: OrderedGroups) -> DataFrame:
    """Add each event's path prefix signature: running sums of 180 bits of the SHA-256 of step number and activity."""
    digest = sha2(concat_ws(":", "step_no", "activity"), 256)
    chunks = (
        conv(substring(digest, 1 + 15 * i, 15), 16, 10)
        for i in range(len(_SIGNATURE_COLS))
    )
    sums = {
        name: running_aggregate(F.sum, chunk.cast("decimal(19, 0)"))
        for name, chunk in zip(_SIGNATURE_COLS, chunks)
    }
    return steps.with_columns(**sums).result


def count_rare_paths(released_df: DataFrame, min_cases: int) -> int:
    """Count the path prefixes in a released log that are shared by fewer than ``min_cases`` cases."""
    steps = OrderedGroups.of(
        released_df.select("case_key", "step_no", "activity"), ["case_key"], ["step_no"]
    )
    return (
        _with_path_signatures(steps)
        .groupBy(_PATH_KEY_COLS)
        .count()
        .filter(col("count") < min_cases)
        .count()
    )


@scratch_tables()
def release_log(
    events: DataFrame, path: str, secret: str, min_cases: int = DEFAULT_MIN_CASES
) -> ReleaseResult:
    """Publish each case's longest activity prefix shared by at least ``min_cases`` cases, overwriting ``path``.

    Case ids are replaced with the SHA-256 of ``secret`` and the id, dates are truncated to the case's start month,
    and times become whole-minute offsets from the case start. The output is validated independently before writing.
    """
    numbered = partition_by_case(events).with_columns(
        step_no=position(), case_start=running_aggregate(F.min, "start_ts")
    )
    steps = materialize(_with_path_signatures(numbered).drop("seq"))
    frequent_paths = (
        steps.groupBy(_PATH_KEY_COLS)
        .count()
        .filter(col("count") >= min_cases)
        .select(_PATH_KEY_COLS)
    )
    released_df = materialize(
        join_lookup(steps, frequent_paths, _PATH_KEY_COLS, "left_semi").select(
            sha2(concat(lit(secret), "case_id"), 256).alias("case_key"),
            "step_no",
            "activity",
            month_start("case_start").alias("month_start"),
            int_divide(
                micros_between("case_start", "start_ts"), MICROS_PER_MINUTE
            ).alias("offset_min"),
            int_divide(event_duration_micros(), MICROS_PER_MINUTE).alias("length_min"),
        )
    )
    if n_rare := count_rare_paths(released_df, min_cases):
        raise RuntimeError(
            f"Nothing was published, because {n_rare} paths have fewer than {min_cases} cases"
        )

    (n_cases, n_events), (total_cases, total_events) = (
        df.agg(count_if(col("step_no") == 1), count("*")).first()
        for df in (released_df, steps)
    )
    result = ReleaseResult(
        write_output(released_df, path),
        n_cases,
        total_cases - n_cases,
        n_events,
        total_events - n_events,
    )
    logger.info(
        "Released %d cases and withheld %d; released %d events and withheld %d",
        *result[1:],
    )
    return result
