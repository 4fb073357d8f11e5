"""Process discovery: build the process map and wait time reports from a CSV event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.grouping import CLINICAL_RULES, ActivityRule
from caseflow.operators import discovery, waiting
from caseflow.operators.activities import group_events
from caseflow.operators.event_log import with_next_event
from caseflow.plans.lineage import materialize, scratch_tables
from caseflow.sources.csv_files import read_event_log, write_transitions
from caseflow.sources.tables import write_output

FREQUENCY_GRAPH = "frequency_graph"
TIME_GRAPH = "time_graph"
EDGE_TIMES = "edge_times"
TRANSITIONS = "transitions"
WAIT_STATISTICS = {
    "wait_summary": waiting.wait_summary,
    "wait_box_stats": waiting.wait_box_stats,
    "wait_ecdf": waiting.wait_ecdf,
}
REPORTS = (FREQUENCY_GRAPH, TIME_GRAPH, EDGE_TIMES, TRANSITIONS, *WAIT_STATISTICS)


def _load_grouped_steps(
    spark: SparkSession, log_path: str, rules: Sequence[ActivityRule]
) -> DataFrame:
    return with_next_event(
        group_events(materialize(read_event_log(spark, log_path, strict=True)), rules)
    )


def _write_graphs(steps: DataFrame, reports: str) -> DataFrame:
    """Write the time and frequency graphs, each as one table of edges and start and end activities."""
    time_graph = write_output(discovery.process_map(steps), f"{reports}/{TIME_GRAPH}")
    write_output(time_graph.drop("mean_min"), f"{reports}/{FREQUENCY_GRAPH}")
    return time_graph


@scratch_tables()
def write_process_map(
    spark: SparkSession,
    log_path: str,
    reports: str,
    rules: Sequence[ActivityRule] = CLINICAL_RULES,
) -> DataFrame:
    """Write the frequency and time graphs of grouped activities; return the time graph, which includes counts."""
    return _write_graphs(_load_grouped_steps(spark, log_path, rules), reports)


def write_transitions_report(
    steps: DataFrame, reports: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Overwrite the CSV report of wait times between consecutive procedures, and return its rows with ``seq``."""
    report = materialize(waiting.build_waiting_transitions(steps, calendar))
    write_transitions(report, f"{reports}/{TRANSITIONS}")
    return report


@scratch_tables()
def write_all_reports(
    spark: SparkSession,
    log_path: str,
    reports: str,
    rules: Sequence[ActivityRule] = CLINICAL_RULES,
    calendar: DataFrame | None = None,
) -> None:
    """Write all ``REPORTS``, parsing and sorting the log only once."""
    steps = materialize(_load_grouped_steps(spark, log_path, rules))
    _write_graphs(steps, reports)
    write_output(discovery.dfg_performance(steps), f"{reports}/{EDGE_TIMES}")
    write_transitions(
        waiting.build_waiting_transitions(steps, calendar), f"{reports}/{TRANSITIONS}"
    )
    wait_distribution = waiting.compute_segment_wait_distribution(steps, calendar)
    for name, compute_statistic in WAIT_STATISTICS.items():
        write_output(compute_statistic(wait_distribution), f"{reports}/{name}")
