"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.operators.traces import CHUNK_LENGTH_SETTING
from caseflow.plans.joins import BROADCAST_BYTES_SETTING
from caseflow.plans.skew import SLICE_ROWS_SETTING
from caseflow.sources.tables import SCHEMAS

BASE_TIME = datetime(2021, 3, 1)

# Treat a few dozen rows as a large group so that small inputs exercise the skew-handling code paths.
TINY_SLICES_CONF = {SLICE_ROWS_SETTING: "1", CHUNK_LENGTH_SETTING: "3"}

# Treat every table as too large to broadcast.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def make_arrow_table(records, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def make_df(spark, records, schema: str) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_log_rows(traces: dict) -> list[tuple]:
    """Build event log rows from each case's activities, as five-minute events starting every ten minutes."""
    events = [
        (case_id, activity, 10 * i)
        for case_id, activities in traces.items()
        for i, activity in enumerate(activities)
    ]
    return [
        (seq, case_id, activity, at(start), at(start + 5))
        for seq, (case_id, activity, start) in enumerate(events)
    ]


def make_log_df(spark, traces: dict) -> DataFrame:
    return make_df(spark, make_log_rows(traces), "journey_log")


def group_events_by_case(log: list[tuple]) -> dict[str, list[tuple]]:
    """Group complete events by case ID as sorted (start, end, seq, normalized activity) tuples."""
    events_by_case = defaultdict(list)
    for seq, case_id, activity, start, end in log:
        if None not in (case_id, activity, start, end):
            events_by_case[case_id].append((start, end, seq, activity.strip().lower()))
    return {case_id: sorted(events) for case_id, events in events_by_case.items()}


def get_traces(log: list[tuple]) -> dict[str, list[str]]:
    return {
        case_id: [event[-1] for event in events]
        for case_id, events in group_events_by_case(log).items()
    }


def write_tables(folder: Path, **tables) -> str:
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(records, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def rows(table) -> list[tuple]:
    """Collect a DataFrame, an Arrow table or an iterable of tuples into a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        list(zip(*(column.to_pylist() for column in table.columns)))
        if isinstance(table, pa.Table)
        else list(table)
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 5) for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual = sorted(rows(actual), key=_sort_key)
    expected = sorted(rows(expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    expected = run_sql(statement, folder)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def rank_correlation(table, left: str, right: str) -> float:
    return table[left].rank().corr(table[right].rank())


@contextmanager
def settings(spark, values: dict[str, str]):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
