"""Test that approximate aggregations and random sampling stay within their documented error bounds."""

import math

import pytest

from caseflow.operators.splits import sample_whole_cases, split_random
from caseflow.queries import dashboard, features, inputs, waiting
from caseflow.queries import shared_sql as sql
from tests.support import assert_same_rows, rows, run_sql


@pytest.fixture(params=["awkward_folder", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_wait_percentiles_are_within_rank_error_bounds(spark, tables):
    reference_sql = f"""
        WITH {sql.LOG}
        SELECT coalesce(strftime(start_ts, '%Y-%m'), 'all'), {sql.time_of_day('start_ts')} AS shift,
               list(waiting_min ORDER BY waiting_min)
        FROM transitions WHERE waiting_min > 0 GROUP BY shift, ROLLUP (strftime(start_ts, '%Y-%m'))"""
    waits = {
        (period, shift): values
        for period, shift, values in rows(run_sql(reference_sql, tables))
    }
    estimates = rows(waiting.approx_wait_percentiles(spark, tables))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(values) for group, values in waits.items()
    }
    for period, shift, n, *percentiles in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.95, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n) + 1, n)
            assert (
                waits[period, shift][min_rank - 1]
                <= estimate
                <= waits[period, shift][max_rank - 1]
            )


def test_approx_distinct_encounters_are_close_to_exact_counts(spark, tables):
    reference_sql = f"""
        WITH {sql.LOG}
        SELECT coalesce(shift, 'all'), coalesce(label, 'All Weeks'), count(*), count(DISTINCT case_id)
        FROM (SELECT case_id, {sql.time_of_day('start_ts')} AS shift, strftime(start_ts, '%Y - Week %U') AS label
              FROM events)
        GROUP BY CUBE (shift, label)"""
    expected = {
        row[:3]: pytest.approx(row[3], abs=max(2, row[3] / 20))
        for row in rows(run_sql(reference_sql, tables))
    }
    assert {
        row[:3]: row[3]
        for row in rows(dashboard.approx_distinct_encounters(spark, tables))
    } == expected


def test_random_split_and_sample_are_unbiased_by_start_time_and_duration(
    spark, medium_tables
):
    cases = features.split_random(spark, medium_tables).toPandas()
    sampled_ids = {
        case_id for _, case_id, *_ in rows(features.sample_cases(spark, medium_tables))
    }
    for column in ("encounter_start", "duration_min"):
        for _, stratum in cases.groupby(cases[column] > cases[column].median()):
            assert abs(
                (stratum["split"] == "validation").sum() - len(stratum) / 5
            ) <= 2 * math.sqrt(len(stratum))
            assert abs(
                stratum["case_id"].isin(sampled_ids).sum() - len(stratum) / 10
            ) <= 1.5 * math.sqrt(len(stratum))


@pytest.mark.parametrize("draw", [split_random, sample_whole_cases])
def test_random_split_and_sample_are_independent_of_partitioning(
    spark, awkward_folder, draw
):
    events = inputs.read_complete_events(spark, awkward_folder)
    assert_same_rows(draw(events.repartition(5)), draw(events))
