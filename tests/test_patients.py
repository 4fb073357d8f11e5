"""Test return visits, long-stay factors and the pseudonymized log against brute-force references."""

import hashlib
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from caseflow.jobs.release import count_rare_paths, release_log
from caseflow.queries import paths, performance, waiting
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_log_df,
    group_events_by_case,
    rows,
    write_tables,
)

MINUTE = timedelta(minutes=1)


def test_return_visits(spark, tmp_path, tiny_slices):
    rng, hour = random.Random(3), 60
    random_visits = (
        (
            rng.choice("aaab"),
            12 * hour * rng.randrange(400),
            12 * hour * rng.randint(1, 3),
        )
        for _ in range(150)
    )
    visits = {f"v{i}": visit for i, visit in enumerate(random_visits)}
    visits |= {
        "x": ("c", 0, hour),
        "y": ("c", 73 * hour, hour),
        "z": ("c", 146 * hour + 1, hour),
    }
    intervals = [(case_id, *visit) for case_id, visit in visits.items()] + [
        ("x", "NA", 0, 1),
        ("instant", "a", 5, 0),
    ]
    intervals += [("nobody", None, 0, 9), ("two", "a", 0, 9), ("two", "b", 0, 9)]
    raw_rows = [
        (
            row_id,
            at(start).isoformat(),
            at(start + duration).isoformat(),
            patient,
            case_id,
            None,
            None,
            None,
        )
        for row_id, (case_id, patient, start, duration) in enumerate(intervals)
    ]

    expected = []
    for case_id, (patient, start, duration) in visits.items():
        patient_visits = sorted(
            (other_start, other_id)
            for other_id, (other_patient, other_start, _) in visits.items()
            if other_patient == patient
        )
        later_visits = [
            (other_id, (other_start - start - duration) / hour)
            for other_start, other_id in patient_visits
            if other_start >= start + duration
        ]
        next_visit = (
            (*later_visits[0], later_visits[0][1] <= 72)
            if later_visits
            else (None, None, False)
        )
        expected.append(
            (
                case_id,
                patient,
                patient_visits.index((start, case_id)) + 1,
                at(start),
                at(start + duration),
                *next_visit,
            )
        )
    assert_same_rows(
        performance.patient_return_visits(
            spark, write_tables(tmp_path, raw_procedures=raw_rows)
        ),
        expected,
    )


def test_long_stay_factors(spark, awkward, awkward_folder):
    holidays = {row[0] for row in rows(waiting.holiday_calendar(spark, awkward_folder))}
    durations, cases_by_factor = {}, defaultdict(set)
    for case_id, events in group_events_by_case(awkward["journey_log"]).items():
        start = events[0][0]
        end = max(event[1] for event in events)
        if end > start:
            durations[case_id] = (end - start) / MINUTE
            counts = Counter(event[-1] for event in events)
            day = start.date()
            arrival_flags = {
                "night": not 6 <= start.hour < 18,
                "weekend": day.weekday() > 4,
                "holiday": day in holidays,
            }
            factors = [("has", name) for name in counts] + [
                ("repeats", name) for name in counts if counts[name] > 1
            ]
            for factor in factors + [
                ("arrival", name) for name in arrival_flags if arrival_flags[name]
            ]:
                cases_by_factor[factor].add(case_id)

    threshold = np.quantile(list(durations.values()), 0.9)
    expected = []
    for factor, cases in cases_by_factor.items():
        exposed, unexposed = (
            np.array([durations[case_id] for case_id in cohort])
            for cohort in (cases, durations.keys() - cases)
        )
        if len(unexposed):
            risk_ratio = (
                (exposed > threshold).mean() / (unexposed > threshold).mean()
                if (unexposed > threshold).any()
                else None
            )
            expected.append(
                (
                    *factor,
                    len(exposed),
                    int((exposed > threshold).sum()),
                    risk_ratio,
                    np.median(exposed),
                    np.median(unexposed),
                )
            )
    assert_same_rows(performance.long_stay_factors(spark, awkward_folder), expected)


def test_released_log_contains_exactly_the_k_anonymous_prefixes(
    spark, awkward, awkward_folder, tiny_slices
):
    cases = group_events_by_case(awkward["journey_log"])
    traces = {
        case_id: tuple(event[-1] for event in events)
        for case_id, events in cases.items()
    }
    prefix_counts = Counter(
        trace[:length]
        for trace in traces.values()
        for length in range(1, len(trace) + 1)
    )
    expected = [
        (
            hashlib.sha256(f"release-42:{case_id}".encode()).hexdigest(),
            step_no,
            activity,
            events[0][0].date().replace(day=1),
            (start - events[0][0]) // MINUTE,
            max((end - start) // MINUTE, 0),
        )
        for case_id, events in cases.items()
        for step_no, (start, end, _, activity) in enumerate(events, start=1)
        if prefix_counts[traces[case_id][:step_no]] >= 5
    ]
    assert_same_rows(paths.release_pseudonymous_log(spark, awkward_folder), expected)


def test_release_reports_suppression_counts_and_validation_detects_rare_paths(
    spark, tmp_path
):
    log = make_log_df(
        spark,
        {
            "1": ["a", "b,c"],
            "2": ["a", "b,c", "d"],
            "3": ["a,b", "c"],
            "4": ["b,c", "a"],
        },
    )
    release = release_log(
        log, str(tmp_path / "released"), "a made-up secret", min_cases=2
    )
    assert release[1:] == (2, 2, 4, 5)
    assert count_rare_paths(release.log, 3) == 2
    unique_path_rows = [
        (key, step, activity)
        for key in ("ax", "ay", "bx", "by")
        for step, activity in enumerate(key, start=1)
    ]
    assert (
        count_rare_paths(
            make_df(
                spark,
                unique_path_rows,
                "case_key string, step_no long, activity string",
            ),
            2,
        )
        == 4
    )


@pytest.mark.parametrize(
    "report",
    [
        performance.patient_return_visits,
        performance.long_stay_factors,
        paths.release_pseudonymous_log,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_folder, report):
    assert rows(report(spark, empty_folder)) == []
