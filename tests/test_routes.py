import random
from itertools import pairwise
from statistics import mean

import pytest

from caseflow.operators import routes
from caseflow.operators.event_log import with_next_event
from tests.support import assert_same_rows, make_df, make_log_df, rows


def minutes(start, end) -> float:
    return (end - start).total_seconds() / 60


def test_shortest_paths_can_exceed_hops_per_pass(spark):
    transitions_df = with_next_event(
        make_log_df(spark, {"c": "abcdefghijk", "d": "xy"})
    )
    paths_df = routes.find_shortest_paths_from_top_start(transitions_df, min_count=1)
    assert_same_rows(
        paths_df,
        [
            (activity, "a", 10.0 * hops, hops)
            for hops, activity in enumerate("abcdefghijk")
        ],
    )


def test_strongly_connected_components_match_cycles_in_large_graph(spark):
    rng = random.Random(5)
    nodes = [f"n{i:04d}" for i in range(4200)]
    rng.shuffle(nodes)
    chains = [nodes[offset : offset + 100] for offset in range(0, len(nodes), 100)]
    cycles = [
        cycle
        for chain in chains
        for cycle in (chain[:9], chain[9:11], chain[11:15], chain[18:21], chain[25:99])
    ]
    edges = {
        *(edge for chain in chains for edge in pairwise(chain)),
        *((cycle[-1], cycle[0]) for cycle in cycles),
    }
    actual = dict(
        rows(
            routes.strong_components(
                make_df(spark, edges, "source string, target string")
            )
        )
    )
    expected = {node: min(cycle) for cycle in cycles for node in cycle}
    assert [actual.get(node, node) for node in nodes] == [
        expected.get(node, node) for node in nodes
    ]


def test_expected_to_end_handles_low_and_high_probability_loops(spark):
    traces = {
        "twice": "aab",
        **{f"once {i}": "ab" for i in range(8)},
        "endless": "c" * 10_000,
    }
    expected = [("a", 10 / 9, 100 / 9 + 5), ("b", 0.0, 5.0), ("c", 9999.0, 99_995.0)]
    assert_same_rows(
        routes.expected_to_end(with_next_event(make_log_df(spark, traces))), expected
    )


def test_expected_to_end_handles_thousands_of_activities(spark):
    activities = [f"n{i:04d}" for i in range(4200)]
    random.Random(5).shuffle(activities)
    traces = {
        f"c{offset}": activities[offset : offset + 14]
        for offset in range(0, len(activities), 14)
    }
    expected = [
        (activity, 13.0 - i % 14, 135.0 - i % 14 * 10)
        for i, activity in enumerate(activities)
    ]
    assert_same_rows(
        routes.expected_to_end(with_next_event(make_log_df(spark, traces))), expected
    )
