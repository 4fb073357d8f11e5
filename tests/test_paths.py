"""Test pattern mining and alignment against brute-force references, with and without trace slicing."""

import heapq
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from caseflow.operators import patterns, variants
from caseflow.operators.alignment import alignment_costs
from caseflow.queries import conformance, paths
from tests.support import assert_same_rows, make_df, make_log_df, rows, get_traces


@pytest.fixture(params=["whole", "in pieces"])
def either_way(request):
    if request.param == "in pieces":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="module")
def traces(awkward):
    return get_traces(awkward["journey_log"])


def contains_in_order(trace, pattern) -> bool:
    remaining = iter(trace)
    return all(activity in remaining for activity in pattern)


def brute_force_sequences(traces: dict, min_cases: int) -> list[tuple]:
    case_counts = Counter(
        activity for trace in traces.values() for activity in set(trace)
    )
    frequent_activities = [
        activity for activity, n_cases in case_counts.items() if n_cases >= min_cases
    ]
    sequences, frontier = [], [[activity] for activity in frequent_activities]
    for _ in range(3):
        candidates = (
            [*pattern, activity]
            for pattern, activity in product(frontier, frequent_activities)
        )
        counts = [
            (
                pattern,
                sum(contains_in_order(trace, pattern) for trace in traces.values()),
            )
            for pattern in candidates
        ]
        sequences += [
            (pattern, n, n / len(traces)) for pattern, n in counts if n >= min_cases
        ]
        frontier = [pattern for pattern, n in counts if n >= min_cases]
    return sequences


def min_alignment_cost(trace, allowed: set) -> int | None:
    """Find the minimum alignment cost using Dijkstra over (events consumed, last pathway activity) states."""
    queue, visited = [(0, 0, ())], set()
    successors = defaultdict(set)
    for source, target in allowed:
        successors[(source,)].add(target)
    while queue:
        cost, n_consumed, last_activity = heapq.heappop(queue)
        if (n_consumed, last_activity) in visited:
            continue
        visited.add((n_consumed, last_activity))
        if (
            n_consumed == len(trace)
            and last_activity
            and (*last_activity, None) in allowed
        ):
            return cost
        if n_consumed < len(trace):
            heapq.heappush(queue, (cost + 1, n_consumed + 1, last_activity))
        for target in successors[last_activity or (None,)] - {None}:
            heapq.heappush(queue, (cost + 1, n_consumed, (target,)))
            if n_consumed < len(trace) and trace[n_consumed] == target:
                heapq.heappush(queue, (cost, n_consumed + 1, (target,)))
    return None


def test_eventually_follows(spark, awkward_folder, traces, either_way):
    pair_counts = [Counter(combinations(trace, 2)) for trace in traces.values()]
    expected = [
        (*pair, n, sum(pair in counts for counts in pair_counts))
        for pair, n in sum(pair_counts, Counter()).items()
    ]
    assert_same_rows(paths.eventually_follows(spark, awkward_folder), expected)


def test_frequent_activity_sets(spark, awkward_folder, traces):
    itemset_counts = Counter(
        itemset
        for trace in traces.values()
        for size in range(1, 5)
        for itemset in combinations(sorted(set(trace)), size)
    )
    support = {itemset: n / len(traces) for itemset, n in itemset_counts.items()}
    expected = [
        (
            list(itemset),
            n,
            support[itemset],
            support[itemset] / math.prod(support[(activity,)] for activity in itemset),
        )
        for itemset, n in itemset_counts.items()
        if len(itemset) > 1 and n >= 2 and 50 * n >= len(traces)
    ]
    assert_same_rows(paths.frequent_activity_sets(spark, awkward_folder), expected)


def test_frequent_sequences(spark, awkward_folder, traces, either_way):
    expected = brute_force_sequences(traces, math.ceil(len(traces) / 50))
    assert_same_rows(paths.frequent_sequences(spark, awkward_folder), expected)


def test_pruning_long_traces_preserves_sequences_of_rare_activities(spark, tiny_slices):
    rng = random.Random(3)
    traces = {
        f"c{i}": rng.choices("abcde", weights=(40, 10, 3, 2, 1), k=80)
        for i in range(12)
    }
    assert_same_rows(
        patterns.mine_frequent_sequences(make_log_df(spark, traces)),
        brute_force_sequences(traces, 2),
    )


def test_variants_distinguish_similar_traces(spark, either_way):
    long_trace = list("abcdefg" * 5)
    traces = {
        "1": ["a,b", "c"],
        "2": ["a", "b,c"],
        "3": ['a","b', "c"],
        "4": ["a", "b", "c"],
        "5": long_trace,
        "6": long_trace,
        "7": long_trace[3:6] + long_trace[:3] + long_trace[6:],
        "8": list("aaaaaa"),
        "9": list("bbbbbb"),
    }
    log = make_log_df(spark, traces)
    assert rows(
        variants.find_frequent_variants(log).select("first_case_id", "path", "n_cases")
    ) == [("5", long_trace, 2)]
    variant_by_case = dict(
        rows(variants.tag_variants(log).select("case_id", "variant_id"))
    )
    assert variant_by_case == {
        case_id: "5" if case_id == "6" else case_id for case_id in traces
    }


def test_alignment_costs(spark, awkward, awkward_folder, traces, either_way):
    allowed = {(source, target) for _, _, source, target, _ in awkward["pathway_edges"]}
    expected = [
        (case_id, len(trace), min_alignment_cost(trace, allowed))
        for case_id, trace in traces.items()
    ]
    assert_same_rows(
        conformance.conformance_alignment_cost(spark, awkward_folder), expected
    )


def test_aligns_long_traces_to_cyclic_pathway(spark, tiny_slices):
    rng = random.Random(8)
    allowed = {
        (None, "a"),
        ("e", None),
        ("b", "b"),
        *rng.sample(list(product("abcde", repeat=2)), 9),
        *pairwise("abe"),
    }
    traces = {
        f"c{i}": rng.choices("abcdex", k=rng.choice((4, 9, 250))) for i in range(15)
    } | {"foreign": "x" * 7}
    costs = alignment_costs(
        make_log_df(spark, traces),
        make_df(spark, allowed, "from_name string, to_name string"),
    )
    assert_same_rows(
        costs,
        [
            (case_id, len(trace), min_alignment_cost(trace, allowed))
            for case_id, trace in traces.items()
        ],
    )


def test_aligns_traces_to_pathway_with_2000_activities(spark, either_way):
    rng = random.Random(9)
    routes = [[f"n{route}.{step}" for step in range(10)] for route in range(200)]
    allowed = {edge for route in routes for edge in pairwise([None, *route, None])}
    allowed |= {(route[-1], rng.choice(routes)[3]) for route in routes}
    traces = {
        f"c{i}": [
            activity
            for activity in sum(rng.sample(routes, 2), [])
            if rng.random() < 0.8
        ]
        for i in range(4)
    }
    expected = [
        (case_id, len(trace), min_alignment_cost(trace, allowed))
        for case_id, trace in traces.items()
    ]
    traces |= {f"cut {i}": route[1:] for i, route in enumerate(routes)}
    costs = alignment_costs(
        make_log_df(spark, traces),
        make_df(spark, allowed, "from_name string, to_name string"),
    )
    assert_same_rows(costs, expected + [(f"cut {i}", 9, 1) for i in range(200)])


@pytest.mark.parametrize(
    "allowed, costs",
    [
        ([(None, "a"), ("a", "b"), ("b", None)], [0, 2, 2, 3]),
        ([(None, "a"), ("a", "b"), ("c", None), (None, None)], [None] * 4),
        ([], [None] * 4),
    ],
)
def test_alignment_matches_hand_computed_costs(spark, allowed, costs):
    log = make_log_df(
        spark, {"1 fits": "ab", "2 replaced": "ax", "3 twice": "abab", "4 foreign": "x"}
    )
    pathway_df = make_df(spark, allowed, "from_name string, to_name string")
    assert [
        cost for *_, cost in sorted(rows(alignment_costs(log, pathway_df)))
    ] == costs


@pytest.mark.parametrize(
    "report",
    [
        paths.eventually_follows,
        paths.frequent_activity_sets,
        paths.frequent_sequences,
        conformance.conformance_alignment_cost,
    ],
)
def test_empty_log_returns_no_patterns(spark, empty_folder, report):
    assert rows(report(spark, empty_folder)) == []
