from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from caseflow.queries import models
from caseflow.queries import shared_sql as sql
from tests.support import rows, run_sql, get_traces


def test_clusters_are_compact_and_report_squared_distance_to_centroid(
    spark, medium_tables
):
    events = rows(
        run_sql(
            f"WITH {sql.LOG} SELECT case_id, procedure_name FROM events", medium_tables
        )
    )
    activity_counts = Counter(name for _, name in events)
    case_activity_pairs = set(events)
    vocabulary = sorted(
        activity_counts, key=lambda name: (-activity_counts[name], name)
    )[:50]
    cases = models.cluster_cases(spark, medium_tables).toPandas()
    vectors = np.array(
        [
            [(case_id, name) in case_activity_pairs for name in vocabulary]
            for case_id in cases["case_id"]
        ],
        float,
    )
    cluster_ids, assignments = np.unique(cases["cluster_id"], return_inverse=True)
    centroids = np.array(
        [
            vectors[cases["cluster_id"] == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)

    assert set(cases["case_id"]) == {case_id for case_id, _ in events} and set(
        cluster_ids
    ) <= set(range(8))
    assert list(cases["n_present"]) == list(vectors.sum(axis=1))
    assert cases["sq_distance"].to_numpy() == pytest.approx(
        sq_distances[np.arange(len(assignments)), assignments]
    )
    assert (sq_distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert cases["sq_distance"].mean() < 0.65 * vectors.var(axis=0).sum()


def test_process_maps_count_transitions_per_cluster(spark, awkward, awkward_folder):
    cluster_by_case = dict(
        rows(
            models.cluster_cases(spark, awkward_folder).select("case_id", "cluster_id")
        )
    )
    traces = get_traces(awkward["journey_log"])
    expected = Counter(
        (cluster_by_case[case_id], *edge)
        for case_id, trace in traces.items()
        for edge in pairwise(trace)
    )
    assert {
        row[:3]: row[3]
        for row in rows(models.journey_type_process_maps(spark, awkward_folder))
    } == expected
