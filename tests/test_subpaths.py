import re

from caseflow.operators import patterns
from tests.support import assert_same_rows, make_log_df


def test_partition_count_scales_with_log_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(patterns, "EVENTS_PER_TASK", 3)
    n_cases = spark.sparkContext.defaultParallelism + 11
    subpaths_df = patterns.mine_frequent_subpaths(
        make_log_df(spark, {str(i): "abc" for i in range(n_cases)})
    )
    subpaths_df.explain()
    assert re.search(
        rf"hashpartitioning\(case_id#\d+, {n_cases}\)", capsys.readouterr().out
    )
    assert_same_rows(subpaths_df, [(["a", "b", "c"], n_cases, n_cases, 20.0)])


def test_infrequent_activity_still_interrupts_subpath(spark, tiny_slices, no_broadcast):
    log_df = make_log_df(
        spark,
        {"long": "abc" * 30, "plain": "abc", "interrupted": "abxc", "early": "yabc"},
    )
    assert_same_rows(
        patterns.mine_frequent_subpaths(log_df), [(["a", "b", "c"], 32, 3, 20.0)]
    )
