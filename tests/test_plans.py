import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from caseflow.plans import skew
from caseflow.plans.components import connected_components
from caseflow.plans.joins import (
    BROADCAST_BYTES_SETTING,
    collect_at_most,
    join_null_safe,
    join_lookup,
)
from caseflow.plans.lineage import (
    CHECKPOINT_SETTING,
    drop_materialized,
    materialize,
    scratch_tables,
    storing_only_result,
    new_scratch_path,
)
from caseflow.plans.ordered_groups import (
    SLICE,
    FirstRow,
    OrderedGroups,
    count_with_groups,
    lead,
    group_aggregate,
    position,
    preceding_aggregate,
    running_aggregate,
)
from caseflow.plans.quantiles import build_cumulative_histogram, quantile, weighted_mean
from caseflow.plans.skew import SLICE_ROWS_SETTING
from caseflow.queries import features, performance, waiting
from caseflow.sources.folders import exists
from tests.support import assert_same_rows, make_df, rows, settings


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with hot keys (one null), small groups, tied times and nullable values."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 200
        + [None] * 48
        + ["just enough"] * 16
        + [f"small {i % 20}" for i in range(60)]
    )
    records = [
        (
            key,
            rng.randrange(5),
            seq,
            rng.choice((None, None, rng.randrange(-50, 50))),
            rng.choice(("a", "b", None)),
        )
        for seq, key in enumerate(keys)
    ]
    return make_df(
        spark, records, "key string, time int, seq int, value int, kind string"
    )


@pytest.mark.parametrize("keys", [["key"], [], ["key", "kind"]])
@pytest.mark.parametrize("offsets", [(1,), (-2, 3)])
def test_sliced_groups_match_native_window_functions(
    skewed, tiny_slices, keys, offsets
):
    window = Window.partitionBy(*keys).orderBy("time", "seq")
    expected = skewed.select(
        "*",
        *(F.lead("seq", offset).over(window) for offset in offsets),
        row_number().over(window) == 1,
        row_number().over(window),
        row_number().over(Window.partitionBy(*keys, "kind").orderBy("time", "seq")),
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(Window.partitionBy(*keys)),
    )
    groups = OrderedGroups.of(skewed, keys, ["time", "seq"]).with_columns(
        **{f"neighbour_{i}": lead("seq", offset) for i, offset in enumerate(offsets)},
        is_first=FirstRow(),
        number=position(),
        number_in_kind=position(*{"kind"}.difference(keys)),
        total=running_aggregate(F.sum, "value"),
        highest_before=preceding_aggregate(F.max, "value"),
        lowest=group_aggregate(F.min, "value"),
    )
    assert groups.is_sliced
    assert_same_rows(groups.result, expected)


def test_only_hot_key_is_sliced_even_when_all_times_tie(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(90_000).select(key.alias("key"), lit(0).alias("time"), "id")
    with settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        slice_sizes = rows(
            OrderedGroups.of(df, ["key"], ["time", "id"])
            .rows.groupBy("key", SLICE)
            .count()
        )
    assert {key for key, slice_no, _ in slice_sizes if slice_no is not None} == {-1}
    assert max(size for *_, size in slice_sizes) < 2500


def test_slice_size_grows_to_respect_max_slices(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 10)
    numbered = (
        OrderedGroups.of(spark.range(5000), [], ["id"])
        .with_columns(number=position())
        .rows
    )
    n_slices, is_correct = numbered.agg(
        count_distinct(SLICE), every(col("number") == col("id") + 1)
    ).first()
    assert 2 <= n_slices <= 11 and is_correct


def test_sliced_group_is_counted_once(skewed, tiny_slices):
    groups = OrderedGroups.of(skewed.dropna(subset="key"), ["key"], ["time", "seq"])
    expected = groups.result.groupBy("kind").agg(
        count_distinct("key"), count("*"), F.sum("value")
    )
    assert_same_rows(
        count_with_groups(groups.rows, "key", ["kind"], total=col("value")), expected
    )


def test_lead_rejects_offset_beyond_adjacent_slice():
    with pytest.raises(ValueError, match="rows away"):
        lead("seq", 16)


def test_quantile_interpolation_matches_numpy(spark, tiny_slices):
    rng = random.Random(2)
    samples = {
        "one": [7],
        "two": [10, 20],
        "equal": [3] * 40,
        "wide": [rng.randrange(150) for _ in range(400)],
    }
    df = make_df(
        spark,
        [(name, x) for name, values in samples.items() for x in values],
        "name string, x int",
    )
    probabilities = [0, 0.25, 0.5, 0.9, 0.99, 1]
    actual = (
        build_cumulative_histogram(df, ["name"], "x")
        .groupBy("name")
        .agg(*map(quantile, probabilities), weighted_mean())
    )
    expected = [
        (name, *np.quantile(values, probabilities), np.mean(values))
        for name, values in samples.items()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "limit, strategy",
    [(10**6, "BroadcastHash"), (10**4, "BroadcastHash"), (10, "SortMerge")],
)
def test_join_lookup_broadcasts_only_within_threshold(
    spark, skewed, capsys, limit, strategy
):
    with settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert strategy in capture_plan(joined, capsys)
        assert joined.count() == skewed.count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, skewed, tiny_slices, no_broadcast, how
):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("small 4", 4), ("absent", 5)],
        "key string, tag int",
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how),
        join_null_safe(skewed, lookup_df, ["key"], how),
    )


def test_salting_spreads_hot_key_across_partitions(
    spark, skewed, tiny_slices, no_broadcast
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        key_partitions = set(rows(joined.select("key", spark_partition_id())))
    assert sum(key == "hot" for key, _ in key_partitions) >= 4


def test_salting_spreads_duplicate_rows_across_partitions(
    spark, tiny_slices, no_broadcast
):
    duplicates_df = spark.range(400, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partitions = set(
            rows(
                join_lookup(duplicates_df, duplicates_df.distinct(), ["key"]).select(
                    spark_partition_id()
                )
            )
        )
    assert len(partitions) >= 4


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 100) for node in [999, *range(100, 400)]),
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "source long, target long")),
        expected,
    )


def test_cleanup_drops_intermediates_but_never_input_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    intermediates = []

    @storing_only_result
    def double_ids(df):
        intermediates.append(materialize(df))
        return intermediates[0].select(col("id") * 2).toDF("id")

    result = double_ids(input_df)
    assert sorted(rows(result)) == [(0,), (2,), (4,)]
    for df in (input_df, result):
        drop_materialized(df)
    assert [
        exists(spark, df.inputFiles()[0]) for df in (input_df, *intermediates, result)
    ] == [True, False, False]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 5 things"):
        collect_at_most(spark.range(6), 5, "things")


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session, "table").startswith(
        "hdfs:///shared/caseflow-app-1/table-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_stub_session("yarn", {}), "table")


def test_materialized_rows_are_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(3).select(
            expr("reflect('java.util.UUID', 'randomUUID')").alias("token")
        )
    )
    assert sorted(rows(materialized_df)) == sorted(
        rows(materialized_df.select("token"))
    )


def test_scratch_tables_removes_only_tables_written_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    with scratch_tables():
        (scratch_file,) = materialize(existing_df.coalesce(1)).inputFiles()
        assert exists(spark, scratch_file)
    assert not exists(spark, scratch_file)
    assert existing_df.count() == 3


def test_recomputation_after_executor_loss_is_deterministic(
    spark, awkward_folder, tiny_slices
):
    result = features.event_features(spark, awkward_folder)
    expected = rows(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
    assert_same_rows(result, expected)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables, capsys):
    plan = capture_plan(features.encounter_summaries(spark, small_tables), capsys)
    assert "IsNotNull(case_id)" in plan
    assert "seq:bigint" not in plan


@pytest.mark.parametrize(
    "report", [features.event_features, performance.case_time_breakdown]
)
def test_case_windows_share_one_shuffle(spark, small_tables, capsys, report):
    assert (
        capture_plan(report(spark, small_tables), capsys).count("hashpartitioning(")
        == 1
    )


def test_linking_sliced_cases_scans_log_once_after_boundary_sampling(
    spark, small_tables, tiny_slices, capsys
):
    assert (
        capture_plan(
            waiting.approx_wait_percentiles(spark, small_tables), capsys
        ).count("journey_log.parquet")
        == 1
    )
