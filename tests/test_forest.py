import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from caseflow.models import forest, trees
from caseflow.models.duration import ForestSettings, TrainingSet
from caseflow.models.registry import load_model, save_model
from caseflow.operators.cases import DURATION_COLUMN
from tests.support import assert_same_rows, make_df, rows

PREDICTORS = ["event_count", "proc_count__a", "proc_count__b"]
SCHEMA = f"case_id string, {DURATION_COLUMN} double, " + ", ".join(
    f"{name} bigint" for name in PREDICTORS
)


@pytest.fixture(scope="module")
def cases(spark):
    rng, records = random.Random(7), []
    for i in range(3000):
        n_other = rng.randrange(1, 9)
        n_a = rng.choice([0, 0, 0, 1, 2, 7])
        n_b = rng.randrange(4)
        records.append(
            (
                f"case {i}",
                rng.uniform(1, 30) + 5 * n_other + 20 * n_a * n_b,
                n_other + n_a + n_b,
                n_a,
                n_b,
            )
        )
    return make_df(spark, records, SCHEMA)


def make_case_pools(spark, feature_values):
    records = [(key, [value], float(value)) for key, value in enumerate(feature_values)]
    return forest.pool_cases(
        make_df(spark, records, "key long, inputs array<long>, label double"), 4
    )


def test_tree_without_bootstrap_matches_spark_ml(cases, monkeypatch):
    monkeypatch.setattr(forest, "_TIMES_DRAWN", np.ones(2**16, np.uint8))
    monkeypatch.setattr(forest, "_CASES_PER_POOL", 16)
    monkeypatch.setattr(forest, "_BYTES_AT_A_TIME", 1)
    model = TrainingSet(cases).fit(ForestSettings(n_trees=2, max_depth=5))
    vectors = cases.withColumn("features", array_to_vector(array(*PREDICTORS)))
    tree = DecisionTreeRegressor(labelCol=DURATION_COLUMN, maxDepth=5).fit(vectors)
    expected = tree.transform(vectors).select("case_id", "prediction")
    assert_same_rows(model.predict(cases).select("case_id", "prediction_min"), expected)
    assert model.forest.featureImportances.toArray() == pytest.approx(
        tree.featureImportances.toArray()
    )


def test_identical_cases_share_bounded_pools_but_are_sampled_independently(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "_CASES_PER_POOL", 1000)
    pools = make_case_pools(spark, [0] * 9000 + [1] * 1000)
    assert rows(pools.select(F.size("labels"))) == [(1000,)] * 10
    sample_sizes = forest.grow_trees(
        pools, n_trees=200, max_depth=1, max_bins=32, seed=42
    ).query("depth == 0")["n"]
    assert sample_sizes.mean() == pytest.approx(10_000, abs=30)
    assert sample_sizes.std() == pytest.approx(100, abs=20)


def test_bins_spanned_by_frequent_value_are_reassigned_to_next_values(
    spark, tiny_slices
):
    pools = make_case_pools(spark, [0] * 1000 + [*range(1, 41)] * 10)
    nodes = forest.grow_trees(pools, n_trees=3, max_depth=3, max_bins=4, seed=42)
    assert set(nodes["threshold"].dropna()) == {0.5, 1.5, 5.5}


def test_rejects_null_duration(spark):
    with pytest.raises(Exception, match="must be finite numbers"):
        TrainingSet(
            make_df(spark, [("one", 5.0, 1, 1, 0), ("two", None, 1, 0, 1)], SCHEMA)
        ).fit()


def test_truncated_forest_matches_forest_trained_from_scratch(cases):
    small_settings = ForestSettings(n_trees=3, max_depth=2)
    training_set = TrainingSet(cases)
    training_set.grow(ForestSettings(n_trees=6, max_depth=4))
    assert_same_rows(
        training_set.fit(small_settings).predict(cases),
        TrainingSet(cases.repartition(3)).fit(small_settings).predict(cases),
    )


@pytest.mark.parametrize("n_nodes, is_hashed", [(4, False), (200_000, True)])
def test_split_stats_match_per_case_sums_and_use_hashing_only_for_wide_levels(
    monkeypatch, n_nodes, is_hashed
):
    rng = np.random.default_rng(3)
    factorize_calls = []
    factorize = forest.pd.factorize
    monkeypatch.setattr(
        forest.pd,
        "factorize",
        lambda slots: factorize_calls.append(len(slots)) or factorize(slots),
    )
    monkeypatch.setattr(forest, "_CASES_AT_A_TIME", 7)
    splits = forest._CandidateSplits(
        np.array([-1, 0, 0, 1, 1, 2, 2]), np.array([np.nan, *[0.5, 1.5] * 3])
    )
    inputs = rng.choice([0.0, 0.0, 1.0, 2.0], (300, 3))
    sizes = rng.choice([1, 1, 2, 20], 300)
    labels = [rng.uniform(1, 99, size) for size in sizes]
    seeds = [rng.integers(2**63, size=size) for size in sizes]
    batch = forest._BinnedBatch(
        pa.record_batch({"inputs": list(inputs), "labels": labels, "lots": seeds}),
        splits,
    )
    active_nodes = range(10, 10 + n_nodes)

    for tree_seed in rng.integers(2**64, size=2, dtype=np.uint64):
        nodes, expected = rng.permutation(
            [3, 9, 10, 11, active_nodes[-1]]
        ), defaultdict(float)
        for bin_ids, pool_labels, pool_seeds in zip(
            splits.last_passed(inputs), labels, seeds
        ):
            node = nodes[bin_ids.sum() % 5]
            for label, case_seed in zip(pool_labels, pool_seeds):
                weight = forest._TIMES_DRAWN[
                    int(case_seed) * int(tree_seed) % 2**64 >> 48
                ]
                if weight and node >= active_nodes.start:
                    for bin_id in {0, *bin_ids}:
                        expected[
                            node * len(splits) + bin_id
                        ] += weight * label ** np.arange(3)
        slots, sums = batch.tally(
            nodes[batch.passed.sum(axis=0) % 5], active_nodes, batch.moments(tree_seed)
        )
        assert_same_rows(
            zip(slots, *sums), [(slot, *moments) for slot, moments in expected.items()]
        )
    assert bool(factorize_calls) == is_hashed


@pytest.mark.parametrize("max_depth", [0, 7])
def test_batch_predictions_match_spark_ml_before_and_after_reload(
    spark, cases, tmp_path, max_depth
):
    model = TrainingSet(cases).fit(ForestSettings(n_trees=12, max_depth=max_depth))
    edge_cases = [
        ("nan", 1.0, 5.0, np.nan, 0.0),
        ("beyond", 1.0, np.inf, -1.0, 1e9),
        ("on cuts", 1.0, 4.5, 0.5, 1.5),
    ]
    test_df = cases.union(
        make_df(spark, edge_cases, SCHEMA.replace("bigint", "double"))
    )
    vectors = test_df.withColumn("_inputs", array_to_vector(model.inputs()))
    expected = dict(
        rows(model.forest.transform(vectors).select("case_id", "_prediction"))
    )
    for model_under_test in (
        model,
        load_model(spark, save_model(spark, model, str(tmp_path))),
    ):
        predictions = model_under_test.predict(test_df).select(
            "case_id", "prediction_min"
        )
        assert dict(rows(predictions)) == expected
        assert (
            "ArrowEvalPython"
            in predictions._jdf.queryExecution().executedPlan().toString()
        )
    with pytest.raises(ValueError, match="must not be null"):
        model.trees.predict_batch(pa.array([[1.0, None, 0.0]]))


def test_predict_batch_deduplicates_rows_before_tree_traversal(cases, monkeypatch):
    model = TrainingSet(cases).fit(ForestSettings(n_trees=3, max_depth=4))
    batch_sizes = []
    distinct_rows = [[9.0, 2.0, 3.0], [1.0, 0.0, 0.0], [9.0, 7.0, 0.0]]
    expected = [
        model.trees.predict_batch(pa.array([row]))[0].as_py() for row in distinct_rows
    ]

    def spy_descend(root, values, *tree_args):
        batch_sizes.append(values.shape[1])
        return forest.descend(root, values, *tree_args)

    monkeypatch.setattr(trees, "descend", spy_descend)
    assert (
        model.trees.predict_batch(pa.array(distinct_rows * 500)[1:]).to_pylist()
        == (expected * 500)[1:]
    )
    assert (len(set(expected)), batch_sizes) == (3, [3, 3, 3])
