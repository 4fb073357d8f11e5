"""Versioned registry of duration models. Saving never modifies earlier versions, and partial writes are ignored."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Row, SparkSession

from caseflow.models.duration import DurationModel
from caseflow.models.forest_export import read_nodes
from caseflow.models.trees import TreeEnsemble
from caseflow.operators.features import Vocabulary
from caseflow.sources.folders import VersionStore

_MODEL_CARD_SCHEMA = pa.schema(
    {
        "predictors": pa.list_(pa.string()),
        "vocabulary": pa.list_(pa.string()),
        "shortest_min": pa.float64(),
        "longest_min": pa.float64(),
        "n_trees": pa.int32(),
        "max_depth": pa.int32(),
        "holdout": pa.string(),
        "val_fraction": pa.float64(),
        "n_train": pa.int64(),
        "mae": pa.float64(),
        "r2": pa.float64(),
    }
)


def save_model(
    spark: SparkSession,
    model: DurationModel,
    registry_dir: str,
    **validation: str | float | None,
) -> str:
    """Save a model and its vocabulary as a new version in ``registry_dir`` and return its path.

    ``validation`` holds optional model card fields: the ``holdout`` excluded from training, its ``val_fraction``,
    the number of training cases ``n_train``, and the holdout ``mae`` and ``r2``.
    """
    card = {
        "predictors": model.predictors,
        "vocabulary": model.vocabulary.activities,
        "shortest_min": model.shortest_min,
        "longest_min": model.longest_min,
        "n_trees": model.forest.getNumTrees,
        "max_depth": model.forest.getMaxDepth(),
        **validation,
    }
    store = VersionStore(spark, registry_dir)
    with store.writing(store.next_number()) as path:
        model.forest.save(f"{path}/forest")
        spark.createDataFrame(
            pa.Table.from_pylist([card], _MODEL_CARD_SCHEMA)
        ).write.parquet(f"{path}/card")
    return path


def has_model(spark: SparkSession, registry_dir: str) -> bool:
    """Return whether ``registry_dir`` contains a published model."""
    return bool(VersionStore(spark, registry_dir).published())


def latest_model_path(spark: SparkSession, registry_dir: str) -> str:
    """Return the path of the latest published model in ``registry_dir``."""
    store = VersionStore(spark, registry_dir)
    published = store.published()
    if not published:
        raise FileNotFoundError(f"There is no saved model in {registry_dir}")
    return store.folder(published[-1])


def read_model_card(spark: SparkSession, path: str) -> Row:
    """Read the metadata that ``save_model`` wrote for the model at ``path``."""
    return spark.read.parquet(f"{path}/card").first()


def load_model(spark: SparkSession, path: str) -> DurationModel:
    """Load the model that ``save_model`` wrote to ``path``."""
    card = read_model_card(spark, path)
    forest = RandomForestRegressionModel.load(f"{path}/forest")
    trees = TreeEnsemble(read_nodes(spark, f"{path}/forest"), forest.getMaxDepth())
    vocabulary = Vocabulary(tuple(card.vocabulary))
    return DurationModel(
        forest,
        trees,
        tuple(card.predictors),
        vocabulary,
        card.shortest_min,
        card.longest_min,
    )


def load_latest_model(spark: SparkSession, registry_dir: str) -> DurationModel:
    """Load the latest published model in ``registry_dir``."""
    return load_model(spark, latest_model_path(spark, registry_dir))
