"""Export trained trees to Spark ML so they can be inspected, saved and loaded as a native random forest."""

from __future__ import annotations

import json
import time
import uuid

import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from caseflow.models.forest import MOMENTS
from caseflow.plans.lineage import scratch_folder


def to_spark_forest(
    spark: SparkSession, nodes: pd.DataFrame, n_predictors: int, **params: str | int
) -> RandomForestRegressionModel:
    """Convert nodes from ``grow_trees`` to a Spark ML model, setting ``params`` on both the forest and its trees.

    Spark ML can only import trees from a saved model, so they are staged in a temporary directory in that format.
    """

    def build_metadata(
        model_class: str, param_map: dict[str, str | int], **extra: int
    ) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{model_class}",
            "uid": f"{model_class}_{uuid.uuid4().hex[:12]}",
        }
        provenance = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        settings = {
            "paramMap": {"impurity": "variance", **param_map},
            "defaultParamMap": {},
        }
        return json.dumps({**identity, **provenance, **settings, **extra})

    n_trees = nodes["tree"].nunique()
    forest_params = {**params, "numTrees": n_trees, "featureSubsetStrategy": "all"}
    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        forest_params,
        numFeatures=n_predictors,
        numTrees=n_trees,
    )
    trees_metadata = {
        "treeID": pa.array(range(n_trees), pa.int32()),
        "metadata": [
            build_metadata("DecisionTreeRegressionModel", params)
            for _ in range(n_trees)
        ],
        "weights": [1.0] * n_trees,
    }

    node_ids = nodes.groupby("tree").cumcount()
    indexed = nodes.assign(
        id=node_ids, left=node_ids.reindex(nodes["left"], fill_value=-1).to_numpy()
    )
    indexed = indexed.astype(
        dict.fromkeys(["tree", "id", "left", "predictor"], "int32")
    ).drop(columns="depth")
    is_split = col("left") >= 0
    mean = col("total") / col("n")
    split = struct(
        when(is_split, col("predictor")).otherwise(-1).alias("featureIndex"),
        when(is_split, array("threshold"))
        .otherwise(array())
        .alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node = struct(
        "id",
        mean.alias("prediction"),
        greatest(col("squares") / col("n") - mean * mean, lit(0.0)).alias("impurity"),
        array(*MOMENTS).alias("impurityStats"),
        col("n").cast("long").alias("rawCount"),
        when(is_split, col("gain")).otherwise(-1.0).alias("gain"),
        col("left").alias("leftChild"),
        when(is_split, col("left") + 1).otherwise(-1).alias("rightChild"),
        split.alias("split"),
    )
    # One row of arrays per tree is much cheaper to send from the driver than one row per node.
    columns = [name for name in indexed.columns if name != "tree"]
    trees = pa.Table.from_pandas(indexed, preserve_index=False).group_by(
        "tree", use_threads=False
    )
    trees_df = spark.createDataFrame(
        trees.aggregate([(name, "list") for name in columns])
    )
    nodes_df = trees_df.select(
        "tree", inline(arrays_zip(*(f"{name}_list" for name in columns)))
    ).toDF("treeID", *columns)

    with scratch_folder(spark, "forest") as temp_dir:
        spark.createDataFrame(pa.table({"value": [forest_metadata]})).write.text(
            f"{temp_dir}/metadata"
        )
        spark.createDataFrame(pa.table(trees_metadata)).coalesce(1).write.parquet(
            f"{temp_dir}/treesMetadata"
        )
        nodes_df.select("treeID", node.alias("nodeData")).write.parquet(
            f"{temp_dir}/data"
        )
        return RandomForestRegressionModel.load(temp_dir)


def read_nodes(spark: SparkSession, path: str) -> pd.DataFrame:
    """Read the nodes of the Spark ML forest saved at ``path`` in the format expected by ``TreeEnsemble``."""

    def to_global_id(id_col: str) -> Column:
        return when(col(id_col) >= 0, col("treeID") * 2**32 + col(id_col)).otherwise(-1)

    nodes = spark.read.parquet(f"{path}/data").select(
        to_global_id("nodeData.id").alias("node"),
        to_global_id("nodeData.leftChild").alias("left"),
        to_global_id("nodeData.rightChild").alias("right"),
        col("treeID").alias("tree"),
        col("nodeData.split.featureIndex").alias("predictor"),
        get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        col("nodeData.prediction").alias("mean"),
    )
    return nodes.toArrow().to_pandas().set_index("node")
