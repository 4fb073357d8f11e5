"""Feature importance and input drift monitoring for the duration model."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    row_number,
    transform,
    try_divide,
    when,
)

from caseflow.functions.columns import coalesce_zero
from caseflow.models.duration import DurationModel
from caseflow.operators.features import COUNT_PREFIX, Vocabulary
from caseflow.operators.splits import is_training_row, is_validation_row
from caseflow.plans.lineage import materialize, repartition_if_few_files


def procedure_effects(model: DurationModel, cases: DataFrame) -> DataFrame:
    """Measure by ablation how each procedure in the model's vocabulary affects the predictions for ``cases``.

    Each case containing the procedure is rescored without those events. ``mean_effect_min`` is the mean decrease
    in prediction over these ``n_cases``, and ``importance`` is the procedure's share of the total absolute change.
    The forest's built-in ``split_importance`` is also included, but it is dominated by a few outlier stays.
    """
    activities = dict(zip(model.vocabulary.columns, model.vocabulary.activities))
    importances = zip(model.predictors, model.forest.featureImportances.toArray())
    procedure_rows = [
        {"place": index, "activity": activities[name], "split_importance": importance}
        for index, (name, importance) in enumerate(importances)
        if name in activities
    ]
    procedures = cases.sparkSession.createDataFrame(
        pa.Table.from_pylist(procedure_rows)
    )

    distinct_inputs = cases.groupBy(model.inputs().alias("inputs")).agg(
        count("*").alias("n")
    )
    baseline_df = repartition_if_few_files(
        materialize(model.predict(distinct_inputs, "with_it", col("inputs")))
    )
    nonzero_df = baseline_df.select(
        "*", posexplode("inputs").alias("place", "count")
    ).filter(col("count") > 0)
    event_count_idx = model.predictors.index("event_count")
    ablated_inputs = transform(
        "inputs",
        lambda value, i: value
        - when(i.isin(col("place"), event_count_idx), col("count")).otherwise(0),
    )
    weighted_effect = (col("with_it") - col("without_it")) * col("n")
    effects = (
        model.predict(
            nonzero_df.filter(col("place") != event_count_idx),
            "without_it",
            ablated_inputs,
        )
        .groupBy("place")
        .agg(
            F.sum("n").alias("n_cases"),
            F.sum(weighted_effect).alias("effect"),
            F.sum(F.abs(weighted_effect)).alias("movement"),
        )
    )
    # There is one row per vocabulary procedure, so these unpartitioned windows are small.
    abs_effect = coalesce_zero("movement")
    return procedures.join(effects, "place", "left").select(
        "activity",
        row_number()
        .over(Window.orderBy(abs_effect.desc(), "activity"))
        .alias("importance_rank"),
        coalesce_zero(
            try_divide(abs_effect, F.sum(abs_effect).over(Window.partitionBy()))
        ).alias("importance"),
        coalesce_zero("n_cases").alias("n_cases"),
        (col("effect") / col("n_cases")).alias("mean_effect_min"),
        "split_importance",
    )


def input_drift(features: DataFrame) -> DataFrame:
    """Compute each feature's training and validation means and the total variation distance between the splits."""
    vocabulary = Vocabulary.of_features(features)
    feature_names = lit(
        [
            "event_count",
            *(COUNT_PREFIX + activity for activity in vocabulary.activities),
        ]
    )
    values = posexplode(array("event_count", *vocabulary.columns)).alias(
        "place", "value"
    )
    counts = (
        features.select(
            is_training_row().alias("trains"),
            is_validation_row().alias("validates"),
            values,
        )
        .groupBy("place", "value")
        .agg(
            count_if("trains").alias("train"), count_if("validates").alias("validation")
        )
    )
    splits = ("train", "validation")
    proportions = {
        split: try_divide(split, F.sum(split).over(Window.partitionBy("place")))
        for split in splits
    }
    return (
        counts.withColumns(proportions)
        .groupBy("place")
        .agg(
            feature_names[col("place")].alias("feature"),
            *(
                F.sum(col("value") * col(split)).alias(f"{split}_mean")
                for split in splits
            ),
            (F.sum(F.abs(col("train") - col("validation"))) / 2).alias("distance"),
        )
        .drop("place")
    )
