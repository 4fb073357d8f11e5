"""Vectorized random forest inference that scores a batch of rows one tree at a time.

Spark ML evaluates all trees for each row in turn, so nearly every node access is a cache miss. Here, a single tree
stays in the CPU cache while the whole batch traverses it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from caseflow.models.forest import descend


class TreeEnsemble:
    """Array representation of a forest's splits and leaf means.

    ``nodes`` holds each node's ``tree``, ``predictor``, ``threshold`` and ``mean``. ``left`` and ``right`` are the
    index labels of the node's children; ``left`` is -1 for leaves.
    """

    def __init__(self, nodes: pd.DataFrame, max_depth: int):
        is_split = nodes["left"] >= 0
        children = nodes.loc[is_split, ["left", "right"]].to_numpy().ravel()
        roots = nodes["tree"].drop(children).sort_values().index
        # Reorder the nodes so that roots come first and siblings are adjacent.
        nodes = nodes.assign(onward=len(roots) + 2 * (is_split.cumsum() - 1)).loc[
            np.append(roots, children)
        ]
        is_split = nodes["left"].to_numpy() >= 0
        self._n_trees, self._depth = len(roots), max_depth
        self._predictor = np.where(is_split, nodes["predictor"], 0).astype(np.int64)
        self._limit = np.where(is_split, nodes["threshold"], np.inf)
        self._onward = np.where(is_split, nodes["onward"], np.arange(len(nodes)))
        self._mean = nodes["mean"].to_numpy()

    def predict_batch(self, inputs: pa.Array) -> pa.Array:
        """Return the mean prediction across trees for each feature vector. Duplicate vectors are scored once."""
        flat = inputs.flatten().cast(pa.float64(), safe=False)
        if inputs.null_count or flat.null_count:
            raise ValueError("Predictors must not be null")
        if not len(inputs):
            return pa.array([], pa.float64())
        rows = flat.to_numpy().reshape(len(inputs), -1)
        _, unique_idx, inverse = np.unique(
            rows.view(f"V{rows[0].nbytes}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        values = rows[unique_idx].T.copy()
        # As in Spark ML, NaN exceeds every threshold.
        values[np.isnan(values)] = np.inf
        if len(values) <= self._predictor.max():
            raise ValueError(f"The forest needs more than {len(values)} predictors")
        offsets = self._predictor * values.shape[1]
        total = np.zeros(values.shape[1])
        for root in range(self._n_trees):
            total += self._mean.take(
                descend(root, values, offsets, self._limit, self._onward, self._depth)
            )
        return pa.array(total[inverse] / self._n_trees)

    def predict(self, inputs: Column) -> Column:
        """Return the prediction for a feature array column. Requires no shuffle, so it also supports streaming."""

        @arrow_udf("double")
        def forest_mean(batch: pa.Array) -> pa.Array:
            return self.predict_batch(batch)

        return forest_mean(inputs)
