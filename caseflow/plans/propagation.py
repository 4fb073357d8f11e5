"""Iterative propagation of minimum values along graph edges until convergence."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from caseflow.plans.joins import materialize_with_broadcast_hint
from caseflow.plans.lineage import drop_materialized, materialize

# Iterations between checkpoints. More means fewer jobs; fewer keeps plans short and detects convergence sooner.
STEPS_PER_CHECK = 4


def propagate_minima(
    edges_df: DataFrame, state_df: DataFrame, **messages: Column
) -> DataFrame:
    """Compute each node's minimum values over all paths that reach it.

    ``edges_df`` has ``source`` and ``target``; ``state_df`` has ``node`` and one column per entry in
    ``messages``. Each message expression computes the value sent along an edge and must never decrease
    it. The result contains the nodes in ``state_df`` and all nodes reachable from them.
    """
    # Self-loops preserve each node's current value, so an iteration reads the state only once.
    nodes_df = (
        edges_df.select(col("target").alias("node"))
        .union(state_df.select("node"))
        .distinct()
    )
    loops_df = nodes_df.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(True).alias("stays"),
    )
    all_edges_df = materialize_with_broadcast_hint(
        edges_df.unionByName(loops_df, allowMissingColumns=True)
    )

    candidates = {
        name: when(col("stays"), col(name)).otherwise(message)
        for name, message in messages.items()
    }
    min_exprs = [F.min(expr).alias(name) for name, expr in candidates.items()]
    changes = (
        ~F.min(expr).eqNullSafe(F.min(when(col("stays"), col(name))))
        for name, expr in candidates.items()
    )
    has_changed = reduce(or_, changes).alias("changed")

    checkpoint_df = None
    while True:
        for _ in range(STEPS_PER_CHECK):
            joined_df = state_df.join(all_edges_df, col("node") == col("source"))
            state_df = joined_df.groupBy(col("target").alias("node")).agg(
                *min_exprs, has_changed
            )
        state_df = materialize(state_df)
        if checkpoint_df is not None:
            drop_materialized(checkpoint_df)
        checkpoint_df = state_df
        if state_df.filter("changed").isEmpty():
            return state_df.drop("changed")
