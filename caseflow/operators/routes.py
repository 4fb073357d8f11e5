"""Graph analysis of the process map: shortest paths, cycles and expected remaining time per activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from caseflow.functions.columns import coalesce_zero, ceil_fraction
from caseflow.functions.times import event_duration_micros, sum_micros, to_minutes
from caseflow.operators.discovery import step_micros
from caseflow.plans.lineage import drop_materialized, materialize, storing_only_result
from caseflow.plans.matrices import square_matrix, to_entries, to_tiles
from caseflow.plans.ordered_groups import OrderedGroups, position
from caseflow.plans.propagation import propagate_minima
from caseflow.plans.reachability import lowest_member, reachable_sets

# Edges with fewer occurrences are treated as noise.
MIN_EDGE_COUNT = 5

# Convergence threshold: iterate until the probability of being at any given activity falls below this.
NEGLIGIBLE_PROBABILITY = 1e-16

# Accumulator states for total steps and minutes, indexed before the activity states.
_STEPS, _MINUTES = 0, 1


def _count_edges(steps: DataFrame) -> DataFrame:
    """Materialize one row per (``source``, ``target``) edge. ``target`` is null at the end of a case.

    ``n`` counts the edge's occurrences, ``n_first`` the cases starting with it and ``n_source`` all source events.
    ``minutes`` sums the start-to-start time, falling back to the event's own duration for terminal events.
    """
    edges = steps.groupBy(
        col("activity").alias("source"), col("next_activity").alias("target")
    ).agg(
        count("*").alias("n"),
        count_if("is_first").alias("n_first"),
        to_minutes(sum_micros(coalesce(step_micros(), event_duration_micros()))).alias(
            "minutes"
        ),
    )
    return materialize(
        edges.withColumn("n_source", F.sum("n").over(Window.partitionBy("source")))
    )


def _assign_node_ids(edges: DataFrame, first: int = 0) -> tuple[DataFrame, DataFrame]:
    """Assign ``node`` IDs in ``name`` order, starting at ``first``. Return the mapping and the ID-encoded edges."""
    nodes = (
        edges.select(explode(array("source", "target")).alias("name"))
        .dropna()
        .distinct()
    )
    nodes = OrderedGroups.of(nodes, [], ["name"]).with_columns(node=position()).result
    nodes = materialize(nodes.withColumn("node", col("node") + (first - 1)))
    for endpoint in ("source", "target"):
        edges = (
            edges.join(nodes.toDF(endpoint, "node"), endpoint, "left")
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    return nodes, edges


def find_shortest_paths_from_top_start(
    steps: DataFrame, min_count: int = MIN_EDGE_COUNT
) -> DataFrame:
    """Find the minimum minutes and hops from the most frequent start activity to each reachable activity."""
    edges = _count_edges(steps)
    origin = (
        edges.groupBy("source")
        .agg(F.sum("n_first").alias("n"))
        .orderBy(desc("n"), "source")
        .limit(1)
    )
    start_node = materialize(
        origin.select(
            col("source").alias("node"),
            lit(0.0).alias("min_minutes"),
            lit(0).alias("min_hops"),
        )
    )
    distances = propagate_minima(
        edges.filter(col("target").isNotNull() & (col("n") >= min_count)),
        start_node,
        min_minutes=col("min_minutes") + col("minutes") / col("n"),
        min_hops=col("min_hops") + 1,
    )
    return distances.select(
        col("node").alias("activity"),
        start_node.select("node").scalar().alias("origin"),
        "min_minutes",
        "min_hops",
    )


@storing_only_result
def strong_components(edges: DataFrame) -> DataFrame:
    """Label each node ``name`` with a ``group_id``: the smallest name in its strongly connected component."""
    nodes, encoded_edges = _assign_node_ids(edges)
    forward_edges = encoded_edges.select(
        lit(True).alias("is_forward"), "source", "target"
    )
    reachability = reachable_sets(
        forward_edges.union(encoded_edges.select(lit(False), "target", "source")),
        ["is_forward"],
    )
    mutually_reachable = reachability.groupBy("source", "word").agg(
        bit_and("bits").alias("bits"), count("*").alias("n_ways")
    )
    mutually_reachable = mutually_reachable.filter(
        (col("n_ways") == 2) & (col("bits") != 0)
    )
    component_ids = mutually_reachable.groupBy(col("source").alias("node")).agg(
        F.min(lowest_member()).alias("lowest")
    )
    return (
        component_ids.join(nodes, "node")
        .join(nodes.toDF("group_id", "lowest"), "lowest")
        .select("name", "group_id")
    )


def find_strongly_connected_components(
    steps: DataFrame, min_count: int = MIN_EDGE_COUNT, min_share: float = 0.1
) -> DataFrame:
    """Group mutually reachable activities, using edges with a transition probability of at least ``min_share``."""
    edges = _count_edges(steps)
    is_frequent = col("n") >= greatest(
        ceil_fraction("n_source", min_share), lit(min_count)
    )
    nodes = edges.groupBy(col("source").alias("name")).agg(
        bool_or(is_frequent & col("source").eqNullSafe(col("target"))).alias("repeats")
    )
    non_self_edges = edges.filter(
        is_frequent & (col("source") != col("target"))
    ).select("source", "target")
    group_id = coalesce("group_id", "name")
    group_size = count("*").over(Window.partitionBy(group_id))
    return nodes.join(strong_components(non_self_edges), "name", "left").select(
        col("name").alias("activity"),
        group_id.alias("group_id"),
        group_size.alias("group_size"),
        ((group_size > 1) | col("repeats")).alias("in_loop"),
    )


def _build_markov_chain_entries(edges: DataFrame) -> DataFrame:
    """Build the Markov chain's matrix entries: transition probabilities plus expected steps and minutes per visit.

    Self-loops are summed in closed form by dividing by the number of exits from the activity.
    """
    n = col("n")
    source = col("source")
    target = col("target")
    n_self_loops = coalesce_zero(
        F.sum(when(source == target, n)).over(Window.partitionBy("source"))
    )

    def build_entry(column_index: Column, weight: Column) -> Column:
        return struct(
            column_index.cast("long").alias("column"),
            (weight / col("n_left")).alias("value"),
        )

    entries = array(
        build_entry(target, when(source != target, n)),
        build_entry(lit(_STEPS), when(target.isNotNull(), n)),
        build_entry(lit(_MINUTES), col("minutes")),
    )
    terms = edges.withColumn("n_left", col("n_source") - n_self_loops).select(
        source.alias("row"), inline(entries)
    )
    absorbing_entries = edges.sparkSession.range(
        _STEPS, _MINUTES + 1, numPartitions=1
    ).select("id", "id", lit(1.0))
    activity_entries = (
        terms.filter(col("value") > 0)
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
    )
    return activity_entries.union(absorbing_entries)


@storing_only_result
def expected_to_end(steps: DataFrame) -> DataFrame:
    """Compute expected remaining steps and minutes per activity, treating the process map as a Markov chain.

    Each matrix squaring doubles the number of steps covered. Iteration stops when only the two accumulators remain.
    """
    nodes, edges = _assign_node_ids(_count_edges(steps), first=_MINUTES + 1)
    column_index = col("column")
    matrix_power = materialize(to_tiles(_build_markov_chain_entries(edges)))
    while not to_entries(matrix_power).filter(column_index > _MINUTES).isEmpty():
        previous_power = matrix_power
        matrix_power = materialize(square_matrix(matrix_power, NEGLIGIBLE_PROBABILITY))
        drop_materialized(previous_power)
    totals = (
        coalesce_zero(F.sum(when(column_index == state, col("value")))).alias(name)
        for name, state in (("expected_steps", _STEPS), ("expected_min", _MINUTES))
    )
    converged_entries = nodes.join(
        to_entries(matrix_power), col("node") == col("row"), "left"
    )
    return converged_entries.groupBy(col("name").alias("activity")).agg(*totals)
