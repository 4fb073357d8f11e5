"""Distributed connected components for large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from caseflow.plans.joins import LookupTable, join_lookup
from caseflow.plans.lineage import drop_materialized, materialize, storing_only_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge to another, with its ``component``: the minimum node connected to it.

    ``edges`` has ``source`` and ``target`` columns and is treated as undirected. Each node is first merged into its
    minimum neighbour, which removes most edges of small or dense components. Neighbours are aggregated rather than
    collected, so high-degree nodes do not cause task skew.
    """
    links = _normalize_edges(edges)
    representative = least("node", "least")
    nodes = LookupTable(_compute_neighbour_bounds(links), ["node"])
    source_mapped = nodes.join(links).select(
        representative.alias("source"), col("high").alias("node")
    )
    contracted_edges = _normalize_edges(
        nodes.join(source_mapped).select("source", representative.alias("target"))
    )
    labelled = nodes.table.select(
        col("node").alias("member"), representative.alias("node")
    )
    joined = join_lookup(
        labelled, _contract_to_stars(materialize(contracted_edges)), ["node"], "left"
    )
    return joined.select(col("member").alias("node"), representative.alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("source", "target").alias("high"), least(
        "source", "target"
    ).alias("node")
    return edges.filter(col("source") != col("target")).select(*endpoints)


def _compute_neighbour_bounds(links: DataFrame) -> DataFrame:
    neighbours = (
        links.union(links.select("node", "high"))
        .toDF("neighbour", "node")
        .groupBy("node")
    )
    return materialize(
        neighbours.agg(
            F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest")
        )
    )


def _contract_to_stars(links: DataFrame) -> DataFrame:
    """Contract each component to a star centred on its minimum node and return the neighbour bounds.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which converges quickly even for long chains.
    """
    min_neighbour = col("least")
    while True:
        nodes = _compute_neighbour_bounds(links)
        if nodes.filter(
            (min_neighbour < col("node")) & (min_neighbour != col("greatest"))
        ).isEmpty():
            drop_materialized(links)
            return nodes
        previous_links = links
        links = _run_star_steps(links, nodes)
        drop_materialized(previous_links)
        drop_materialized(nodes)


@storing_only_result
def _run_star_steps(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its minimum neighbour."""
    large_star = join_lookup(links, nodes, ["node"]).select(
        "high", least("node", "least").alias("node")
    )
    with_min_neighbour = join_lookup(
        large_star,
        large_star.groupBy("high").agg(F.min("node").alias("least")),
        ["high"],
    )
    other_endpoint = when(col("node") == col("least"), col("high")).otherwise(
        col("node")
    )
    return with_min_neighbour.select(
        other_endpoint.alias("high"), col("least").alias("node")
    ).distinct()
