"""Bridge detection: find the individual matches whose removal would split an entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from onefold.graph.by_cluster import ClusterSplit, in_clusters
from onefold.graph.components import component_labels, renamed
from onefold.graph.edges import MatchGraph, clique_double_star_edges
from onefold.graph.small_clusters import find_bridges
from onefold.operators.frames import union_by_name
from onefold.operators.joins import symmetrize_pairs, join_summary
from onefold.operators.matching import PAIR
from onefold.operators.ordering import number_rows
from onefold.scratch import materialize_as_table

_BRIDGE_SCHEMA = """record_a string, record_b string, cluster_id string, origin string,
              weighted_score double, side_a bigint, side_b bigint"""


def find_bridge_edges(graph: MatchGraph, clusters: DataFrame) -> DataFrame:
    """Return each edge whose removal would split a cluster of three or more records.

    ``side_a`` and ``side_b`` count the records that would remain connected to each endpoint.
    """
    edges = graph.edges.drop("rule").union(clique_double_star_edges(graph.cliques))
    split = ClusterSplit(in_clusters(edges, clusters))
    bridges = split.solve_small(find_bridges, _BRIDGE_SCHEMA)
    if split.large is not None:
        bridges = bridges.unionByName(
            _find_bridges_by_joins(materialize_as_table(split.large))
        )
    return bridges.where("side_a + side_b > 2")


def _find_bridges_by_joins(edges: DataFrame) -> DataFrame:
    """Find bridges in O(log n) passes for a cluster of n records, regardless of its shape.

    Each non-tree edge XORs a 64-bit hash into both endpoints. Within a subtree of the spanning
    tree, the hashes cancel unless a non-tree edge leaves it, so the parent edge is a bridge exactly
    when they cancel. An Euler tour visits the whole subtree between the two arcs of that edge.
    """
    tree = _build_spanning_forest(edges)
    non_tree_edges = symmetrize_pairs(edges.join(tree, list(PAIR), "left_anti"), *PAIR)
    node_hashes = non_tree_edges.groupBy("record_id").agg(
        expr("bit_xor(xxhash64(record_a, record_b)) AS mark")
    )
    arcs = _compute_suffix_sums(_build_euler_tours(tree, node_hashes))
    bridges = (
        arcs.groupBy(*PAIR)
        .agg(
            expr("bit_xor(mark) AS leaving"),
            expr("(max(steps) - min(steps) + 1) DIV 2 AS below"),
            expr("max_by(target, steps) AS top"),
        )
        .where("leaving = 0")
    )
    cluster_sizes = tree.groupBy("cluster_id").agg(expr("count(*) + 1 AS size"))
    return join_summary(
        edges.join(bridges, list(PAIR)), cluster_sizes, "cluster_id"
    ).selectExpr(
        *edges.columns,
        "if(top = record_a, below, size - below) AS side_a",
        "if(top = record_b, below, size - below) AS side_b",
    )


def _build_spanning_forest(edges: DataFrame) -> DataFrame:
    """Build a spanning forest with Borůvka's algorithm, halving the component count each pass."""
    edge_expr = "struct(xxhash64(record_a, record_b) AS lot, record_a, record_b, cluster_id) AS edge"
    cross_edges = edges.selectExpr(*PAIR, edge_expr)
    forest_edges = []
    while not cross_edges.isEmpty():
        min_edges = materialize_as_table(
            symmetrize_pairs(cross_edges, "edge")
            .groupBy("record_id")
            .agg(expr("min(struct(edge, partner)) AS first"))
            .selectExpr(
                "record_id AS record_a", "first.partner AS record_b", "first.edge"
            )
        )
        forest_edges.append(min_edges.select("edge.*").drop("lot"))
        roots = materialize_as_table(component_labels(min_edges))
        cross_edges = materialize_as_table(
            renamed(cross_edges, PAIR, roots).where("record_a != record_b")
        )
    return materialize_as_table(union_by_name(*forest_edges).distinct())


def _build_euler_tours(tree: DataFrame, node_hashes: DataFrame) -> DataFrame:
    """Return both arcs of every edge, each with the ``next`` arc in its tree's Euler tour.

    The tour leaves a node by the edge after the one it arrived on, and ends back at the root.
    One incoming arc per node carries that node's hash in ``mark``.
    """
    directed_edges = symmetrize_pairs(tree, *PAIR, "cluster_id")
    outgoing, _ = number_rows(
        directed_edges, [xxhash64("record_id"), "record_id", "partner"], "out"
    )
    arc_ranges = outgoing.groupBy("record_id").agg(
        expr("min(out) first"), expr("max(out) last")
    )
    incoming = outgoing.selectExpr(
        "partner AS record_id", "record_id AS partner", "out AS arc"
    )
    return (
        join_summary(
            outgoing, arc_ranges.join(node_hashes, "record_id", "left"), "record_id"
        )
        .join(incoming, ["record_id", "partner"])
        .selectExpr(
            *PAIR,
            "record_id AS target",
            "arc",
            "CASE WHEN out < last THEN out + 1 WHEN record_id != cluster_id THEN first END AS next",
            "1L AS steps",
            "if(out = last, ifnull(mark, 0), 0) AS mark",
        )
    )


def _compute_suffix_sums(arcs: DataFrame) -> DataFrame:
    """Sum ``steps`` and XOR ``mark`` from each arc to the end of its tour by pointer jumping."""
    arcs = materialize_as_table(arcs)
    sums = arcs.select("arc", "next", "steps", "mark")
    while not sums.where("next IS NOT NULL").isEmpty():
        successors = sums.toDF("next", "after", "more_steps", "more_marks")
        doubled = sums.join(successors, "next").selectExpr(
            "arc", "after", "steps + more_steps", "mark ^ more_marks"
        )
        sums = materialize_as_table(sums.where("next IS NULL").union(doubled))
    return arcs.select(*PAIR, "target", "arc").join(sums, "arc")
