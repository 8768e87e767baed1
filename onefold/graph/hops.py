"""Hop-limited label propagation over the match graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from onefold.graph.edges import MatchGraph
from onefold.operators.joins import fits_broadcast, symmetrize_pairs, join_summary
from onefold.scratch import materialize, materialize_as_table

# Number of hops between lineage truncations.
HOPS_PER_PLAN = 10

# Each record sends its label under its own id and, if it is in a clique, under the leader's id.
_LABEL_MESSAGES_SQL = """inline(array(struct(record_id AS sender, false AS for_clique),
                            struct(leader AS sender, true AS for_clique)))"""


def propagate_labels(
    clusters: DataFrame, graph: MatchGraph, max_hops: int
) -> DataFrame:
    """Label each record with the smallest id at most ``max_hops`` edges away.

    ``clusters`` holds the graph's full connected components; ``cut_short`` flags records whose
    label differs from their component's id. Propagation only runs on clusters large enough to
    contain a path longer than ``max_hops``.
    """
    large_clusters = (
        clusters.groupBy("cluster_id").count().where(f"count > {max_hops + 1}")
    )
    members = join_summary(clusters, large_clusters, "cluster_id", "left_semi")
    nodes = materialize(
        members.join(graph.cliques, "record_id", "left").select("record_id", "leader")
    )
    self_routes = nodes.selectExpr("record_id", "leader", _LABEL_MESSAGES_SQL).where(
        "sender IS NOT NULL"
    )
    neighbour_routes = (
        symmetrize_pairs(graph.edges)
        .join(nodes, "record_id")
        .selectExpr("record_id", "leader", "partner AS sender", "false AS for_clique")
    )
    routes = materialize(self_routes.unionByName(neighbour_routes))
    can_broadcast = fits_broadcast(routes.count())

    sender_keys = ["sender", "for_clique"]
    labels = self_routes.groupBy(*sender_keys).agg(expr("min(record_id) AS label"))
    for hop in range(1, max_hops + 1):
        if can_broadcast:
            incoming = labels.join(broadcast(routes), sender_keys)
        else:
            incoming = join_summary(routes, labels, sender_keys)
        outgoing = incoming.selectExpr("label", _LABEL_MESSAGES_SQL).where(
            "sender IS NOT NULL"
        )
        labels = outgoing.groupBy(*sender_keys).agg(expr("min(label) AS label"))
        if hop % HOPS_PER_PLAN == 0:
            labels = materialize_as_table(labels)

    record_labels = labels.where("NOT for_clique").selectExpr(
        "sender AS record_id", "label"
    )
    return clusters.join(record_labels, "record_id", "left").selectExpr(
        "record_id",
        "coalesce(label, cluster_id) AS cluster_id",
        "(label != cluster_id) IS TRUE AS cut_short",
    )
