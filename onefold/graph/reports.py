"""Cluster reports: link provenance, quality metrics, source overlap and membership changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from onefold.graph.by_cluster import in_clusters
from onefold.graph.edges import MatchGraph
from onefold.operators.frames import union_by_name
from onefold.operators.joins import (
    symmetrize_pairs,
    join_summary,
    split_by_affected_groups,
)
from onefold.operators.ordering import group_by_hashed_key
from onefold.scratch import materialize
from onefold.vocabulary import EXACT_TIER, FUZZY_TIER, STEWARD


def link_origin(clusters: DataFrame, graph: MatchGraph) -> DataFrame:
    """Return the best edge linking each record to its cluster; the smallest id is the ``seed``.

    Edges are ranked by origin (exact, fuzzy, steward merge), then by highest score, then by
    smallest partner id. Within a clique, the best edge is always incident to the leader.
    """
    sort_key_sql = f"""struct(
        array_position(array('{EXACT_TIER}', '{FUZZY_TIER}', '{STEWARD}'), origin),
        weighted_score IS NULL, -weighted_score, partner, origin, rule, weighted_score)"""
    edges = symmetrize_pairs(graph.links(), "origin", "rule", "weighted_score")
    best_edges = group_by_hashed_key(edges, ["record_id"]).agg(
        expr(f"min({sort_key_sql}) AS edge")
    )
    linked = clusters.join(best_edges, "record_id", "left")
    return linked.withColumn(
        "edge", expr("if(record_id != cluster_id, edge, NULL)")
    ).selectExpr(
        "record_id",
        "cluster_id",
        "coalesce(edge.origin, 'seed') AS origin",
        "edge.rule",
        "edge.partner AS linked_to",
        "edge.weighted_score",
    )


def cluster_quality(members: DataFrame, graph: MatchGraph) -> DataFrame:
    """Compute metrics per merged entity to detect weak connectivity and conflicting tax ids."""
    clique_edges = graph.cliques.where("record_id = leader").selectExpr(
        "leader AS record_a", "1D AS weighted_score", "size * (size - 1) div 2 AS edges"
    )
    edges = in_clusters(
        union_by_name(graph.edges.selectExpr("*", "1L AS edges"), clique_edges), members
    )
    edge_totals = edges.groupBy("cluster_id").agg(
        expr("sum(edges) AS edges"),
        expr(f"count_if(origin = '{STEWARD}') AS steward_edges"),
        expr("min(weighted_score) AS weakest_score"),
    )
    member_totals = members.groupBy("cluster_id").agg(
        expr("count(*) AS members"),
        expr("count(DISTINCT source_system) AS sources"),
        expr("count(DISTINCT ein_hash) AS tax_ids"),
    )
    return member_totals.join(edge_totals, "cluster_id").selectExpr(
        *member_totals.columns,
        "tax_ids > 1 AS conflicting",
        "edges",
        "steward_edges",
        "edges / (members / 2 * (members - 1)) AS density",
        "weakest_score",
    )


def source_overlap(members: DataFrame) -> DataFrame:
    """Count the entities shared by each pair of source systems, and duplicates within each system.

    The collected arrays have one entry per source system, regardless of the record count.
    """
    source_counts = materialize(members.groupBy("cluster_id", "source_system").count())
    overlap = (
        _system_pairs(source_counts.groupBy("cluster_id"))
        .where("system_a != system_b OR count_a > 1")
        .groupBy("system_a", "system_b")
        .agg(
            expr("count(*) AS entities"),
            expr("sum(count_a + if(system_a = system_b, 0, count_b)) AS records"),
        )
    )
    totals = _system_pairs(source_counts.groupBy("source_system").count().groupBy())
    return totals.join(overlap, ["system_a", "system_b"], "left").selectExpr(
        "system_a",
        "system_b",
        "count_a AS entities_a",
        "count_b AS entities_b",
        "ifnull(entities, 0) AS shared_entities",
        "ifnull(records, 0) AS shared_records",
    )


def moved_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the records whose cluster grew, with the cluster id and size before and after."""
    joined = materialize(
        before.selectExpr("record_id", "cluster_id AS cluster_before").join(
            after.selectExpr("record_id", "cluster_id AS cluster_after"), "record_id"
        )
    )
    joined, _ = split_by_affected_groups(joined, "cluster_before", "cluster_after")
    old_sizes = joined.groupBy("cluster_before", "cluster_after").agg(
        expr("count(*) AS size_before")
    )
    new_sizes = old_sizes.groupBy("cluster_after").agg(
        expr("sum(size_before) AS size_after")
    )
    grown_clusters = join_summary(old_sizes, new_sizes, "cluster_after").where(
        "size_after > size_before"
    )
    return joined.join(grown_clusters, ["cluster_before", "cluster_after"]).select(
        "record_id", "cluster_before", "cluster_after", "size_before", "size_after"
    )


def compare_clusterings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each record's old and new cluster, and whether the cluster gained or lost members."""
    joined = materialize(
        after.select("record_id", "cluster_id").join(
            before.selectExpr("record_id", "cluster_id AS previous_cluster_id"),
            "record_id",
        )
    )
    joined, unchanged = split_by_affected_groups(
        joined, "previous_cluster_id", "cluster_id"
    )
    transitions = joined.select("cluster_id", "previous_cluster_id").distinct()
    for key, flag in (("cluster_id", "gained"), ("previous_cluster_id", "lost")):
        joined = join_summary(
            joined, transitions.groupBy(key).agg(expr(f"count(*) > 1 AS {flag}")), key
        )
    outcome_sql = "if(gained, if(lost, 'BOTH', 'JOINED'), if(lost, 'SPLIT', 'UNCHANGED')) AS outcome"
    id_cols = ("record_id", "cluster_id", "previous_cluster_id")
    return joined.selectExpr(*id_cols, outcome_sql).union(
        unchanged.selectExpr(*id_cols, "'UNCHANGED'")
    )


def _system_pairs(groups: GroupedData) -> DataFrame:
    counts_sql = (
        "map_from_entries(collect_list(struct(source_system, count))) AS counts"
    )
    return (
        groups.agg(expr(counts_sql))
        .selectExpr("counts", "explode(counts) AS (system_a, count_a)")
        .selectExpr("system_a", "count_a", "explode(counts) AS (system_b, count_b)")
        .where("system_a <= system_b")
    )
