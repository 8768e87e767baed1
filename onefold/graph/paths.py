"""Shortest paths between pairs of records in the match graph.

The graph is stored as *arcs* (directed edges) from ``record_a`` to ``record_b``, each with a
``length`` in half hops and a ``path`` listing the records it visits. A clique is represented by a
virtual junction node half a hop from each member, and a chain of records can be contracted into a
single arc.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from onefold.graph.by_cluster import ClusterSplit, in_bundles, in_clusters
from onefold.graph.components import connected_components
from onefold.graph.edges import MatchGraph
from onefold.graph.small_clusters import find_paths, join_runs
from onefold.operators.frames import union_by_name
from onefold.operators.joins import attach_records, symmetrize_pairs, get_distinct_keys
from onefold.operators.matching import PAIR
from onefold.scratch import materialize, materialize_as_table

# Query pairs per cluster that a single task handles; smaller clusters are allowed more.
SEARCHES_PER_TASK = 1_000
# Each pass keeps one in this many records of a chain, bounding the segment one task contracts.
CHAIN_RECORDS = 1_000
# Keep contracting large clusters while each pass retains at most this fraction of their rows.
_CONTRACTION_RATIO_THRESHOLD = 0.8

_ARC_SCHEMA = "record_a string, record_b string, length long, path array<string>, cluster_id string"
_PATH_SCHEMA = "record_a string, record_b string, path array<string>"
_IS_QUERY_PAIR = "length IS NULL"
_SEARCH_KEYS = [*PAIR, "forward"]


def shortest_paths(
    pairs: DataFrame, graph: MatchGraph, clusters: DataFrame
) -> DataFrame:
    """Return the shortest ``path`` and its ``hops`` for each pair of records in the same cluster.

    Ties are broken by choosing the lexicographically smallest sequence of record ids.
    """
    query_pairs = materialize(in_clusters(pairs.select(*PAIR).distinct(), clusters))
    query_clusters = clusters.join(
        get_distinct_keys(query_pairs.select("cluster_id")), "cluster_id", "left_semi"
    )
    rows = union_by_name(query_pairs, _build_arcs(graph, query_clusters))
    results = []
    previous_count = float("inf")
    cost_sql = (
        f"count(*) * greatest(1, count_if({_IS_QUERY_PAIR}) DIV {SEARCHES_PER_TASK})"
    )
    for iteration in count():
        split = ClusterSplit(rows, cost_sql)
        results.append(split.solve_small(find_paths, _PATH_SCHEMA))
        if split.large is None:
            break
        rows = materialize_as_table(split.large)
        if (row_count := rows.count()) > _CONTRACTION_RATIO_THRESHOLD * previous_count:
            results.append(_find_paths_by_joins(rows))
            break
        rows = _contract_chains(rows, seed=iteration)
        previous_count = row_count
    return union_by_name(*results).selectExpr(
        *PAIR,
        "size(path) AS hops",
        "array_join(array_prepend(path, record_a), ' > ') AS path",
    )


def _build_arcs(graph: MatchGraph, clusters: DataFrame) -> DataFrame:
    """Build arcs in both directions for each edge and clique membership.

    A junction's id is its hex-encoded leader id. It cannot collide with a record id, which always
    contains a colon.
    """
    edges = symmetrize_pairs(in_clusters(graph.edges, clusters), "cluster_id")
    members = graph.cliques.join(clusters, "record_id").withColumn(
        "junction", F.hex("leader")
    )
    return (
        edges.selectExpr("record_id", "partner", "2L", "array(partner)", "cluster_id")
        .union(
            members.selectExpr("record_id", "junction", "1L", "array()", "cluster_id")
        )
        .union(
            members.selectExpr(
                "junction", "record_id", "1L", "array(record_id)", "cluster_id"
            )
        )
        .toDF(*PAIR, "length", "path", "cluster_id")
    )


def _contract_chains(rows: DataFrame, seed: int) -> DataFrame:
    """Contract each chain of degree-2 nodes into a single arc and prune dead ends."""
    query_pairs = rows.where(_IS_QUERY_PAIR)
    arcs = rows.where(f"NOT {_IS_QUERY_PAIR}")
    chain_nodes = materialize_as_table(
        arcs.groupBy(expr("record_a AS record_id"))
        .count()
        .where(
            f"count <= 2 AND pmod(xxhash64({seed}, record_id), {CHAIN_RECORDS}) != 0"
        )
        .join(symmetrize_pairs(query_pairs), "record_id", "left_anti")
        .select("record_id")
    )
    chains = connected_components(chain_nodes, attach_records(arcs, chain_nodes)).toDF(
        "record_id", "run"
    )
    tagged_arcs = materialize_as_table(
        attach_records(arcs, materialize_as_table(chains), "left")
    )
    tagged_arcs = tagged_arcs.selectExpr(
        *rows.columns, "ifnull(run_l, run_r) run", "run_l IS NULL AS enters"
    )
    contracted_arcs = in_bundles(
        tagged_arcs.where("run IS NOT NULL"),
        "run",
        tagged_arcs.count(),
        join_runs,
        _ARC_SCHEMA,
    )
    shortest_arcs = (
        union_by_name(tagged_arcs.where("run IS NULL"), contracted_arcs)
        .groupBy(*PAIR, "cluster_id")
        .agg(expr("min(struct(length, path)) AS best"))
    )
    return union_by_name(
        query_pairs, shortest_arcs.select(*PAIR, "cluster_id", "best.*")
    )


def _find_paths_by_joins(rows: DataFrame) -> DataFrame:
    """Run a bidirectional Dijkstra search for all query pairs at once.

    A ``forward`` path runs from ``record_a`` to its node, and a backward path from its node to
    ``record_b``. A search ends when no meeting point can improve on its best path. Only the
    frontier with fewer outgoing arcs is expanded, so searches tend to meet at a high-degree node
    instead of fanning out from it.
    """
    arcs = rows.where(f"NOT {_IS_QUERY_PAIR}").selectExpr(
        "stack(2, true, record_a, record_b, false, record_b, record_a) AS (forward, node, onto)",
        "length AS step",
        "path AS passed",
    )
    degrees = materialize_as_table(arcs.where("forward").groupBy("node").count())
    visited = rows.where(_IS_QUERY_PAIR).selectExpr(
        *PAIR,
        "stack(2, true, record_a, false, record_b) AS (forward, node)",
        "0L AS length",
        "CAST(array() AS array<string>) AS path",
        "true AS open",
    )
    results = []
    while not visited.isEmpty():
        status = materialize_as_table(_compute_search_status(visited, degrees))
        results.append(status.where("done").select(*PAIR, "best.path"))
        active = visited.join(
            status.where("NOT done").select(*PAIR, "side", "nearest"), list(PAIR)
        )
        visited = materialize_as_table(_expand_frontier(active, arcs))
    return union_by_name(*results)


def _compute_search_status(visited: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return each pair's ``best`` path so far, a ``done`` flag and the frontier to expand next."""
    frontiers = (
        visited.where("open")
        .join(degrees, "node")
        .groupBy(*_SEARCH_KEYS, "length")
        .agg(expr("sum(count) AS ahead"))
        .groupBy(*_SEARCH_KEYS)
        .agg(expr("min(length) AS nearest"), expr("min_by(ahead, length) AS ahead"))
        .groupBy(*PAIR)
        .agg(
            expr("if(count(*) = 2, sum(nearest), NULL) AS bound"),
            expr("min(struct(ahead, forward AS side, nearest)) AS next"),
        )
    )
    full_path_sql = (
        "concat(min(path) FILTER (WHERE forward), min(path) FILTER (WHERE NOT forward))"
    )
    best_paths = (
        visited.groupBy(*PAIR, "node")
        .agg(expr("sum(length) AS length"), expr(f"{full_path_sql} AS path"))
        .where("path IS NOT NULL")
        .groupBy(*PAIR)
        .agg(expr("min(struct(length, path)) AS best"))
    )
    return frontiers.join(best_paths, list(PAIR), "left").selectExpr(
        *PAIR,
        "best",
        "next.*",
        "(bound IS NULL OR best.length <= bound) IS TRUE AS done",
    )


def _expand_frontier(visited: DataFrame, arcs: DataFrame) -> DataFrame:
    should_expand = "open AND forward = side AND length = nearest"
    neighbours = (
        visited.where(should_expand)
        .join(arcs, ["forward", "node"])
        .selectExpr(
            *_SEARCH_KEYS,
            "onto",
            "length + step",
            "if(forward, path || passed, passed || path)",
            "true",
        )
    )
    return (
        visited.selectExpr(
            *_SEARCH_KEYS,
            "node",
            "length",
            "path",
            f"open AND NOT ({should_expand}) AS open",
        )
        .union(neighbours)
        .groupBy(*_SEARCH_KEYS, "node")
        .agg(expr("min(struct(length, path, open)) AS best"))
        .select(*_SEARCH_KEYS, "node", "best.*")
    )
