"""Connected components by iterative local contraction.

Each task first contracts the edges in its own partition. Only nodes assigned different roots in
different partitions need more work: the edges between those roots form a much smaller graph,
which is processed recursively. While that graph is large, it is repartitioned to colocate each
node with its neighbours, and roots are chosen in pseudo-random order. This shrinks it by a constant
factor per pass regardless of diameter (Łącki, Mirrokni and Włodarczyk, "Connected Components at
Scale via Local Contractions", 2018). No task needs a whole component, so even a giant cluster is
distributed across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from onefold.graph.forest import label_partition
from onefold.operators.frames import union_by_name
from onefold.operators.joins import (
    broadcast_if_small,
    symmetrize_pairs,
    join_summary,
    split_by_bloom_filter,
)
from onefold.scratch import materialize
from onefold.vocabulary import IS_SINGLETON_COLUMN

# Once the contracted graph has at most this many edges, the final pass runs in a single task.
LAST_PASS_EDGES = 250_000
MAX_PASSES = 100


class ClusteringConvergenceError(RuntimeError):
    """Clustering did not converge within the allowed number of passes."""


def connected_components(
    records: DataFrame, edges: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Add ``cluster_id``, the smallest record id reachable from a record over undirected edges."""
    return assign_clusters(records, edges, max_passes).drop(IS_SINGLETON_COLUMN)


def assign_clusters(
    records: DataFrame, edges: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Like :func:`connected_components`, but also flag known singletons with ``is_alone``."""
    non_root_labels = materialize(
        component_labels(edges, max_passes).where("node != root")
    )
    return attach_cluster_ids(records, non_root_labels.toDF("record_id", "cluster_id"))


def attach_cluster_ids(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Like :func:`assign_clusters`, but use precomputed cluster ids for the non-root records.

    A cluster's id is its smallest record id, so that root record can skip the join's shuffle.
    """
    non_root_labels = clusters.where("record_id != cluster_id").select(
        "record_id", "cluster_id"
    )
    candidates, remaining = split_by_bloom_filter(
        records, "record_id", non_root_labels.select("record_id")
    )
    roots, singletons = split_by_bloom_filter(
        remaining, "record_id", non_root_labels.select("cluster_id")
    )
    labelled = candidates.join(non_root_labels, "record_id", "left").withColumns(
        {
            "cluster_id": expr("coalesce(cluster_id, record_id)"),
            IS_SINGLETON_COLUMN: lit(False),
        }
    )
    return union_by_name(
        labelled,
        roots.selectExpr(
            "*", "record_id AS cluster_id", f"false AS {IS_SINGLETON_COLUMN}"
        ),
        singletons.selectExpr(
            "*", "record_id AS cluster_id", f"true AS {IS_SINGLETON_COLUMN}"
        ),
    )


def flag_singletons(members: DataFrame) -> DataFrame:
    """Like :func:`assign_clusters`, but for complete clusters that already have ``cluster_id``."""
    non_singleton_ids = members.where("record_id != cluster_id").select("cluster_id")
    candidates, singletons = split_by_bloom_filter(
        members, "cluster_id", non_singleton_ids
    )
    return candidates.withColumn(IS_SINGLETON_COLUMN, lit(False)).union(
        singletons.withColumn(IS_SINGLETON_COLUMN, lit(True))
    )


def component_labels(edges: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Label each ``node`` in the edges with its ``root``, the smallest node in its component."""
    return _contract_components(edges.selectExpr("record_a", "record_b"), 0, max_passes)


def renamed(df: DataFrame, columns: Sequence[str], roots: DataFrame) -> DataFrame:
    """Replace each node in ``columns`` with its root, leaving nodes without a root unchanged."""
    output_columns = df.columns
    for column in columns:
        df = df.join(roots.toDF(column, "_root"), column, "left")
        df = df.withColumn(column, coalesce("_root", column)).select(output_columns)
    return df


def _contract_components(edges: DataFrame, depth: int, max_passes: int) -> DataFrame:
    return _resolve_labels(
        _collect_local_roots(edges, depth, max_passes), depth, max_passes
    )


def _collect_local_roots(edges: DataFrame, depth: int, max_passes: int) -> DataFrame:
    if depth == max_passes:
        raise ClusteringConvergenceError(
            f"clusters were still merging after {max_passes} passes"
        )
    # A node has at most one root per partition, which bounds the size of the collected set.
    return materialize(
        _find_local_roots(edges, seed=depth)
        .groupBy("node")
        .agg(expr("collect_set(root) AS roots"))
    )


def _resolve_labels(local_roots: DataFrame, depth: int, max_passes: int) -> DataFrame:
    labels = local_roots.selectExpr("node", "array_min(roots) AS root")
    root_edges = local_roots.selectExpr(
        "array_min(roots) AS record_a", "explode(roots) AS record_b"
    )
    root_edges = root_edges.where("record_a != record_b")
    num_edges = root_edges.count()
    if num_edges == 0:
        return labels

    if num_edges <= LAST_PASS_EDGES:
        root_mapping = _find_local_roots(root_edges.repartition(1), seed=0)
    else:
        neighbourhoods = symmetrize_pairs(root_edges.distinct()).hint(
            "rebalance", "record_id"
        )
        root_mapping = _contract_components(neighbourhoods, depth + 1, max_passes)
        if depth == 0:
            root_mapping = _relabel_with_min_node(materialize(root_mapping))
    root_mapping = broadcast_if_small(
        root_mapping.toDF("root", "new_root"), 2 * num_edges
    )
    return labels.join(root_mapping, "root", "left").selectExpr(
        "node", "ifnull(new_root, root) AS root"
    )


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.dtypes[0][1]
    return edges.mapInArrow(
        partial(label_partition, seed=seed), f"node {node_type}, root {node_type}"
    )


def _relabel_with_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("root").agg(expr("min(node) AS smallest"))
    return join_summary(labels, min_nodes, "root").selectExpr(
        "node", "smallest AS root"
    )
