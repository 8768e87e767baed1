"""Partition-local connected components, computed with NumPy inside each task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from onefold.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum number of edges to buffer before compacting them into the forest.
COMPACTION_THRESHOLD_EDGES = 1_000_000


def label_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition's edges with the root of its connected component.

    The root is the smallest node or, with a non-zero ``seed``, the first in a pseudo-random order.
    Memory usage scales with the number of nodes rather than edges. The result is independent of
    edge order, so task retries produce the same rows.
    """
    pending: list[pa.RecordBatch] = []
    remaining_capacity = COMPACTION_THRESHOLD_EDGES
    for batch in batches:
        pending.append(batch)
        remaining_capacity -= batch.num_rows
        if remaining_capacity < 0:
            pending = [_build_forest(pending, seed)]
            remaining_capacity = max(COMPACTION_THRESHOLD_EDGES, pending[0].num_rows)
    if pending:
        yield _build_forest(pending, seed)


def _build_forest(edges: list[pa.RecordBatch], seed: int) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch.column(side) for side in (0, 1) for batch in edges]
    )
    encoded = endpoints.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    if seed:
        node_ids = (
            encoded.dictionary.take(order)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        hashes = pd.util.hash_array(node_ids, hash_key=f"{seed:016d}", categorize=False)
        order = order[np.argsort(hashes, kind="stable")]
    nodes = encoded.dictionary.take(order)
    src, dst = np.argsort(order)[encoded.indices.to_numpy()].reshape(2, -1)
    roots = find_component_roots(len(nodes), src, dst)
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based ``src``-``dst`` edges."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
