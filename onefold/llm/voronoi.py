"""Pivot-based Voronoi partitioning and pairwise comparison for a Jaccard similarity join.

Jaccard distance is a metric. If ``x`` and ``y`` are within ``r`` of each other and ``p`` is the
pivot nearest to ``y``, then ``p`` is at most ``2r`` further from ``x`` than the pivot nearest to
``x``. Replicating ``x`` to the cells of all such pivots therefore misses no pair (Jacox and Samet,
"Metric Space Similarity Joins", 2008).

Regions overlap, so members carry *marks* to deduplicate pairs: two members that share a mark are
compared in another region and skipped in this one. Every pair is thus found exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from onefold.functions.shipping import register_pickle_by_value
from onefold.graph.forest import find_component_roots
from onefold.llm.arrays import Batches, RaggedArray, groups, find_run_starts, mix64

register_pickle_by_value(__name__)

NUM_PIVOTS = 8
# Regions with at most this many members are not worth splitting.
LEAF_MEMBERS = 32
# A split must reduce the candidate pairs to at most this fraction of the region's. Otherwise the
# region is too tightly clustered for its replication windows, and is compared without splitting.
CUT_FRACTION = 0.75
# Values shared by more than this fraction of all pairs are counted by matrix multiplication.
_DENSE_FRACTION = 1 / 256
# Intersections are counted in chunks of about this many entries to bound memory usage.
_STEP_ENTRIES = 1 << 22
_EPSILON = 1e-9


@dataclass(frozen=True)
class RegionMembers:
    """The sets in a region. ``rows`` holds their row indices in the source batch."""

    rows: np.ndarray
    sets: RaggedArray
    marks: RaggedArray

    def cell(
        self, indices: np.ndarray, is_guest: np.ndarray, mark: int
    ) -> RegionMembers:
        """Select the members at ``indices``, adding ``mark`` to the replicas (``is_guest``)."""
        marks = self.marks.take(indices)
        replicas = np.flatnonzero(is_guest)
        values = np.concatenate([marks.values, np.full(len(replicas), mark)])
        marks = RaggedArray.from_owners(
            values, np.concatenate([marks.owners, replicas]), len(indices)
        )
        return RegionMembers(self.rows[indices], self.sets.take(indices), marks)


def assign_cells(
    sets: RaggedArray, pivots: RaggedArray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's primary cell and a set-by-cell membership matrix.

    Cell ``i + 1`` belongs to pivot ``i``. Cell 0 holds the sets that are far from every pivot,
    which would otherwise fall in every window. Sets are only replicated to higher-numbered cells.
    """
    radius = 1 - percent / 100 + _EPSILON
    max_distance = 1 - 2 * radius
    overlaps = intersection_sizes(sets, pivots)
    distances = 1 - overlaps / (sets.sizes[:, None] + pivots.sizes - overlaps)
    min_distances = distances.min(axis=1)
    primary_cell = np.where(
        min_distances <= max_distance, distances.argmin(axis=1) + 1, 0
    )
    in_window = (
        distances
        <= np.minimum(min_distances + 2 * radius, max_distance + radius)[:, None]
    )
    cells = np.arange(len(pivots) + 1)
    membership = cells == primary_cell[:, None]
    membership[:, 1:] |= in_window & (cells[1:] > primary_cell[:, None])
    return primary_cell, membership


def in_core(sets: RaggedArray, pivots: RaggedArray, percent: int) -> np.ndarray:
    """Flag sets within half the radius of the pivots' consensus set. These all match each other."""
    values, counts = np.unique(pivots.values, return_counts=True)
    consensus = values[2 * counts > len(pivots)]
    overlaps = intersection_sizes(
        sets, RaggedArray.from_sizes(consensus, [len(consensus)])
    )[:, 0]
    return 200 * overlaps >= (100 + percent) * (sets.sizes + len(consensus) - overlaps)


def route_members(batches: Batches, percent: int) -> Batches:
    """Assign members to cells. Each input portion of a region includes that region's pivots.

    ``is_core`` is :func:`in_core` for unmarked members, whose pairs belong to no other region.
    """
    for portion in groups(batches, "portion"):
        is_pivot = portion["is_pivot"].to_numpy(zero_copy_only=False)
        members = portion.filter(~is_pivot)
        sets = _unpack_shingle_sets(members)
        pivots = _unpack_shingle_sets(portion.filter(is_pivot).sort_by("doc_id"))
        primary_cell, membership = assign_cells(sets, pivots, percent)
        is_core = in_core(sets, pivots, percent) & (_unpack_marks(members).sizes == 0)
        row, cell = np.nonzero(membership)
        columns = {
            name: members[name].take(row)
            for name in ("region", "doc_id", "copies", "load")
        }
        yield pa.record_batch(
            columns
            | {
                "cell": cell,
                "is_guest": cell != primary_cell[row],
                "is_core": is_core[row],
            }
        )


def join_regions(batches: Batches, percent: int) -> Batches:
    """Self-join each region, yielding every linked member's component ``root`` and link count.

    A member represents ``copies`` documents, so links to it are weighted by that number.
    """
    results = []
    for region in groups(batches, "region"):
        ids = region["doc_id"].to_numpy()
        copies = region["copies"].to_numpy()
        members = RegionMembers(
            np.arange(len(ids)), _unpack_shingle_sets(region), _unpack_marks(region)
        )
        src, dst = np.concatenate(
            [np.empty((2, 0), int), *_find_links(members, percent)], axis=1
        )
        link_counts = np.bincount(
            np.append(src, dst), copies[np.append(dst, src)], len(ids)
        )
        roots = ids[find_component_roots(len(ids), src, dst)]
        results.append(
            np.stack([ids, roots, link_counts.astype(np.int64)])[:, link_counts > 0]
        )
    if results:
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["doc_id", "root", "links"]
        )


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    values, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left = RaggedArray(codes[: len(left.values)], left.bounds)
    right = RaggedArray(codes[len(left.values) :], right.bounds)
    postings = RaggedArray.from_owners(right.owners, right.values, len(values))
    n_pairs = len(left) * len(right)
    pairs_per_value = np.bincount(left.values, minlength=len(values)) * postings.sizes
    is_dense = pairs_per_value > n_pairs * _DENSE_FRACTION

    sparse = left.where(~is_dense[left.values])
    left_rows = sparse.owners
    overlaps = np.zeros(n_pairs, np.int64)
    chunk_starts = find_run_starts(
        np.cumsum(postings.sizes[sparse.values]) // _STEP_ENTRIES
    )
    for start, end in pairwise([*chunk_starts, len(left_rows)]):
        right_rows = postings.take(sparse.values[start:end])
        pair_indices = (
            np.repeat(left_rows[start:end], right_rows.sizes) * len(right)
            + right_rows.values
        )
        overlaps += np.bincount(pair_indices, minlength=n_pairs)
    overlaps = overlaps.reshape(len(left), len(right))

    columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = int(is_dense.sum())
    step = _STEP_ENTRIES // (len(left) + len(right)) + 1
    for offset in range(0, n_dense, step):
        width = min(step, n_dense - offset)
        left_matrix, right_matrix = (
            _incidence_matrix(side, columns - offset, width) for side in (left, right)
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _find_links(
    members: RegionMembers, percent: int, depth: int = 1
) -> Iterator[np.ndarray]:
    n_members = len(members.rows)
    if n_members > LEAF_MEMBERS:
        pivots = np.argsort(mix64(members.rows + (depth << 32)))[:NUM_PIVOTS]
        primary_cell, membership = assign_cells(
            members.sets, members.sets.take(pivots), percent
        )
        if np.sum(membership.sum(axis=0) ** 2) <= CUT_FRACTION * n_members**2:
            for cell_id in np.unique(primary_cell):
                indices = np.flatnonzero(membership[:, cell_id])
                cell = members.cell(
                    indices, primary_cell[indices] != cell_id, mark=-depth
                )
                yield from _find_links(cell, percent, depth + 1)
            return
    yield _compare_leaf_pairs(members, percent)


def _compare_leaf_pairs(members: RegionMembers, percent: int) -> np.ndarray:
    """Return the pairs in a leaf that meet the similarity threshold.

    Members with the most frequent mark never pair with each other, so they only appear on the
    right side of the comparison.
    """
    marks, sizes = members.marks, members.sets.sizes
    is_right_only = np.zeros(len(sizes), bool)
    if len(marks.values):
        distinct, counts = np.unique(marks.values, return_counts=True)
        is_right_only[marks.owners[marks.values == distinct[counts.argmax()]]] = True
    left_rows = np.flatnonzero(~is_right_only)
    is_linked = is_right_only | (left_rows[:, None] < np.arange(len(sizes)))
    if len(marks.values):
        is_linked &= intersection_sizes(marks.take(left_rows), marks) == 0
    if is_linked.any():
        overlaps = intersection_sizes(members.sets.take(left_rows), members.sets)
        is_linked &= (100 + percent) * overlaps >= percent * (
            sizes[left_rows, None] + sizes
        )
    src, dst = np.nonzero(is_linked)
    return members.rows[np.stack([left_rows[src], dst])]


def _incidence_matrix(sets: RaggedArray, columns: np.ndarray, width: int) -> np.ndarray:
    column = columns[sets.values]
    in_bounds = (column >= 0) & (column < width)
    matrix = np.zeros((len(sets), width), np.float32)
    matrix[sets.owners[in_bounds], column[in_bounds]] = 1
    return matrix


def _unpack_shingle_sets(members: pa.RecordBatch) -> RaggedArray:
    return RaggedArray.unpack(members["shingles"], np.int64)


def _unpack_marks(members: pa.RecordBatch) -> RaggedArray:
    marks = members["marks"]
    return RaggedArray.from_sizes(
        marks.flatten().to_numpy(), marks.value_lengths().to_numpy()
    )
