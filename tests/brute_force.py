"""Brute-force reference implementations used to verify the Spark jobs."""

from __future__ import annotations

import math
from collections import defaultdict


def jaro_winkler_pct(left: str | None, right: str | None) -> int | None:
    if left is None or right is None:
        return None
    window = max(0, max(len(left), len(right)) // 2 - 1)
    used_indices, matched = [], []
    for i, char in enumerate(left):
        search_range = range(max(0, i - window), min(len(right), i + window + 1))
        candidates = [
            j for j in search_range if right[j] == char and j not in used_indices
        ]
        if candidates:
            used_indices.append(candidates[0])
            matched.append(char)
    if not matched:
        return 0
    count = len(matched)
    transpositions = (
        sum(char != right[j] for char, j in zip(matched, sorted(used_indices))) // 2
    )
    similarity = (
        count / len(left) + count / len(right) + (count - transpositions) / count
    ) / 3
    if similarity > 0.7:
        prefix = max(
            n for n in range(min(4, len(left), len(right)) + 1) if left[:n] == right[:n]
        )
        similarity += prefix * 0.1 * (1 - similarity)
    return math.floor(100 * similarity + 1e-9)


def build_adjacency(edges) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def distances_from(
    start: str, adjacency, excluded_edge: frozenset = frozenset()
) -> dict[str, int]:
    """Return the BFS distance to every reachable node, without traversing ``excluded_edge``."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances and {node, neighbour} != excluded_edge:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def connected_components(nodes, edges) -> dict[str, str]:
    adjacency, labels = build_adjacency(edges), {}
    for node in sorted(nodes):
        if node not in labels:
            labels.update(dict.fromkeys(distances_from(node, adjacency), node))
    return labels


def find_bridges(edges) -> dict[tuple[str, str], tuple[int, int]]:
    adjacency, bridges = build_adjacency(edges), {}
    for edge in edges:
        src_side, dst_side = (
            distances_from(node, adjacency, frozenset(edge)) for node in edge
        )
        if edge[1] not in src_side and len(src_side) + len(dst_side) > 2:
            bridges[edge] = len(src_side), len(dst_side)
    return bridges


def smallest_shortest_path(start: str, target: str, edges) -> list[str]:
    adjacency = build_adjacency(edges)
    distances = distances_from(target, adjacency)
    path = [start]
    while path[-1] != target:
        path.append(min(adjacency[path[-1]], key=lambda node: (distances[node], node)))
    return path


def cluster_with_constraints(nodes, ordered_edges, cannot_link_pairs) -> dict[str, str]:
    clusters = {node: {node} for node in nodes}
    for src, dst in ordered_edges:
        merged = clusters[src] | clusters[dst]
        if not any(a in merged and b in merged for a, b in cannot_link_pairs):
            clusters.update(dict.fromkeys(merged, merged))
    return {node: min(cluster) for node, cluster in clusters.items()}


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def roc_auc(scores, labels) -> float:
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)
