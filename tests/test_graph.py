from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from onefold.graph import components
from onefold.graph.bridges import find_bridge_edges
from onefold.graph.edges import MatchGraph
from onefold.graph.forest import label_partition
from onefold.graph.hops import propagate_labels
from onefold.graph.paths import shortest_paths
from onefold.session import create_small_df
from tests import brute_force
from tests.support import assert_same_rows

PAIR_SCHEMA = "record_a string, record_b string"
EDGE_SCHEMA = f"{PAIR_SCHEMA}, origin string, rule string, weighted_score double"
CLIQUE_SCHEMA = "record_id string, leader string, size bigint, rule string"
CLUSTER_SCHEMA = "record_id string, cluster_id string"


class RandomGraph:
    """A graph of different-sized cliques and standalone nodes, with sparse random edges added."""

    def __init__(self, spark, seed: int):
        self.rng = rng = random.Random(seed)
        self.nodes = [f"N:{number}" for number in rng.sample(range(500), 70)]
        cliques = [
            self.nodes[start:end]
            for start, end in ((0, 20), (20, 25), (25, 28), (28, 30))
        ]
        clique_edges = {
            pair for clique in cliques for pair in combinations(sorted(clique), 2)
        }
        random_edges = {tuple(sorted(rng.sample(self.nodes, 2))) for _ in range(55)}
        non_clique_scores = {
            pair: rng.choice([0.9, 0.95, 1.0])
            for pair in sorted(random_edges - clique_edges)
        }
        self.scores = dict.fromkeys(clique_edges, 1.0) | non_clique_scores
        self.labels = brute_force.connected_components(self.nodes, self.scores)

        edges = [
            (*pair, "T1", "rule", score) for pair, score in non_clique_scores.items()
        ]
        members = [
            (node, min(clique), len(clique), "rule")
            for clique in cliques
            for node in clique
        ]
        self.graph = MatchGraph(
            create_small_df(spark, edges, EDGE_SCHEMA),
            create_small_df(spark, members, CLIQUE_SCHEMA),
        )
        self.clusters = create_small_df(spark, self.labels.items(), CLUSTER_SCHEMA)

    def pairs_within_clusters(self, num_pairs: int) -> list[tuple[str, str]]:
        pairs = combinations(sorted(self.nodes), 2)
        connected_pairs = [(a, b) for a, b in pairs if self.labels[a] == self.labels[b]]
        return self.rng.sample(connected_pairs, num_pairs)


@pytest.mark.parametrize("seed", [1, 2])
class BruteForceChecks:
    def test_bridges(self, spark, seed):
        sample = RandomGraph(spark, seed)
        bridges_df = find_bridge_edges(sample.graph, sample.clusters)
        expected = [
            (*pair, sample.labels[pair[0]], "T1", sample.scores[pair], *sides)
            for pair, sides in brute_force.find_bridges(sample.scores).items()
        ]
        assert expected
        assert_same_rows(bridges_df, expected)

    def test_shortest_paths(self, spark, seed):
        sample = RandomGraph(spark, seed)
        query_pairs = sample.pairs_within_clusters(60)
        paths_df = shortest_paths(
            create_small_df(spark, query_pairs * 2, PAIR_SCHEMA),
            sample.graph,
            sample.clusters,
        )
        expected_paths = [
            brute_force.smallest_shortest_path(*pair, sample.scores)
            for pair in query_pairs
        ]
        assert_same_rows(
            paths_df, [(p[0], p[-1], len(p) - 1, " > ".join(p)) for p in expected_paths]
        )

    def test_labels_within_two_hops(self, spark, seed):
        sample = RandomGraph(spark, seed)
        adjacency = brute_force.build_adjacency(sample.scores)
        expected = []
        for node in sample.nodes:
            distances = brute_force.distances_from(node, adjacency)
            label = min(other for other, hops in distances.items() if hops <= 2)
            expected.append((node, label, label != sample.labels[node]))
        assert_same_rows(
            propagate_labels(sample.clusters, sample.graph, max_hops=2), expected
        )


class TestClustersThatFitATask(BruteForceChecks):
    pass


NODE_IDS = st.sampled_from([*"abcdefgh", "", "é", "～", "\U0001f69a"])


@given(
    st.lists(
        st.lists(st.tuples(NODE_IDS, NODE_IDS), min_size=1, max_size=4),
        min_size=1,
        max_size=3,
    )
)
def test_label_partition_uses_min_node_id_in_code_point_order(batches):
    arrow_batches = (
        pa.record_batch(list(map(list, zip(*edges))), ["a", "b"]) for edges in batches
    )
    (labels,) = label_partition(arrow_batches, seed=0)
    edges = [edge for batch in batches for edge in batch]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(zip(*labels.to_pydict().values())) == expected


@given(
    st.lists(st.tuples(NODE_IDS, NODE_IDS), min_size=1), st.integers(0, 2), st.randoms()
)
def test_label_partition_is_deterministic_regardless_of_edge_order(edges, seed, rng):
    def compute_labels(ordered_edges):
        batches = (
            pa.record_batch([[src], [dst]], ["a", "b"]) for src, dst in ordered_edges
        )
        return next(label_partition(batches, seed))

    assert compute_labels(edges) == compute_labels(rng.sample(edges, len(edges)))


def _pair_key(row: dict) -> tuple[str, str]:
    return row["record_a"], row["record_b"]
