"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from onefold.llm import jaccard_join as join
from onefold.llm import queries, voronoi
from onefold.llm.seed_regions import assign_seed_regions
from onefold.llm.words import shingle_sets
from onefold.session import create_small_df
from tests.llm.texts import (
    ODD_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_docs_df,
    generate_text,
    load_shared_texts,
)
from tests.support import assert_same_rows, data_folder


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def all_pairs_join(texts: dict, width: int = 5, percent: int = 80) -> list[tuple]:
    doc_shingles = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    degrees = dict.fromkeys(doc_shingles, 0)
    components = {doc_id: {doc_id} for doc_id in doc_shingles}
    for left, right in combinations(doc_shingles, 2):
        overlap = len(doc_shingles[left] & doc_shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(doc_shingles[left]) + len(doc_shingles[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(doc_shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in doc_shingles
    ]


def make_near_duplicate_chain(count: int) -> list[str]:
    """Return sliding-window texts where neighbours are near-duplicates but the ends do not overlap."""
    words = generate_text(5, 60 + count).split()
    return [" ".join(words[start : start + 60]) for start in range(count)]


def make_skewed_texts() -> dict[int, str]:
    base_text = generate_text(6, 90)
    footer = generate_text(7, 50)
    near_duplicates = [
        replace_random_words(base_text, seed % 4, seed) for seed in range(150)
    ]
    boilerplate_texts = [
        f"{generate_text(seed, seed % 12)} {footer}" for seed in range(100, 160)
    ]
    return dict(
        enumerate(
            [
                *make_near_duplicate_chain(150),
                *near_duplicates,
                *boilerplate_texts,
                *[base_text] * 40,
            ]
        )
    )


def test_shared_dataset_matches_all_pairs_join(spark):
    result_df = queries.near_duplicates(spark, data_folder("sf0.01"))
    assert_same_rows(result_df, all_pairs_join(load_shared_texts()))


def test_splitting_oversized_regions_does_not_drop_or_duplicate_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(join, "TASK_LOAD", 40 * join.MEMBER_OVERHEAD)
    monkeypatch.setattr(voronoi, "LEAF_MEMBERS", 4)
    texts = make_skewed_texts()
    result_df = join.jaccard_join(documents(spark, texts).repartition(3))
    assert_same_rows(result_df, all_pairs_join(texts))


def test_large_near_duplicate_cluster_is_joined_without_pairwise_comparison(spark):
    base_text = generate_text(6, 60)
    cluster_size = 100_000
    docs_df = spark.range(cluster_size).selectExpr(
        "id AS doc_id", f"'{base_text} ' || id AS text"
    )
    outlier_texts = {
        -1: f"{generate_text(9, 12)} {base_text}",
        -2: f"{generate_text(9, 30)} {base_text}",
    }
    result_df = join.jaccard_join(docs_df.union(documents(spark, outlier_texts)))
    counts_df = result_df.groupBy("component_id", "n_links").count()
    assert_same_rows(counts_df, [(-1, cluster_size, cluster_size + 1), (-2, 0, 1)])


@pytest.mark.parametrize("percent", [40, 70, 80, 90, 100])
def test_single_region_join_is_exact_at_any_threshold(percent, monkeypatch):
    monkeypatch.setattr(voronoi, "_STEP_ENTRIES", 2_000)
    texts = dict(enumerate(dict.fromkeys(make_skewed_texts().values())))
    region_batch = pa.record_batch(
        {
            "region": [0] * len(texts),
            "doc_id": list(texts),
            "copies": [1] * len(texts),
            "marks": pa.array([[]] * len(texts), pa.list_(pa.int64())),
            "shingles": shingle_sets(pa.array(texts.values()), 3).pack(),
        }
    )
    (result_batch,) = voronoi.join_regions([region_batch], percent)
    expected = [
        (doc_id, component_id, n_links)
        for doc_id, _, component_id, n_links in all_pairs_join(texts, 3, percent)
        if n_links
    ]
    assert_same_rows(pa.table(result_batch), expected)


def test_cell_assignment_replicates_only_sets_near_boundaries():
    doc_shingles = shingle_sets(pa.array(make_near_duplicate_chain(400)), 5)
    _, membership = voronoi.assign_cells(
        doc_shingles, doc_shingles.take(np.arange(25, 400, 50)), percent=80
    )
    assert membership.sum() < 1.5 * len(doc_shingles)
    assert membership.sum(axis=0).max() < len(doc_shingles) / 4


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    words = generate_text(8, 9).split()
    boundary_texts = {
        20: " ".join(words),
        21: " ".join(words[:8]),
        22: " ".join(words[:7]),
    }
    docs_df = make_edge_case_docs_df(spark).unionByName(
        documents(spark, boundary_texts), True
    )
    expected = all_pairs_join(ODD_TEXTS | boundary_texts)
    assert {(21, 4, 20, 1), (22, 3, 22, 0), (1, 0, 1, 0), (4, 1, 3, 1)} <= set(expected)
    assert_same_rows(join.jaccard_join(docs_df), expected)


def test_near_duplicate_cluster_is_assigned_to_one_seed_region(spark):
    base_text = generate_text(6, 200)
    texts = {seed: replace_random_words(base_text, 3, seed) for seed in range(300)}
    docs_df = documents(spark, texts).select("doc_id", "text")
    shingle_counts = [(doc_id, len(shingles(text))) for doc_id, text in texts.items()]
    shingle_counts_df = create_small_df(
        spark, shingle_counts, "doc_id long, n_shingles long"
    )
    region_sizes_df = (
        assign_seed_regions(docs_df, shingle_counts_df, width=5, percent=80)
        .groupBy("seed")
        .count()
    )
    assert_same_rows(region_sizes_df.select("count"), [(len(texts),)])
