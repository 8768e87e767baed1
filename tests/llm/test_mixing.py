"""Tests for source mixing: per-source targets, exact sample counts and the sampling distribution."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from onefold.llm import queries
from onefold.llm.mixing import MixLayout, hypergeometric_sql, mix_sources, split_quotas
from onefold.session import create_small_df
from tests.llm.texts import (
    ODD_TEXTS,
    collect_by_id,
    make_edge_case_docs_df,
    generate_text,
    load_shared_table,
)
from tests.support import assert_same_rows, data_folder

SMALL_LAYOUT = MixLayout(block_words=16, shard_blocks=20, min_shards=2)


def make_source_docs_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, text string, source string")


def compute_redistributed_targets(sizes: dict, share: float = 1.5) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        per_weight = (share * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if uncapped[source] * per_weight > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * per_weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(rows_by_id: dict, texts: dict) -> None:
    assert {doc_id: row["size"] for doc_id, row in rows_by_id.items()} == {
        doc_id: len((text or "").encode().split()) for doc_id, text in texts.items()
    }
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows_by_id.values():
        source_sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_redistributed_targets(source_sizes)
    for row in rows_by_id.values():
        source = row["source"]
        assert row["source_size"] == source_sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert abs(sampled_words[source] - targets[source]) <= 0.5
        epochs = sampled_words[source] / max(source_sizes[source], 1)
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
        )


def test_shared_dataset_meets_targets_without_python_udfs(spark):
    mixed_df = queries.source_mix(spark, data_folder("sf0.01"))
    texts = {row["doc_id"]: row["text"] for row in load_shared_table("documents")}
    assert_meets_targets(collect_by_id(mixed_df), texts)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_edge_case_rows_meet_targets(spark):
    assert_meets_targets(
        collect_by_id(
            queries.build_standard_mix(make_edge_case_docs_df(spark)).taken()
        ),
        ODD_TEXTS,
    )


def test_shards_are_balanced_and_independent_of_input_partitioning(spark):
    rows = [
        (n, generate_text(n, n % 70), "hot" if n % 3 else f"s{n % 4}")
        for n in range(200)
    ]
    weights = {"hot": 2, "s0": 1, "s1": 1, "s2": 0.1}
    mix = mix_sources(
        make_source_docs_df(spark, rows),
        weights,
        share=0.5,
        max_epochs=1.5,
        layout=SMALL_LAYOUT,
    )
    pieces = mix.texts().collect()

    offsets_by_block = defaultdict(list)
    usage_counts = Counter()
    for piece in pieces:
        span = range(piece.first_word, piece.first_word + piece.n_words)
        assert (
            piece.text.split() == rows[piece.doc_id][1].split()[span.start : span.stop]
        )
        offsets_by_block[piece.shard, piece.position] += range(
            piece.offset, piece.offset + piece.n_words
        )
        usage_counts.update(
            (piece.source, piece.doc_id, word_index) for word_index in span
        )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_block.values()
    )
    shard_sizes = Counter(shard for shard, _ in offsets_by_block).values()
    assert len(shard_sizes) == 16 and max(shard_sizes) - min(shard_sizes) <= 1
    max_uses_by_source = {
        source: max(n for key, n in usage_counts.items() if key[0] == source)
        for source, *_ in usage_counts
    }
    assert max_uses_by_source == {"hot": 1, "s0": 2, "s1": 2, "s2": 1}

    repartitioned_mix = mix_sources(
        make_source_docs_df(spark, rows[::-1]).repartition(5),
        weights,
        0.5,
        1.5,
        SMALL_LAYOUT,
    )
    assert_same_rows(repartitioned_mix.pieces, mix.pieces)


def test_deep_quota_split_allocates_each_block_exactly_once(spark):
    quotas = {1: 1_000_000, 2: 777, 3: 1, 4: 40_000}
    quotas_df = create_small_df(spark, quotas.items(), "source_no long, blocks long")
    allocations = (
        split_quotas(quotas_df, MixLayout(shard_blocks=5_000))
        .orderBy("first")
        .collect()
    )
    allocated_by_source = Counter()
    shard_sizes = Counter()
    for row in allocations:
        assert row.first == allocated_by_source[row.source_no]
        allocated_by_source[row.source_no] += row.blocks
        shard_sizes[row.shard] += row.blocks
    assert allocated_by_source == quotas
    assert (
        len(shard_sizes) == 256
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    sum_of_squares = sum(
        (row.blocks - 40_000 / 256) ** 2 for row in allocations if row.source_no == 4
    )
    assert sum_of_squares / 256 == pytest.approx(
        40_000 / 256 * (1 - 40_000 / 1_040_778), rel=0.3
    )


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).selectExpr(
        hypergeometric_sql("7L", "20L", "15L", "id")
    )
    observed_counts = Counter(samples_df.toArrow().column(0).to_pylist())
    expected_pmf = {
        k: math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15)
        for k in range(2, 8)
    }
    assert {k: count / 20_000 for k, count in observed_counts.items()} == pytest.approx(
        expected_pmf, abs=0.01
    )
