"""Tests that shuffle, sort and write volumes stay small and scale linearly with input size."""

from __future__ import annotations

import math

import pytest

from onefold.operators import joins, ordering, outputs, survivorship
from onefold.operators.current import get_current_rows
from onefold.plans.resolution import Resolution
from onefold.queries.runs import FOLLOW_UP_TIME, SNAPSHOT_TIME, create_follow_up_run
from onefold.scratch import materialize
from onefold.sources.schemas import TABLE_SCHEMAS
from tests.support import assert_same_rows, shuffled_columns, count_shuffled_rows

NUM_ROWS = 2_000
NUM_PAIRED_ROWS = 600
NUM_CHANGED_ROWS = 150


@pytest.fixture
def large(spark, monkeypatch):
    """Lower the broadcast thresholds so a few thousand rows are treated as a large table."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_change_row(change_id: int) -> tuple:
    values = {
        "change_id": change_id,
        "op": "UPSERT" if change_id % 2 else "DELETE",
        "source_system": "A",
        "source_key": str(change_id),
        "last_modified_ts": FOLLOW_UP_TIME,
        "received_ts": FOLLOW_UP_TIME,
    }
    return tuple(values.get(name) for name in TABLE_SCHEMAS["merchant_changes"])


@pytest.fixture
def run(large, make_inputs) -> Resolution:
    """Build a run on synthetic data where the first records share names and tax IDs in pairs."""
    shop_ids = [n - n % 2 if n < NUM_PAIRED_ROWS else n for n in range(NUM_ROWS)]
    inputs = make_inputs(
        merchants=[
            ("A", str(n), f"Shop{shop_id}", f"5{shop_id:08}")
            for n, shop_id in enumerate(shop_ids)
        ],
        merchant_addresses=[
            ("A", str(n), "9 Hub", "Ayr", "NJ", 8462) for n in range(NUM_ROWS)
        ],
        merchant_changes=[make_change_row(n) for n in range(NUM_CHANGED_ROWS)],
    )
    return Resolution(inputs, SNAPSHOT_TIME)


def test_follow_up_run_does_not_rewrite_unchanged_records(spark, run):
    follow_up = create_follow_up_run(run)
    new_files = set(follow_up.records.inputFiles()) - set(run.records.inputFiles())
    assert spark.read.parquet(*new_files).count() < 2 * NUM_CHANGED_ROWS
    assert_same_rows(
        follow_up.records, follow_up.current.select(follow_up.records.columns)
    )


def test_evidence_shuffles_hashes_as_binary_and_returns_strings(run):
    hashes_df = run.evidence.select("ein_hash_l", "ein_hash_r")
    columns = shuffled_columns(hashes_df)
    assert "ein_hash:binary" in columns and "ein_hash:string" not in columns
    duplicates_df = run.records.where(
        f"int(source_key) < {NUM_PAIRED_ROWS} AND int(source_key) % 2 = 1"
    )
    assert_same_rows(
        hashes_df, duplicates_df.selectExpr("ein_hash AS one", "ein_hash AS other")
    )


def test_shuffled_rows_scale_linearly_with_skewed_block_size(spark, large, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    shuffled_counts = []
    for size in (400, 800):
        block_df = spark.range(size).selectExpr("id AS record_id", "id div 1000 AS key")
        pair_count_df = joins.Blocks(block_df, ["key"]).pairs().groupBy().count()
        shuffled_counts.append(count_shuffled_rows(pair_count_df, "record_id"))
        assert_same_rows(pair_count_df, [(math.comb(size, 2),)])
    assert shuffled_counts[1] == 2 * shuffled_counts[0] > 0


def test_cluster_assignment_does_not_shuffle_root_records(run):
    members_df = run.members
    assert (
        NUM_PAIRED_ROWS // 2
        <= count_shuffled_rows(members_df, "name_norm")
        < NUM_PAIRED_ROWS * 3 // 4
    )
    sizes_df = members_df.where("NOT is_alone").groupBy("cluster_id").count()
    assert sizes_df.where("count = 2").count() == NUM_PAIRED_ROWS // 2
    assert members_df.count() == NUM_ROWS


def test_policy_comparison_shuffles_address_as_single_string(run):
    members_df = run.records.selectExpr("*", "source_system AS cluster_id")
    policy = survivorship.SurvivorshipPolicy("v1", "address", "RECENCY", "SKIP_NULLS")
    winners_df = survivorship.get_policy_winners(members_df, [policy], {})
    columns = shuffled_columns(winners_df)
    assert "value:string" in columns and "street_norm" not in columns
    assert_same_rows(winners_df, [("A", *policy, "9 HUB|AYR|08462", "A:0")])


def test_source_rows_are_not_sorted_before_shuffle(run, capsys):
    run.rows.explain()
    post_shuffle, exchange, pre_shuffle = capsys.readouterr().out.partition("Exchange")
    assert exchange and post_shuffle.count("Sort [") == 1 and "Sort" not in pre_shuffle
    assert (
        run.rows.where("merchant_name IS NOT NULL AND city = 'Ayr'").count() == NUM_ROWS
    )


def test_hot_key_is_deduplicated_before_shuffle(large, make_inputs):
    unique_rows = [("A", str(n), "Shop") for n in range(NUM_ROWS)]
    hot_key_rows = [("B", "1", f"Inn {n:05}") for n in range(5 * NUM_ROWS)]
    inputs = make_inputs(
        merchants=unique_rows + hot_key_rows, merchant_addresses=[("B", "1", "9 Hub")]
    )
    current_df = get_current_rows(*inputs.open("merchants", "merchant_addresses"))
    assert count_shuffled_rows(current_df, "record_id") < NUM_ROWS + 10
    actual_df = current_df.select(
        "source_system", "source_key", "merchant_name", "address_1"
    )
    assert_same_rows(
        actual_df,
        [(*row, None) for row in unique_rows] + [(*hot_key_rows[-1], "9 Hub")],
    )


def test_survivorship_and_key_generation_shuffle_hashes_as_binary(run, monkeypatch):
    captured_columns = []

    def materialize_spy(df):
        captured_columns.append(shuffled_columns(df))
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    assert_same_rows(
        run.dimension.select("ein_hash"), run.records.select("ein_hash").distinct()
    )
    (columns,) = captured_columns
    assert "ein_hash:binary" in columns
    assert "ein_hash:string" not in columns and "members:" not in columns


def test_crosswalk_joins_only_non_root_records(run):
    crosswalk_df = run.crosswalk
    assert count_shuffled_rows(crosswalk_df, "cluster_id") < NUM_PAIRED_ROWS * 3 // 2
    assert_same_rows(
        crosswalk_df, outputs.crosswalk(run.golden, run.assignments, run.run_date)
    )
