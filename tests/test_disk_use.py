"""Tests that jobs shuffle only the rows and columns they need and clean up shuffle files."""

from __future__ import annotations

import os
import time
from functools import partial

import pytest

from onefold import MatchRules, Thresholds, Weights, scratch
from onefold.graph import components, reports
from onefold.graph.edges import MatchGraph
from onefold.operators import golden_keys, joins
from onefold.operators.current import get_current_rows
from onefold.operators.review import with_effective_decision
from onefold.operators.screening import with_letter_sets
from onefold.quality.checks import check_kept_separate
from onefold.queries import changes
from tests.support import assert_same_rows, count_shuffled_rows

NUM_ROWS = 20_000
NUM_AFFECTED_ROWS = 600
ROW_COUNT_LIMIT = NUM_ROWS // 5


@pytest.fixture
def ids(spark, monkeypatch):
    """Yield synthetic ids, with broadcast limits lowered so they act as a large table."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.range(NUM_ROWS).selectExpr("id", "concat('A:', id) AS record_id")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def list_shuffle_files(spark) -> set[str]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    listings = (
        listing
        for folder in disk_manager.localDirs()
        for listing in os.walk(folder.getPath())
    )
    return {
        name
        for _, _, names in listings
        for name in names
        if name.startswith("shuffle_")
    }


def test_materializing_or_writing_cleans_up_shuffle_files(spark, ids, table_store):
    counts_df = ids.groupBy("record_id").count()
    initial_files = list_shuffle_files(spark)
    write_table = partial(table_store.replace, "any")
    for materialize in (scratch.materialize, scratch.materialize_as_table, write_table):
        assert len(materialize(counts_df).toArrow()) == NUM_ROWS
        deadline = time.monotonic() + 10
        while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files(spark) - initial_files
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_CONF, None) is None


def track_checkpointed_columns(spark, monkeypatch) -> set[str]:
    """Return a set that accumulates the column names of all subsequent checkpoints."""
    columns = set()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return columns


def make_clusters(ids, num_paired: int):
    """Cluster the first ``num_paired`` ids in pairs and leave the rest as singletons."""
    leader_expr = f"if(id < {num_paired}, id - id % 2, id)"
    return ids.selectExpr("record_id", f"concat('A:', {leader_expr}) AS cluster_id")


def test_reading_patched_table_does_not_shuffle_unchanged_rows(ids, table_store):
    updates_df = ids.where(f"id BETWEEN 1 AND {NUM_AFFECTED_ROWS}").selectExpr(
        "id", "'new' AS record_id"
    )
    with table_store.update() as transaction:
        transaction.replace("any", ids)
        transaction.merge("any", updates_df, ["id"])
        transaction.merge("any", updates_df, ["id"], ids.where("id = 0"))
    result_df = table_store.read("any")
    assert count_shuffled_rows(result_df, "record_id") < ROW_COUNT_LIMIT
    assert_same_rows(
        result_df, ids.where(f"id > {NUM_AFFECTED_ROWS}").union(updates_df)
    )


def test_flags_singleton_cluster_members(ids):
    singletons_df = components.flag_singletons(
        make_clusters(ids, NUM_AFFECTED_ROWS)
    ).where("is_alone")
    count, min_id = singletons_df.selectExpr(
        "count(*)", "min(int(substr(record_id, 3)))"
    ).first()
    assert count > NUM_ROWS - ROW_COUNT_LIMIT and min_id >= NUM_AFFECTED_ROWS


def test_blocking_join_excludes_tax_id_hashes(ids, monkeypatch):
    records_df = ids.where("id < 4").selectExpr(
        "record_id",
        "string(id) AS source_key",
        "string(NULL) AS platform_sid",
        "'SHOP' AS name_norm",
        "if(id > 0, sha2(record_id, 256), NULL) AS ein_hash",
        "'9 HUB' AS street_norm",
        "'AYR' AS city_norm",
        "'08462' AS zip5",
    )
    max_hash_lengths = []
    original_pairs = joins.Blocks.pairs

    def pairs_spy(blocks):
        max_hash_lengths.append(
            blocks.records.selectExpr("max(length(ein_hash))").first()[0]
        )
        return original_pairs(blocks)

    monkeypatch.setattr(joins.Blocks, "pairs", pairs_spy)
    rules = MatchRules("v1", Weights(0.45, 0.30, 0.15, 0.10), Thresholds(0.9, 0.7))
    edges_df = MatchGraph.build(records_df, None, rules).edges.select(
        "record_a", "record_b"
    )
    assert_same_rows(edges_df, [("A:0", "A:1"), ("A:0", "A:2"), ("A:0", "A:3")])
    assert max_hash_lengths == [0]


def test_source_system_and_key_are_derived_from_record_id_not_shuffled(make_inputs):
    merchants = [
        ("A", "B:1", "Shop"),
        ("A:B", "1", "Shop"),
        ("Ä", "", "Inn"),
        ("", "2", "Bar"),
    ]
    current_df = get_current_rows(
        *make_inputs(merchants=merchants).open("merchants", "merchant_addresses")
    )
    result_df = current_df.select("source_system", "source_key", "merchant_name")
    assert_same_rows(result_df, merchants[1:])
    assert (
        "source_key, source_key#"
        not in current_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_onboarding_does_not_checkpoint_name_or_place_columns(
    spark, scenario, monkeypatch
):
    columns = track_checkpointed_columns(spark, monkeypatch)
    changes.onboard_new_source(spark, scenario).collect()
    assert columns and not columns & {"merchant_name", "name_norm", "place"}


def test_keep_separate_check_shuffles_only_records_with_decisions(ids):
    decisions_df = ids.where(f"id < {NUM_AFFECTED_ROWS}").selectExpr(
        "record_id AS record_a",
        "concat('A:', id + 1) AS record_b",
        "'KEEP_SEPARATE' AS decision",
    )
    violations_df = check_kept_separate(
        decisions_df, make_clusters(ids, NUM_AFFECTED_ROWS)
    )
    assert (
        count_shuffled_rows(violations_df, "record_id_l")
        + count_shuffled_rows(violations_df, "record_id_r")
        < ROW_COUNT_LIMIT
    )
    assert violations_df.count() == NUM_AFFECTED_ROWS // 2


def test_merge_detection_skips_unchanged_golden_keys(ids):
    key_assignments = (
        make_clusters(ids, num_paired).toDF("record_id", "golden_key")
        for num_paired in (0, NUM_AFFECTED_ROWS)
    )
    events_df = golden_keys.detect_merges_and_splits(*key_assignments)
    assert count_shuffled_rows(events_df, "records") < ROW_COUNT_LIMIT
    counts_df = events_df.groupBy("event", "old_key_retired").count()
    assert_same_rows(
        counts_df,
        [("MERGE", retired, NUM_AFFECTED_ROWS // 2) for retired in (True, False)],
    )


def test_counting_block_sizes_scans_records_once(spark, ids):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    records_df = make_clusters(ids, NUM_AFFECTED_ROWS).coalesce(1)
    joins.Blocks(
        records_df.mapInArrow(count_rows, records_df.schema), ["cluster_id"]
    ).members()
    assert rows_read.value == NUM_ROWS


def test_block_self_join_shuffles_each_record_once(ids):
    blocks = joins.Blocks(
        make_clusters(ids, NUM_ROWS), ["cluster_id"], "record_id != cluster_id"
    )
    pairs_df = blocks.pairs().select("record_a", "record_b")
    assert count_shuffled_rows(pairs_df, "record_id") == NUM_ROWS
    assert pairs_df.count() == NUM_ROWS // 2


def make_skewed_blocks(ids, monkeypatch):
    """Put the first ten ids in one oversized block and the rest in blocks of two."""
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    return ids.selectExpr("*", "string(if(id < 10, 0, id div 2)) AS zip5")


def test_skewed_block_does_not_double_shuffle_of_other_blocks(ids, monkeypatch):
    blocks = joins.Blocks(make_skewed_blocks(ids, monkeypatch), ["zip5"])
    for pairs_df in (blocks.pairs(), blocks.pairs_across("id")):
        result_df = pairs_df.select("record_a", "record_b")
        assert count_shuffled_rows(result_df, "record_id") < NUM_ROWS + 100
        assert (
            result_df.count()
            == result_df.distinct().count()
            == 45 + (NUM_ROWS - 10) // 2
        )


def test_only_skewed_blocks_are_copied_for_screening(ids, monkeypatch):
    records_df = make_skewed_blocks(
        ids.where(f"id < {NUM_AFFECTED_ROWS}"), monkeypatch
    ).selectExpr(
        "record_id",
        "string(id) AS source_key",
        "string(NULL) AS platform_sid",
        "'SHOP' AS name_norm",
        "concat('9 HARBOUR ROAD UNIT ', id) AS street_norm",
        "string(NULL) AS ein_hash",
        "'AYR' AS city_norm",
        "zip5",
    )
    copied_row_counts = []

    def with_letter_sets_spy(df):
        copied_row_counts.append(df.count())
        return with_letter_sets(df)

    monkeypatch.setattr("onefold.graph.edges.with_letter_sets", with_letter_sets_spy)
    rules = MatchRules("v1", Weights(0.45, 0.30, 0.15, 0.10), Thresholds(0.9, 0.7))
    assert (
        MatchGraph.build(records_df, None, rules).edges.count()
        == 45 + (NUM_AFFECTED_ROWS - 10) // 2
    )
    assert copied_row_counts == [10]


def test_decision_lookup_does_not_shuffle_undecided_pairs(ids):
    cases_df = ids.selectExpr("id", "record_id AS record_a", "'B:1' AS record_b")
    decisions_df = ids.where(f"id < {NUM_AFFECTED_ROWS}").selectExpr(
        "record_id || '__B:1' AS case_id",
        "'MERGE' AS decision",
        "'steward' AS decided_by",
        "DATE '2025-01-01' AS decided_at",
    )
    result_df = with_effective_decision(cases_df, decisions_df)
    assert count_shuffled_rows(result_df, "id") < ROW_COUNT_LIMIT
    expected = [("MERGE", NUM_AFFECTED_ROWS), (None, NUM_ROWS - NUM_AFFECTED_ROWS)]
    assert_same_rows(result_df.groupBy("decision").count(), expected)


def test_compare_clusterings_does_not_shuffle_unchanged_clusters(ids):
    singletons_df = make_clusters(ids, 0)
    paired_df = make_clusters(ids, NUM_AFFECTED_ROWS)
    for before_df, after_df, outcome in (
        (singletons_df, paired_df, "JOINED"),
        (paired_df, singletons_df, "SPLIT"),
    ):
        result_df = reports.compare_clusterings(before_df, after_df)
        assert count_shuffled_rows(result_df, "record_id") < ROW_COUNT_LIMIT
        expected = [
            (outcome, NUM_AFFECTED_ROWS),
            ("UNCHANGED", NUM_ROWS - NUM_AFFECTED_ROWS),
        ]
        assert_same_rows(result_df.groupBy("outcome").count(), expected)
