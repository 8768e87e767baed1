"""Tests that rows with no possible match are filtered out before a large table is shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from onefold.graph.components import assign_clusters, attach_cluster_ids
from onefold.graph.edges import clique_members
from onefold.operators import joins, matching, slots, survivorship
from onefold.operators.current import get_excluded_rows
from onefold.scratch import materialize
from tests.support import assert_same_rows, count_shuffled_rows

NUM_ROWS = 20_000
NUM_LINKED_ROWS = 600
ROW_COUNT_LIMIT = NUM_ROWS // 5


@pytest.fixture
def records(spark, monkeypatch):
    """Yield synthetic records treated as a large table. The first few match in pairs."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(slots, "MAX_LISTED_SLOTS", 10)
    entity_id_expr = f"if(id < {NUM_LINKED_ROWS}, id - id % 2, id)"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield materialize(
        spark.range(NUM_ROWS).selectExpr(
            "concat('A:', id) AS record_id",
            "'A' AS source_system",
            "string(id) AS source_key",
            f"string(nullif({entity_id_expr}, id)) AS platform_sid",
            f"concat('SHOP', {entity_id_expr}) AS name_norm",
            f"md5(string({entity_id_expr})) AS ein_hash",
            "concat(id, ' HUB') AS street_norm",
            "'AYR' AS city_norm",
            "'08462' AS zip5",
        )
    )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def filter_linked_records(df):
    return df.where(f"int(source_key) < {NUM_LINKED_ROWS}")


def test_matching_shuffles_only_candidate_records(records):
    for pairs_df in (
        matching.find_block_pairs(records),
        matching.match_cross_reference(records),
    ):
        assert (
            count_shuffled_rows(pairs_df, "name_norm")
            + count_shuffled_rows(pairs_df, "name_norm_r")
            < ROW_COUNT_LIMIT
        )
        assert pairs_df.count() == NUM_LINKED_ROWS // 2
    members_df = clique_members(records)
    assert 0 < count_shuffled_rows(members_df, "clique") < ROW_COUNT_LIMIT
    assert members_df.count() == NUM_LINKED_ROWS


def test_saturated_key_filter_returns_exact_results(records):
    keys = joins.KeySet(records.where("source_key != '7'").select("record_id"))
    assert keys.keep(records, "record_id").count() == NUM_ROWS - 1
    assert_same_rows(keys.drop(records, "record_id").select("record_id"), [("A:7",)])


def test_stored_tables_use_zstd_compression(records, table_store):
    assert all(
        ".zstd." in path for path in table_store.replace("any", records).inputFiles()
    )


def test_survivorship_does_not_shuffle_singleton_clusters(records):
    members_df = assign_clusters(records, matching.find_tax_id_pairs(records))
    clusters_df = materialize(members_df.select("record_id", "cluster_id"))
    fields = ("legal_name", "address", "ein_hash")
    policies = [
        survivorship.SurvivorshipPolicy("v1", field, "PRIORITY", "SKIP_NULLS")
        for field in fields
    ]
    for input_df, select_values in (
        (members_df, lambda df: survivorship.select_golden_values(df, {})),
        (members_df, lambda df: survivorship.get_policy_winners(df, policies, {})),
        (
            attach_cluster_ids(records, clusters_df),
            lambda df: survivorship.select_values_by_policy(df, policies, {}),
        ),
    ):
        actual_df = select_values(input_df)
        assert (
            0
            < count_shuffled_rows(actual_df, "cluster_id")
            + count_shuffled_rows(actual_df, "name_norm")
            < ROW_COUNT_LIMIT
        )
        assert_same_rows(
            actual_df, select_values(records.join(clusters_df, "record_id"))
        )


def test_get_excluded_rows_shuffles_only_duplicate_and_null_keys(records):
    base_df = records.selectExpr(
        "source_system", "source_key", "name_norm", "1 AS last_modified_ts"
    )
    extra_df = base_df.where("source_key < 2").withColumn(
        "source_key", expr("nullif(source_key, '0')")
    )
    excluded_df = get_excluded_rows(base_df.union(extra_df), ["name_norm"])
    assert 0 < count_shuffled_rows(excluded_df, "name_norm") < ROW_COUNT_LIMIT
    expected = [(None, "MISSING_KEY", 1), ("1", "REPEATED", 1)]
    assert_same_rows(excluded_df.select("source_key", "reason", "copies"), expected)
