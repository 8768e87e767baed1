"""Scalability tests for large, skewed data: join tiling, linear edge counts and query plans."""

from __future__ import annotations

import math
import re
import tempfile

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from onefold import MatchRules, Thresholds, Weights, scratch
from onefold.graph.components import connected_components
from onefold.graph.edges import (
    MatchGraph,
    spanning_edges_from_evidence,
    one_sided_tax_id_matches,
    spanning_edges,
)
from onefold.operators import joins, matching
from onefold.queries import ingest, stewardship
from onefold.tuning.histogram import build_candidate_histogram
from tests.support import assert_same_rows

RULES = MatchRules("v1", Weights(0.45, 0.30, 0.15, 0.10), Thresholds(0.9, 0.7))
SKEWED_GROUP_SIZE = 60_000


@pytest.fixture(scope="module")
def crowded(spark):
    """Build three equal skewed groups: a shared tax ID, duplicates, and references to one record.

    Enumerating the pairs within these groups would produce billions of rows.
    """
    records_df = spark.range(3 * SKEWED_GROUP_SIZE).selectExpr(
        "concat('A:', id) AS record_id",
        "'A' AS source_system",
        "string(id) AS source_key",
        "if(id % 3 = 2, '2', NULL) AS platform_sid",
        "if(id % 3 = 1, if(id = 1, 'HOUSE ACCOUNTS', 'HOUSE ACCOUNT'), string(id)) AS name_norm",
        "if(id % 3 = 0, 'junk', NULL) AS ein_hash",
        "'9 HUB' AS street_norm",
        "'AYR' AS city_norm",
        "'08462' AS zip5",
    )
    return scratch.materialize(records_df)


def test_skewed_groups_are_clustered_with_linear_edge_count(crowded, make_inputs):
    edges_df = scratch.materialize(
        spanning_edges(crowded, make_inputs()["steward_decisions"], RULES)
    )
    assert edges_df.count() < 3 * SKEWED_GROUP_SIZE
    sizes_df = connected_components(crowded, edges_df).groupBy("cluster_id").count()
    assert_same_rows(
        sizes_df,
        [
            ("A:0", SKEWED_GROUP_SIZE),
            ("A:1", SKEWED_GROUP_SIZE),
            ("A:100001", SKEWED_GROUP_SIZE),
        ],
    )


def test_full_refresh_builds_spanning_edges_without_reading_group_pairs(spark, crowded):
    evidence_df = spark.range(5 * SKEWED_GROUP_SIZE).selectExpr(
        "'A:0' AS record_a",
        "'A:3' AS record_b",
        "'T1' AS tier",
        "if(id % 2 = 0, 'hashed_ein', 'name_street_zip') AS rule",
        "1D AS weighted_score",
        "'AUTO_MATCH' AS band",
    )
    assert spanning_edges_from_evidence(evidence_df, crowded, RULES).count() == (
        SKEWED_GROUP_SIZE - 1
    ) + (SKEWED_GROUP_SIZE - 2)


def test_tax_id_checks_filter_pairs_before_scoring_udf(crowded, capsys):
    conflicts_df = matching.find_conflicting_pairs(crowded, RULES.weights)
    for scored_df in (conflicts_df, one_sided_tax_id_matches(crowded, RULES)):
        scored_df.explain()
        _, _, udf_input_plan = capsys.readouterr().out.partition("ArrowEvalPython")
        assert re.search(r"(Filter|Join).*ein_hash", udf_input_plan)
        assert scored_df.count() == 0


def test_exact_duplicates_are_not_compared_pairwise(crowded):
    assert matching.fuzzy_pairs(crowded, RULES.weights).count() == SKEWED_GROUP_SIZE - 1
    assert MatchGraph.build(crowded, None, RULES).edges.count() == 2 * (
        SKEWED_GROUP_SIZE - 1
    )


def test_candidate_histogram_compares_duplicate_groups_once(crowded):
    name_expr = "if(ein_hash IS NULL, 'HOUSE ACCOUNT', 'HOUSE ACCOUNTS')"
    xref_expr = "if(source_key = '3', '2', platform_sid)"
    records_df = crowded.withColumns(
        {"name_norm": expr(name_expr), "platform_sid": expr(xref_expr)}
    )
    tiers_df = (
        build_candidate_histogram(records_df, RULES.weights)
        .groupBy("tier")
        .sum("pairs")
    )
    exact_count = (
        math.comb(SKEWED_GROUP_SIZE, 2) + math.comb(2 * SKEWED_GROUP_SIZE, 2) + 1
    )
    assert_same_rows(
        tiers_df,
        [
            ("T1", exact_count),
            ("T2", math.comb(3 * SKEWED_GROUP_SIZE, 2) - exact_count),
        ],
    )


def test_skewed_block_pairs_are_distributed_across_partitions(spark):
    block_df = spark.range(4_000).selectExpr("string(id) AS record_id", "'same' AS key")
    pairs_df = joins.Blocks(scratch.materialize(block_df), ["key"]).pairs()
    partition_counts_df = pairs_df.groupBy(spark_partition_id()).count()
    sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(sizes) == 4_000 * 3_999 // 2
    assert max(sizes) < sum(sizes) / 3


@pytest.mark.parametrize("query", [stewardship.audit_sample])
def test_window_group_limit_is_applied_before_shuffle(spark, scenario, capsys, query):
    query(spark, scenario).explain()
    assert re.search("WindowGroupLimit.*Partial", capsys.readouterr().out)


def test_scans_prune_unused_columns(spark, scenario, capsys):
    ingest.hash_tax_ids(spark, scenario).explain("formatted")
    assert (
        "struct<source_system:string,source_key:string,tax_id:string>"
        in capsys.readouterr().out
    )


def test_scratch_path_uses_configured_directory(spark):
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, tempfile.gettempdir())
    assert configured_dir in scratch.new_scratch_path(spark, "any")


def test_spark_cluster_without_shared_directory_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.setting")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_folder(spark)
