"""Data quality checks. Each returns its failing rows and passes when the result is empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from onefold.functions.cleaning import record_id
from onefold.operators.joins import (
    attach_records,
    symmetrize_pairs,
    join_summary,
    split_by_bloom_filter,
)
from onefold.operators.matching import PAIR
from onefold.operators.outputs import IS_ACTIVE
from onefold.sources.schemas import RECORD_KEY
from onefold.vocabulary import AUTO_MATCH, CONFLICT, KEEP_SEPARATE


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``occurrences``."""
    key_counts = (
        df.dropna(subset=columns).groupBy(*columns).agg(expr("count(*) AS occurrences"))
    )
    return key_counts.where("occurrences > 1")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.where(isnull(column))


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return rows where ``column`` is non-null and does not exactly match any of ``values``."""
    return df.where(~col(column).isin(*values))


def check_no_conflict_auto_match(evidence: DataFrame) -> DataFrame:
    """Return auto-matched pairs with conflicting tax IDs."""
    violations = evidence.where(f"ein_status = '{CONFLICT}' AND band = '{AUTO_MATCH}'")
    return violations.selectExpr(*PAIR, "ein_status", "band", "weighted_score")


def check_kept_separate(ledger: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return KEEP_SEPARATE pairs that still share a cluster through transitive matches."""
    separate_pairs = ledger.where(f"decision = '{KEEP_SEPARATE}'")
    filtered_clusters, _ = split_by_bloom_filter(
        clusters, "record_id", symmetrize_pairs(separate_pairs).select("record_id")
    )
    pairs_with_clusters = attach_records(separate_pairs, filtered_clusters)
    return pairs_with_clusters.where("cluster_id_l = cluster_id_r").selectExpr(
        *PAIR, "cluster_id_l AS cluster_a", "cluster_id_r AS cluster_b"
    )


def check_tax_id_bridges(banded_pairs: DataFrame) -> DataFrame:
    """Return records without a tax ID whose auto-matches span multiple distinct tax IDs.

    Conflicting tax IDs never match directly, but these bridge records merge them transitively.
    """
    return (
        banded_pairs.where(
            f"band = '{AUTO_MATCH}' AND (ein_hash_l IS NULL) != (ein_hash_r IS NULL)"
        )
        .groupBy(expr("if(ein_hash_l IS NULL, record_id_l, record_id_r) AS record_id"))
        .agg(
            expr("count(DISTINCT coalesce(ein_hash_l, ein_hash_r)) AS tax_ids"),
            expr("count(*) AS partners"),
            expr("min(weighted_score) AS weakest_score"),
        )
        .where("tax_ids > 1")
    )


def check_one_active_mapping(crosswalk: DataFrame) -> DataFrame:
    """Return source records with more than one active crosswalk row."""
    active_counts = (
        crosswalk.where(IS_ACTIVE)
        .groupBy(*RECORD_KEY)
        .agg(expr("count(*) AS active_count"))
    )
    return active_counts.where("active_count > 1")


def check_unique_record_ids(merchants: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return record IDs that would be duplicated in the address join, without running the join."""
    occurrences_expr = "merchant_rows * greatest(address_rows, 1) AS occurrences"
    counts = _count_rows_per_record(merchants, addresses)
    counts = counts.selectExpr(
        "record_id", occurrences_expr, "merchant_rows", "address_rows"
    )
    return counts.where("occurrences > 1")


def check_references(
    merchants: DataFrame, addresses: DataFrame, records: DataFrame
) -> DataFrame:
    """Return orphan addresses, records without an address, and invalid cross-references."""
    address_problem_expr = (
        "if(merchant_rows = 0, 'ORPHAN_ADDRESS', 'NO_ADDRESS') AS problem"
    )
    unmatched = _count_rows_per_record(merchants, addresses).where(
        "merchant_rows = 0 OR address_rows = 0"
    )

    source_key_counts = records.groupBy(expr("source_key AS platform_sid")).count()
    reference_problems_expr = """explode(array_compact(array(
        if(own, 'SELF_REFERENCE', NULL),
        if(NOT own AND targets = 0, 'DANGLING_REFERENCE', NULL),
        if(targets > 1, 'AMBIGUOUS_REFERENCE', NULL)))) AS problem"""
    invalid_references = (
        join_summary(
            records.where("platform_sid IS NOT NULL"),
            source_key_counts,
            "platform_sid",
            "left",
        )
        .selectExpr("record_id", "count", "platform_sid = source_key AS own")
        .selectExpr("*", "ifnull(count, 0) - int(own) AS targets")
        .selectExpr("record_id", reference_problems_expr, "targets")
    )
    return invalid_references.union(
        unmatched.selectExpr("record_id", address_problem_expr, "NULL")
    )


def _count_rows_per_record(merchants: DataFrame, addresses: DataFrame) -> DataFrame:
    rows = merchants.selectExpr(*RECORD_KEY, "true AS is_merchant").union(
        addresses.selectExpr(*RECORD_KEY, "false")
    )
    return (
        rows.where("source_key IS NOT NULL")
        .groupBy(record_id().alias("record_id"))
        .agg(
            expr("count_if(is_merchant) AS merchant_rows"),
            expr("count_if(NOT is_merchant) AS address_rows"),
        )
    )
