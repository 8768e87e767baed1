"""Queries that validate and profile source data and resolution outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.graph.edges import one_sided_tax_id_matches
from onefold.plans import data_tests
from onefold.plans.refresh import resolve
from onefold.quality import checks, profiles
from onefold.queries.runs import create_snapshot_run
from onefold.scratch import materialize
from onefold.session import run_concurrently
from onefold.sources.inputs import Inputs
from onefold.sources.store import TableStore
from onefold.vocabulary import DECISIONS


def run_data_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run and store the full resolution, then report the data test results for its tables."""
    tables = resolve(create_snapshot_run(spark, data_dir), TableStore(spark, output))
    return data_tests.run_data_tests(tables).report()


def check_unique_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record IDs duplicated by repeated merchant rows or multiple addresses."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return checks.check_unique_record_ids(
        inputs["merchants"], inputs["merchant_addresses"]
    )


def check_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized rows with a null record ID, which can never be matched."""
    null_key_rows = checks.check_not_null(
        create_snapshot_run(spark, data_dir).normalized, "record_id"
    )
    return null_key_rows.select(
        "source_system", "platform_sid", "name_norm", "ein_hash", "source_record_hash"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steward decisions with an unrecognized ``decision`` value."""
    decisions = Inputs.from_parquet(spark, data_dir)["steward_decisions"]
    return checks.check_accepted_values(decisions, "decision", DECISIONS)


def check_kept_separate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KEEP_SEPARATE pairs that still share a cluster through transitive matches."""
    run = create_snapshot_run(spark, data_dir)
    ledger, clusters = run_concurrently(
        lambda: materialize(run.ledger), lambda: run.clusters
    )
    return checks.check_kept_separate(ledger, clusters)


def check_tax_id_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records without a tax ID that transitively merge businesses with different tax IDs."""
    records, rules = create_snapshot_run(spark, data_dir).need("records", "rules")
    return checks.check_tax_id_bridges(one_sided_tax_id_matches(records, rules))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan addresses, records without an address, and invalid cross-references."""
    run = create_snapshot_run(spark, data_dir)
    merchants = run.inputs["merchants"]
    addresses = run.inputs["merchant_addresses"]
    record_keys = materialize(
        run.rows.select("record_id", "source_key", "platform_sid")
    )
    return checks.check_references(merchants, addresses, record_keys)


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that affect matching, per source system."""
    return profiles.profile_source_quality(create_snapshot_run(spark, data_dir).rows)


def hot_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dummy tax IDs, oversized blocks and shared addresses that generate excessive pairs."""
    return profiles.find_hot_match_keys(create_snapshot_run(spark, data_dir).rows)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records, tax IDs and names to help size a run."""
    return profiles.estimate_key_cardinality(
        Inputs.from_parquet(spark, data_dir)["merchants"]
    )


def approx_frequent_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent trailing tokens in names and streets."""
    return profiles.find_frequent_suffixes(create_snapshot_run(spark, data_dir).current)
