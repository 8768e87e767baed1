"""Queries that load, stage and normalize source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.operators import normalize, staging
from onefold.operators.frames import union_by_name
from onefold.plans import loading
from onefold.plans.refresh import write_records
from onefold.queries.runs import create_snapshot_run
from onefold.sources.extracts import CELL_COLUMNS, FEEDS, LINE_KEY
from onefold.sources.inputs import Inputs
from onefold.sources.schemas import RECORD_KEY
from onefold.sources.store import Release, TableStore


def load_extract_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load landed extract files, mapping columns by header, and return typed rows for all feeds."""
    release = _load_extracts(spark, data_dir, output)
    feed_dfs = [
        release.read(loading.extract_table(feed)).selectExpr("*", f"'{feed}' AS feed")
        for feed in FEEDS
    ]
    return union_by_name(*feed_dfs).select(*LINE_KEY, "feed", *CELL_COLUMNS)


def quarantine_extract_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load landed extract files and return the quarantined lines with their rejection reasons."""
    return _load_extracts(spark, data_dir, output).read(loading.QUARANTINE_TABLE)


def stage_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five merchant columns used by downstream stages, keeping every row."""
    return staging.stage_records(Inputs.from_parquet(spark, data_dir)["merchants"])


def stage_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every address row, restoring leading zeros in ZIP codes."""
    return staging.stage_addresses(
        Inputs.from_parquet(spark, data_dir)["merchant_addresses"]
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each merchant name and split off its legal suffix."""
    names = normalize.split_legal_suffix(
        normalize.clean_names(stage_merchants(spark, data_dir))
    )
    return names.select(*RECORD_KEY, "merchant_name", "name_norm", "suffix")


def hash_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each row's tax ID and hash the valid ones."""
    tax_ids = normalize.hash_identifier(
        normalize.validate_identifier(stage_merchants(spark, data_dir))
    )
    return tax_ids.select(*RECORD_KEY, "ein_valid", "ein_hash")


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each address and build its single-line search text."""
    addresses = normalize.normalize_address(stage_addresses(spark, data_dir))
    return normalize.build_search_text(addresses).select(
        *RECORD_KEY, "street_norm", "city_norm", "zip5", "search_text"
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every merchant row joined to its addresses, normalized and fingerprinted."""
    return create_snapshot_run(spark, data_dir).normalized


def current_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one normalized row per record, separating out null-key and superseded rows."""
    store = TableStore(spark, output)
    with store.update() as draft:
        write_records(create_snapshot_run(spark, data_dir), draft)
    return store.read("current_records")


def extended_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize accents, legal forms and abbreviations in each record's name and street."""
    return normalize.with_extended_normalization(
        create_snapshot_run(spark, data_dir).rows
    )


def _load_extracts(spark: SparkSession, data_dir: str, output: str | None) -> Release:
    store = TableStore(spark, output)
    loading.load_extracts(store, Inputs.from_parquet(spark, data_dir)["extract_lines"])
    return store.current()
