"""Deduplicate a snapshot to one row per source record, dropping rows with a null key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from onefold.functions.cleaning import record_id
from onefold.operators.joins import Blocks
from onefold.operators.normalize import (
    MERCHANT_CLEANING,
    CleaningRules,
    with_normalized_columns,
)
from onefold.operators.ordering import group_by_hashed_key, reduce_by_key
from onefold.sources.schemas import ADDRESS_VALUES, MERCHANT_VALUES, RECORD_KEY

# Columns used for record matching.
MATCH_COLUMNS = (
    "record_id",
    "source_system",
    "source_key",
    "platform_sid",
    "name_norm",
    "ein_hash",
    "street_norm",
    "city_norm",
    "zip5",
)
CURRENT_COLUMNS = (
    *MATCH_COLUMNS,
    "search_text",
    "source_record_hash",
    "record_ts",
    "address_ts",
)


def get_current_rows(merchants: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the latest raw row for each record, with its latest address if there is one.

    Entire rows are selected and ties are broken by the highest values, so the result is independent
    of input order. A single aggregation deduplicates and combines both sources.
    """
    # record_id already contains the source system and key, so only shuffle the split position.
    record_fields = [*MERCHANT_VALUES, "length(source_system) AS cut"]
    rows = _to_sortable_structs(merchants, record_fields, "record").unionByName(
        _to_sortable_structs(addresses, ADDRESS_VALUES, "address"),
        allowMissingColumns=True,
    )
    latest = reduce_by_key(
        rows,
        "record_id",
        expr("max(record) AS record"),
        expr("max(address) AS address"),
    )
    return latest.where("record IS NOT NULL").selectExpr(
        "record_id",
        "left(record_id, record.cut) AS source_system",
        "substr(record_id, record.cut + 2) AS source_key",
        *[f"record.{name}" for name in MERCHANT_VALUES],
        *[f"address.{name}" for name in ADDRESS_VALUES],
        "record.last_modified_ts AS record_ts",
        "address.last_modified_ts AS address_ts",
    )


def current_records(
    rows: DataFrame, rules: CleaningRules = MERCHANT_CLEANING
) -> DataFrame:
    """Normalize the output of :func:`get_current_rows` for use by all matching steps."""
    return with_normalized_columns(rows, rules).selectExpr(*CURRENT_COLUMNS)


def get_excluded_rows(source: DataFrame, value_cols: Iterable[str]) -> DataFrame:
    """Return the source rows dropped by :func:`get_current_rows`, with the exclusion reason.

    Identical rows are reported once, with their count in ``copies``.
    """
    with_ids = source.withColumn(
        "record_id", when(isnotnull("source_key"), record_id())
    )
    duplicates = Blocks(with_ids, ["record_id"]).members()
    source = duplicates.union(with_ids.where("record_id IS NULL")).drop("record_id")
    by_record = group_by_hashed_key(
        _to_sortable_structs(source, [*value_cols, *RECORD_KEY], "row"), ["record_id"]
    )
    latest = by_record.agg(expr("max(row) AS row")).selectExpr("row.*", "-1 AS copies")
    reason_expr = """CASE WHEN source_key IS NULL THEN 'MISSING_KEY'
                     WHEN min(copies) < 0 THEN 'REPEATED'
                     ELSE 'SUPERSEDED' END AS reason"""
    return (
        source.selectExpr("*", "1 AS copies")
        .unionByName(latest)
        .groupBy(*source.columns)
        .agg(expr(reason_expr), expr("sum(copies) AS copies"))
        .where("copies > 0")
    )


def _to_sortable_structs(
    source: DataFrame, value_cols: Iterable[str], alias: str
) -> DataFrame:
    """Pack rows with a non-null key into structs so ``max`` selects each record's latest row."""
    struct_expr = f"struct(last_modified_ts, {', '.join(value_cols)}) AS {alias}"
    keyed_rows = source.where("source_key IS NOT NULL")
    return keyed_rows.select(record_id().alias("record_id"), expr(struct_expr))
