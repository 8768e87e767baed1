"""Validate and apply the change feed, and detect changes to record content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from onefold.functions.cleaning import record_id
from onefold.operators.normalize import (
    MERCHANT_CLEANING,
    CleaningRules,
    with_normalized_columns,
)
from onefold.operators.ordering import get_latest_rows, number_rows
from onefold.sources.schemas import ADDRESS_VALUES, MERCHANT_VALUES, RECORD_KEY

IS_UPSERT = "op = 'UPSERT'"
IS_DELETE = "op = 'DELETE'"
IS_VALID_CHANGE = f"(source_key IS NOT NULL AND ({IS_UPSERT} OR {IS_DELETE}))"

# A record's changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("last_modified_ts", "change_id")
RAW_COLUMNS = ("record_id", *RECORD_KEY, *MERCHANT_VALUES, *ADDRESS_VALUES)

# The record hash plus the two columns it does not cover.
CONTENT_STRUCT = "struct(source_record_hash, platform_sid, state_code)"


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep upserts and deletes with a non-null key and add ``record_id``. Duplicates are kept."""
    return changes.where(IS_VALID_CHANGE).withColumn("record_id", record_id())


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes with their rejection reason."""
    reason_expr = "if(source_key IS NULL, 'MISSING_KEY', 'UNKNOWN_OP') AS reason"
    return (
        changes.where(f"NOT {IS_VALID_CHANGE}").distinct().selectExpr("*", reason_expr)
    )


def normalize_upserts(
    changes: DataFrame, rules: CleaningRules = MERCHANT_CLEANING
) -> DataFrame:
    """Return valid upserts with normalized columns added. Duplicates are kept."""
    return with_normalized_columns(
        filter_valid_changes(changes).where(IS_UPSERT), rules
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each record."""
    valid_changes = filter_valid_changes(changes).selectExpr(
        *RAW_COLUMNS, "op", *CHANGE_ORDER
    )
    return get_latest_rows(valid_changes, ["record_id"], CHANGE_ORDER)


def get_upserted_rows(latest_changes: DataFrame) -> DataFrame:
    """Project the upserts in ``latest_changes`` to the current-row schema, plus ``change_id``."""
    return latest_changes.where(IS_UPSERT).selectExpr(
        *RAW_COLUMNS,
        "last_modified_ts AS record_ts",
        "last_modified_ts AS address_ts",
        "change_id",
    )


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to the current rows. An upsert replaces the entire record and its address."""
    latest_changes = get_latest_changes(changes)
    unchanged_rows = rows.join(latest_changes, "record_id", "left_anti")
    return get_upserted_rows(latest_changes).unionByName(
        unchanged_rows, allowMissingColumns=True
    )


def compute_fingerprints(rows: DataFrame) -> DataFrame:
    """Compute a fingerprint of each current row for change detection in later runs."""
    return with_normalized_columns(rows).selectExpr(
        "record_id", f"{CONTENT_STRUCT} AS content"
    )


def detect_changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`compute_fingerprints` results to find NEW, DELETED and CHANGED records."""
    joined = before.toDF("record_id", "earlier").join(after, "record_id", "full")
    return _classify_changes(joined).selectExpr(
        "record_id",
        "change_kind",
        "earlier.source_record_hash AS old_hash",
        "content.source_record_hash AS new_hash",
    )


def build_change_log(changes: DataFrame) -> DataFrame:
    """Return the distinct valid changes with their resulting ``content`` (null for deletes)."""
    return (
        with_normalized_columns(filter_valid_changes(changes))
        .selectExpr(
            "record_id",
            *CHANGE_ORDER,
            f"if({IS_UPSERT}, {CONTENT_STRUCT}, NULL) AS content",
        )
        .distinct()
    )


def real_changes(change_log: DataFrame, initial_state: DataFrame) -> DataFrame:
    """Drop no-op entries from a :func:`build_change_log` result and add ``change_kind``.

    ``initial_state`` holds each record's content before its first entry. Entries are joined to
    their predecessor by row number in a distributed sort, so a hot key is spread across many tasks.
    """
    states = change_log.unionByName(initial_state, allowMissingColumns=True)
    states, _ = number_rows(
        states, [xxhash64("record_id"), "record_id", *CHANGE_ORDER], "place"
    )
    previous = states.selectExpr(
        "place + 1 AS place", "record_id", "content AS earlier"
    )
    transitions = states.where("change_id IS NOT NULL").join(
        previous, ["place", "record_id"], "left"
    )
    return _classify_changes(transitions).select(
        "change_id", "record_id", "change_kind", "last_modified_ts"
    )


def _classify_changes(transitions: DataFrame) -> DataFrame:
    kind_expr = """CASE WHEN earlier IS NULL THEN 'NEW'
                   WHEN content IS NULL THEN 'DELETED'
                   ELSE 'CHANGED' END AS change_kind"""
    return transitions.where("NOT earlier <=> content").selectExpr("*", kind_expr)
