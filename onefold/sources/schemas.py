"""Declared schemas of the input tables.

Nothing is inferred: many source keys look like numbers, and would lose their leading zeros.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

RECORD_KEY = {"source_system": "string", "source_key": "string"}
MERCHANT_VALUES = {
    "merchant_name": "string",
    "tax_id": "string",
    "platform_sid": "string",
}
ADDRESS_VALUES = {
    "address_1": "string",
    "city": "string",
    "state_code": "string",
    "zip": "bigint",
}

TABLE_SCHEMAS = {
    "merchants": {**RECORD_KEY, **MERCHANT_VALUES, "last_modified_ts": "timestamp"},
    "merchant_addresses": {
        **RECORD_KEY,
        **ADDRESS_VALUES,
        "last_modified_ts": "timestamp",
    },
    "merchant_changes": {
        "change_id": "bigint",
        "op": "string",
        **RECORD_KEY,
        **MERCHANT_VALUES,
        **ADDRESS_VALUES,
        "last_modified_ts": "timestamp",
        "received_ts": "timestamp",
    },
    "steward_decisions": {
        "case_id": "string",
        "decision": "string",
        "decided_by": "string",
        "decided_at": "date",
    },
    "pair_labels": {
        "record_a": "string",
        "record_b": "string",
        "is_match": "boolean",
        "labeled_by": "string",
        "labeled_at": "date",
    },
    "merchant_listings": {
        "listing_id": "bigint",
        "merchant_name": "string",
        **ADDRESS_VALUES,
    },
    "listing_labels": {
        "listing_a": "bigint",
        "listing_b": "bigint",
        "is_match": "boolean",
        "labeled_by": "string",
        "labeled_at": "date",
    },
    "extract_lines": {
        "file_name": "string",
        "line_no": "int",
        "feed": "string",
        "raw_line": "string",
    },
    "field_weights": {
        "version": "string",
        "field": "string",
        "comparator": "string",
        "weight": "decimal(3,2)",
        "owner": "string",
    },
    "match_thresholds": {
        "version": "string",
        "band": "string",
        "min_score": "decimal(3,2)",
    },
    "source_priority": {
        "version": "string",
        "field": "string",
        "source_system": "string",
        "priority": "int",
        "policy": "string",
    },
    "survivorship_policy": {
        "version": "string",
        "field": "string",
        "policy": "string",
        "null_handling": "string",
    },
    "blocking_rules": {
        "version": "string",
        "rule_name": "string",
        "key_expression": "string",
        "notes": "string",
    },
    "golden_key_standard": {
        "version": "string",
        "entity_class": "string",
        "prefix": "string",
        "sequence_name": "string",
        "collision_policy": "string",
        "note": "string",
    },
}

# Columns that a source may lack. They are then null.
_OPTIONAL_COLUMNS = {
    "merchants": {"last_modified_ts"},
    "merchant_addresses": {"last_modified_ts"},
}
# Stored types that convert to a declared type without loss.
_WIDENS_TO = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """An input lacks a column, or holds it in the wrong type."""


def get_schema_ddl(table: str) -> str:
    """The declared schema of an input table, as DDL."""
    return ", ".join(f"{name} {kind}" for name, kind in TABLE_SCHEMAS[table].items())


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    """Fail unless ``df`` has all the named columns."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise SchemaError(f"{label} has no column {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, table: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Check ``df`` against the schema of an input table, and keep just those columns.

    ``columns`` maps a declared column to the source's name for it, where the two differ.
    """
    declared, found, columns = TABLE_SCHEMAS[table], dict(df.dtypes), columns or {}
    if list(found.items()) == list(declared.items()) and not columns:
        return df
    if unknown := sorted(columns.keys() - declared.keys()):
        raise SchemaError(f"{table} declares no column {', '.join(unknown)} to map")
    absent = _OPTIONAL_COLUMNS.get(table, set()) - found.keys() - columns.keys()
    own = {name: columns.get(name, name) for name in declared if name not in absent}
    require_columns(df, own.values(), table)
    for name, source in own.items():
        if found[source] not in (declared[name], *_WIDENS_TO.get(declared[name], ())):
            raise SchemaError(
                f"{table}.{source} is {found[source]}, but must be {declared[name]}"
            )
    values = {name: quoted(own[name]) if name in own else "NULL" for name in declared}
    return df.selectExpr(
        *[f"CAST({values[name]} AS {declared[name]}) {name}" for name in declared]
    )


def quoted(column: str) -> str:
    """Any column name as SQL."""
    return "`" + column.replace("`", "``") + "`"
