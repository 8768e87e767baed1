"""Map sources to a common staging schema so that they are interchangeable downstream.

In this module, ``columns`` maps staged column names to source column names where they differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from onefold.sources.schemas import (
    ADDRESS_VALUES,
    MERCHANT_VALUES,
    RECORD_KEY,
    quoted,
    require_columns,
)

ZIP_WIDTH = 5

ColumnMapping = Mapping[str, str] | None

_RECORD_COLUMNS = (*RECORD_KEY, *MERCHANT_VALUES)
_ADDRESS_COLUMNS = (*RECORD_KEY, *ADDRESS_VALUES)


def stage_records(source: DataFrame, columns: ColumnMapping = None) -> DataFrame:
    """Select the five record columns as strings, without filtering rows or cleaning values."""
    require_columns(
        source,
        _resolve_source_columns(_RECORD_COLUMNS, columns).values(),
        "the record source",
    )
    return source.selectExpr(*record_projection(columns))


def stage_addresses(
    source: DataFrame, columns: ColumnMapping = None, width: int = ZIP_WIDTH
) -> DataFrame:
    """Select the address columns as strings, converting ``zip`` to a zero-padded ``zip5``."""
    require_columns(
        source,
        _resolve_source_columns(_ADDRESS_COLUMNS, columns).values(),
        "the address source",
    )
    return source.selectExpr(*address_projection(columns, width))


def record_projection(columns: ColumnMapping = None) -> list[str]:
    """Return the select expressions shared by :func:`stage_records` and its staging view."""
    return [
        f"{_cast_to_string(source_name)} AS {name}"
        for name, source_name in _resolve_source_columns(
            _RECORD_COLUMNS, columns
        ).items()
    ]


def address_projection(
    columns: ColumnMapping = None, width: int = ZIP_WIDTH
) -> list[str]:
    """Return the select expressions shared by :func:`stage_addresses` and its staging view."""
    return [
        (
            padded_zip_sql(source_name, width)
            if name == "zip"
            else f"{_cast_to_string(source_name)} AS {name}"
        )
        for name, source_name in _resolve_source_columns(
            _ADDRESS_COLUMNS, columns
        ).items()
    ]


def padded_zip_sql(column: str = "zip", width: int = ZIP_WIDTH) -> str:
    """Return SQL for ``zip5``: a numeric ZIP code zero-padded or truncated to ``width``.

    A ZIP+4 missing a leading zero cannot be distinguished from an intact one.
    """
    return f"lpad({_cast_to_string(column)}, {width}, '0') AS zip5"


def _resolve_source_columns(
    staged_columns: Iterable[str], columns: ColumnMapping
) -> dict[str, str]:
    return {name: (columns or {}).get(name, name) for name in staged_columns}


def _cast_to_string(column: str) -> str:
    return f"string({quoted(column)})"
