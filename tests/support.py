"""Shared test helpers for building input folders and comparing rows."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from onefold.queries.expected import build_expected_sql
from onefold.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(3,2)": pa.decimal128(3, 2),
}


def data_folder(scale: str) -> str:
    """Return the path to the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema, padding short rows with nulls."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in an input folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def expected_rows(folder: str, relation: str) -> list[dict]:
    """Return the rows produced by the library's reference SQL for a relation."""
    return run_sql(folder, build_expected_sql(relation)).to_pylist()


def to_row_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples, with timestamps in UTC and floats rounded."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {list(extra)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(actual: pa.Table, folder: str, sql: str) -> None:
    """Assert that a table has the same columns, types and rows as the SQL query's result."""
    expected = run_sql(folder, sql)
    assert _typed_columns(actual) == _typed_columns(expected)
    assert_same_rows(actual, expected)


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute a DataFrame and count the rows written by shuffles that include the column."""
    return sum(
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in _iter_shuffle_exchanges(df)
        if column in exchange.schema().fieldNames()
    )


def shuffled_columns(df: DataFrame) -> str:
    """Execute a DataFrame and return a string listing its shuffled columns as ``name:type``."""
    return " ".join(
        exchange.schema().catalogString() for exchange in _iter_shuffle_exchanges(df)
    )


def _iter_shuffle_exchanges(df: DataFrame) -> Iterator:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            yield node
        stack += [node.children().apply(i) for i in range(node.children().size())]


def _typed_columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 11)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
