"""Jobs that load CSV data into typed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from onefold.operators.frames import union_by_name
from onefold.operators.joins import get_distinct_keys
from onefold.scratch import materialize
from onefold.session import create_small_df
from onefold.sources import extracts
from onefold.sources.csv import load_csv
from onefold.sources.schemas import get_schema_ddl
from onefold.sources.store import Release, TableStore

# Record, decision and rule tables that are maintained as CSV files.
CSV_TABLES = (
    "merchants",
    "merchant_addresses",
    "steward_decisions",
    "field_weights",
    "match_thresholds",
    "source_priority",
    "survivorship_policy",
    "blocking_rules",
    "golden_key_standard",
)
QUARANTINE_TABLE = "quarantined_lines"


def load_csv_tables(
    store: TableStore,
    folder: str,
    tables: Iterable[str] = CSV_TABLES,
    multiline: bool = True,
) -> None:
    """Overwrite each table from ``<folder>/<table>.csv``. If any file is invalid, no table changes.

    Disabling ``multiline`` lets Spark split large files across tasks, but fields must not contain
    line breaks.
    """
    dfs_by_table = {
        name: load_csv(
            store.spark, f"{folder}/{name}.csv", get_schema_ddl(name), multiline
        )
        for name in tables
    }
    with store.update() as draft:
        draft.replace_all(dfs_by_table)


def profile_columns(release: Release, tables: Iterable[str] = CSV_TABLES) -> DataFrame:
    """Return row, null and distinct counts per column, plus total characters for string columns.

    Use these control totals to reconcile a load with the data provider.
    """
    unpivoted_dfs, column_metadata = [], []
    for table in tables:
        df = release.read(table)
        stack_args = ", ".join(
            f"'{name}', {_cast_to_string(name, dtype)}" for name, dtype in df.dtypes
        )
        unpivot_sql = f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)"
        unpivoted_dfs.append(df.selectExpr(f"'{table}' AS table_name", unpivot_sql))
        column_metadata += [
            (table, name, dtype == "string", 0) for name, dtype in df.dtypes
        ]
    schema = "table_name string, column_name string, is_text boolean, count bigint"
    value_counts = (
        union_by_name(*unpivoted_dfs)
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    return (
        union_by_name(
            value_counts, create_small_df(release.spark, column_metadata, schema)
        )
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr(
                "if(max(is_text), ifnull(sum(count * length(value)), 0), NULL) AS total_chars"
            ),
        )
    )


def extract_table(feed: str) -> str:
    """Return the name of the target table for a feed."""
    return f"extracted_{feed}"


def load_extracts(store: TableStore, lines: DataFrame, replace: bool = False) -> None:
    """Append landed lines to their feed's table, quarantining rejected lines.

    Lines are keyed by file name and line number, so reloading a file is idempotent. With
    ``replace``, all previously loaded lines are overwritten.
    """
    with store.update() as draft:
        parsed = extracts.read_extract_lines(lines)
        if QUARANTINE_TABLE in draft and not replace:
            table_names = [QUARANTINE_TABLE, *map(extract_table, extracts.FEEDS)]
            existing_keys = union_by_name(
                *[draft.read(name).select(*extracts.LINE_KEY) for name in table_names]
            )
            existing_keys = existing_keys.join(
                get_distinct_keys(lines.select("file_name")), "file_name", "left_semi"
            )
            parsed = parsed.join(existing_keys, list(extracts.LINE_KEY), "left_anti")
        parsed = materialize(parsed)
        tables = {
            extract_table(f): extracts.get_accepted_lines(parsed, f)
            for f in extracts.FEEDS
        }
        write = draft.replace_all if replace else draft.append_all
        write({**tables, QUARANTINE_TABLE: extracts.get_rejected_lines(parsed)})


def _cast_to_string(name: str, dtype: str) -> str:
    """Return SQL that casts a column to a string.

    Timestamps use epoch microseconds because local time is ambiguous when DST ends.
    """
    return f"string(unix_micros({name}))" if dtype == "timestamp" else f"string({name})"
