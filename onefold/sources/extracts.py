"""Parse landed CSV extracts, stored as one row per line, using each file's header.

Spark's CSV reader assumes one column order for all files and does not report why a line is
malformed. This module validates each line against its own file's header, regardless of
partition, so one large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from onefold.operators.frames import with_costly_columns
from onefold.operators.joins import join_summary
from onefold.sources.schemas import ADDRESS_VALUES, MERCHANT_VALUES, RECORD_KEY

LINE_KEY = ("file_name", "line_no")
# Required columns for each feed.
FEEDS = {
    "merchants": (*RECORD_KEY, *MERCHANT_VALUES),
    "addresses": (*RECORD_KEY, *ADDRESS_VALUES),
}
CELL_COLUMNS = (*RECORD_KEY, *MERCHANT_VALUES, *ADDRESS_VALUES)

_BYTE_ORDER_MARK = "\ufeff"
# Match a quoted, unquoted or empty cell and its comma, anchored at the end of the previous match.
_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",][^,]*+|),'


def read_extract_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate, parse and validate lines, skipping headers and empty lines.

    Invalid lines get a non-null rejection ``reason``.
    """
    lines = lines.withColumn("text", regexp_replace("raw_line", r"\r\z", ""))
    headers = (
        lines.where("line_no = 1")
        .groupBy("file_name")
        .agg(F.min("text").alias("header"))
    )
    header_names = _parse_cells(
        lower(regexp_replace("header", f"^{_BYTE_ORDER_MARK}", ""))
    )
    data_lines = (
        lines.where("line_no != 1 AND text != ''")
        .distinct()
        .transform(
            join_summary, headers.withColumn("names", header_names), "file_name", "left"
        )
        .where("NOT text <=> header")
        .transform(with_costly_columns, cells=_parse_cells(col("text")))
    )

    valid_header_sql = " OR ".join(
        " AND ".join(
            [f"feed = '{feed}'", *(_in_header_once_sql(name) for name in required_cols)]
        )
        for feed, required_cols in FEEDS.items()
    )
    reason_sql = rf"""CASE
        WHEN ({valid_header_sql}) IS NOT TRUE THEN 'BAD_HEADER'
        WHEN cells IS NULL THEN 'BAD_QUOTES'
        WHEN size(cells) != size(names) THEN 'CELL_COUNT'
        WHEN source_system IS NULL OR source_key IS NULL THEN 'MISSING_KEY'
        WHEN zip NOT RLIKE r'^[0-9]{{1,18}}\z' THEN 'BAD_ZIP'
    END AS reason"""
    validated = data_lines.selectExpr(
        "*", *map(_cell_value_sql, CELL_COLUMNS)
    ).selectExpr(*LINE_KEY, "feed", reason_sql, "raw_line", *CELL_COLUMNS)
    return validated.withColumn("zip", expr("try_cast(zip AS bigint)"))


def get_accepted_lines(validated: DataFrame, feed: str) -> DataFrame:
    """Return the valid, typed rows for one feed."""
    return validated.where(f"reason IS NULL AND feed = '{feed}'").select(
        *LINE_KEY, *FEEDS[feed]
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected raw lines, each with its first validation error."""
    return validated.where("reason IS NOT NULL").select(
        *LINE_KEY, "feed", "reason", "raw_line"
    )


def _parse_cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if its quoting is malformed."""
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)
    return when(array_join(raw_cells, ",") == line, transform(raw_cells, _unquote))


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _in_header_once_sql(name: str) -> str:
    return f"size(array_remove(names, '{name}')) = size(names) - 1"


def _cell_value_sql(name: str) -> str:
    feeds = ", ".join(
        f"'{feed}'" for feed, required_cols in FEEDS.items() if name in required_cols
    )
    cell = f"get(cells, int(array_position(names, '{name}')) - 1)"
    return f"if(feed IN ({feeds}), nullif({cell}, ''), NULL) AS {name}"
