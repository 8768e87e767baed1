"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema. Empty cells become null.

    Reading fails on a malformed row or a header that does not match the schema. Multiline CSV
    is not splittable across tasks, so pass ``multiline=False`` for very large files with no
    embedded newlines.
    """
    return spark.read.csv(
        path,
        schema,
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV directory. Values round-trip via :func:`load_csv`, except empty strings."""
    df.write.csv(
        path,
        quoteAll=True,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        **_CSV_OPTIONS,
    )
