"""General-purpose DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct rows found in exactly one input; ``is_new`` flags rows from ``after``."""
    return (
        union_by_name(
            before.selectExpr("*", "false AS is_new"),
            after.selectExpr("*", "true AS is_new"),
        )
        .groupBy(*after.columns)
        .agg(expr("if(min(is_new) = max(is_new), min(is_new), NULL) AS is_new"))
        .where("is_new IS NOT NULL")
    )


def with_costly_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Catalyst inlines a projected expression into every filter that uses it. A generator avoids this.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(struct_col)))
