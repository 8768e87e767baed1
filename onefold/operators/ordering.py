"""Ordered row selection and numbering, without shuffling a whole group into one partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from onefold.operators.joins import fits_broadcast
from onefold.scratch import materialize

# Approximate number of narrow rows (a few short strings) that a task can sort without spilling.
SORT_ROWS = 1_000_000
# Number of hash buckets used to detect skewed keys.
KEY_BUCKETS = 4_096
# monotonically_increasing_id() stores the row's offset in its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def group_by_hashed_key(df: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by a string key and its hash, for sort-based aggregates such as ``max(struct(...))``.

    Ids share long prefixes and compare slowly. A leading hash lets the sort compare integers.
    """
    return df.groupBy(expr(f"hash({', '.join(key)}) AS _hash"), *key)


def reduce_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Apply sort-based aggregates by a string key whose values mostly have one or two rows.

    Spark would sort each input file for map-side partial aggregation, which spills and barely
    reduces the data. In a large table, only potentially skewed keys take that path. All other rows
    are first repartitioned to fit in memory, and are sorted once.
    """

    def aggregate(rows: DataFrame) -> DataFrame:
        return group_by_hashed_key(rows, [key]).agg(*aggregates).drop("_hash")

    key_bucket = expr(f"pmod(xxhash64({key}), {KEY_BUCKETS})")
    histogram = df.groupBy(key_bucket).count().toArrow()
    bucket_sizes = dict(zip(*histogram.to_pydict().values(), strict=True))
    total_rows = sum(bucket_sizes.values())
    if fits_broadcast(total_rows):
        return aggregate(df)

    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / SORT_ROWS),
    )
    # A bucket is skewed if it exceeds the mean size by a quarter of a partition's rows.
    skew_threshold = total_rows / KEY_BUCKETS + total_rows / num_partitions / 4
    skewed_buckets = [
        bucket for bucket, size in bucket_sizes.items() if size > skew_threshold
    ]
    is_skewed = key_bucket.isin(skewed_buckets) if skewed_buckets else lit(False)
    repartitioned = df.where(~is_skewed).repartition(num_partitions, key)
    return aggregate(repartitioned).union(aggregate(df.where(is_skewed)))


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    This uses an aggregate, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key, *order_by)]
    latest_row = expr(f"max(struct({', '.join([*order_by, *value_cols])})) AS _row")
    grouped = group_by_hashed_key(df, key).agg(latest_row)
    return grouped.selectExpr(
        *[name if name in key else f"_row.{name}" for name in df.columns]
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Number rows consecutively from 1 by ``order_by``, and return them with the row count.

    Each partition of a distributed sort numbers its own rows; only partition sizes are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright(_slot, {_ROW_OFFSET_BITS}) AS int)"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in partition_ids), initial=1
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    numbered = sorted_df.withColumn(
        name, expr(f"{offset_sql} + (_slot & {(1 << _ROW_OFFSET_BITS) - 1})")
    )
    return numbered.drop("_slot"), sum(partition_sizes.values())
