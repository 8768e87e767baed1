"""Skew-resistant joins.

A *pair table* holds two records per row. Columns of the left record have the suffix ``_l`` and
columns of the right record ``_r``; ``record_a`` and ``record_b`` are the smaller and the larger
record id. Rules are then plain row-level expressions, and Catalyst prunes unused columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from onefold.operators.frames import union_by_name, with_costly_columns
from onefold.scratch import materialize

# A block with more rows than this on either side is skewed, and is split into tiles of this size.
TILE_ROWS = 500
# Once a block has this many tiles per core, the tile size grows instead, up to MAX_TILE_ROWS.
TILES_PER_CORE = 16
MAX_TILE_ROWS = 10_000
# Target upper and lower bounds on the rows processed by each task of a pair join.
ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 10_000
MAX_TASKS = 200_000
# Narrow tables with at most this many rows are broadcast.
MAX_BROADCAST_ROWS = 500_000
# Number of 64-bit words and target number of keys per Bloom filter row.
BLOOM_FILTER_WORDS = 4
BLOOM_FILTER_KEYS = 24
# Blocks that produce no pairs are filtered out once they exceed this fraction of the rows.
MIN_IDLE_SHARE = 0.25


def fits_broadcast(rows: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join if the row count ``rows`` allows it, otherwise a sort-merge join."""
    return broadcast(df) if fits_broadcast(rows) else df.hint("merge")


def get_distinct_keys(keys: DataFrame) -> DataFrame:
    """Return distinct keys for filtering a large table, broadcast if small to avoid a shuffle."""
    distinct_keys = materialize(keys.distinct())
    return broadcast_if_small(distinct_keys, distinct_keys.count())


class BloomFilter:
    """A Bloom filter of about ``num_hashes`` 64-bit ``hashes``, stored as a bounded-size table.

    It has false positives but no false negatives. Exceeding its capacity only raises the false
    positive rate, so it is used to reduce shuffle volume and never determines a result.
    """

    def __init__(self, hashes: DataFrame, num_hashes: int):
        self._lines = min(num_hashes // BLOOM_FILTER_KEYS, MAX_BROADCAST_ROWS) or 1
        words = [
            expr(f"bit_or({bit}) AS {word}") for word, bit in self._bits("hash").items()
        ]
        buckets = hashes.toDF("hash").groupBy(expr(f"{self._line('hash')} AS _line"))
        self._table = materialize(buckets.agg(*words))

    def split(self, rows: DataFrame, hash_sql: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches on ``hash_sql``."""
        on = expr(f"{self._line(hash_sql)} = _line")
        joined = rows.join(broadcast(self._table), on, "left")
        is_hit = " AND ".join(
            f"({word} & {bit}) != 0" for word, bit in self._bits(hash_sql).items()
        )
        return (
            joined.where(is_hit).drop(*self._table.columns),
            joined.where(f"({is_hit}) IS NOT TRUE").drop(*self._table.columns),
        )

    def _line(self, hash_sql: str) -> str:
        return f"pmod(shiftright({hash_sql}, {6 * BLOOM_FILTER_WORDS}), {self._lines})"

    def _bits(self, hash_sql: str) -> dict[str, str]:
        return {
            f"_word{word}": f"shiftleft(1L, int(shiftright({hash_sql}, {6 * word}) & 63))"
            for word in range(BLOOM_FILTER_WORDS)
        }


def split_by_bloom_filter(
    rows: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in the single-column ``keys`` and the rest.

    The split needs no shuffle, and only the first result has to be joined or grouped. For a small
    table or mismatched key types, the first result contains every row.
    """
    if dict(rows.dtypes)[key] != keys.dtypes[0][1] or fits_broadcast(rows.count()):
        return rows, rows.where("false")
    hashes = materialize(keys.selectExpr("xxhash64(*)"))
    return BloomFilter(hashes, hashes.count()).split(rows, f"xxhash64({key})")


def split_by_affected_groups(
    rows: DataFrame, old_col: str, new_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in groups whose membership may have changed and the rest.

    ``old_col`` and ``new_col`` name the columns holding each row's previous and current group.
    """
    reassigned = rows.where(f"{old_col} != {new_col}")
    return split_by_bloom_filter(
        rows, new_col, reassigned.selectExpr(f"explode(array({old_col}, {new_col}))")
    )


class KeySet:
    """An exact key filter for large tables that avoids shuffling non-matching rows.

    Catalyst pushes semi and anti joins below the Bloom filter, so inner and left joins are used
    after it instead.
    """

    def __init__(self, keys: DataFrame):
        distinct_keys = materialize(keys.distinct())
        num_keys = distinct_keys.count()
        self._keys = broadcast_if_small(distinct_keys, num_keys)
        hashes = distinct_keys.selectExpr("xxhash64(*)")
        self._filter = (
            None if fits_broadcast(num_keys) else BloomFilter(hashes, num_keys)
        )

    def keep(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` column value is in the set."""
        candidates = (
            rows
            if self._filter is None
            else self._filter.split(rows, f"xxhash64({key})")[0]
        )
        return candidates.join(self._keys.toDF(key), key).select(rows.columns)

    def drop(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` column value is not in the set."""
        keys = self._keys.toDF(key)
        if self._filter is None:
            return rows.join(keys, key, "left_anti").select(rows.columns)
        candidates, unmatched = self._filter.split(rows, f"xxhash64({key})")
        flagged = candidates.join(keys.withColumn("_listed", lit(True)), key, "left")
        return flagged.where("_listed IS NULL").select(rows.columns).union(unmatched)


def join_sparse(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a narrow, materialized lookup table that matches few of the ``rows``.

    A broadcast or a Bloom filter avoids shuffling the unmatched rows.
    """
    on, lookup_count = list(on), lookup.count()
    hinted_lookup = broadcast_if_small(lookup, lookup_count)
    if (
        fits_broadcast(lookup_count)
        or rows.select(on).dtypes != lookup.select(on).dtypes
    ):
        return rows.join(hinted_lookup, on, how)
    hash_sql = f"xxhash64({', '.join(on)})"
    candidates, unmatched = BloomFilter(
        lookup.selectExpr(hash_sql), lookup_count
    ).split(rows, hash_sql)
    joined = candidates.join(hinted_lookup, on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that is grouped by the join key.

    AQE skew join handling applies only when both sides come directly from a shuffle, which such
    an aggregate does not. Rebalancing it adds that shuffle and gives Spark accurate size statistics.
    """
    return rows.join(summary.hint("rebalance"), on, how)


def add_side_suffix(records: DataFrame, side: str) -> DataFrame:
    """Append ``_l`` or ``_r`` to every column name."""
    return records.toDF(*[f"{name}_{side}" for name in records.columns])


def with_pair_ids(pairs: DataFrame) -> DataFrame:
    """Add ``record_a`` and ``record_b``."""
    return pairs.selectExpr(
        "least(record_id_l, record_id_r) AS record_a",
        "greatest(record_id_l, record_id_r) AS record_b",
        "*",
    )


def attach_records(
    pairs: DataFrame, records: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join id pairs to their records to build a pair table, with ``record_a`` on the left."""
    left = pairs.join(
        add_side_suffix(records, "l"), expr("record_a = record_id_l"), how
    )
    return left.join(add_side_suffix(records, "r"), expr("record_b = record_id_r"), how)


def symmetrize_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Emit each pair in both directions as ``record_id`` and ``partner``, plus ``columns``."""
    both_directions = """inline(array(struct(record_a AS record_id, record_b AS partner),
                           struct(record_b AS record_id, record_a AS partner)))"""
    return pairs.selectExpr(both_directions, *columns)


class Blocks:
    """Records grouped by a blocking key, with block size statistics for planning the self-join.

    Records with a null in the key are excluded. ``left`` and ``right`` are SQL predicates that
    select the records eligible for each side of a pair.

    Join parallelism is based on the estimated pair count, which input size does not reflect. A
    skewed block is salted into a grid of tiles spread across tasks: a left record is replicated
    along one grid row and a right record along one column, so the two share exactly one tile. In
    large tables, records that cannot form a pair are filtered out before the shuffle.
    """

    def __init__(
        self,
        records: DataFrame,
        key: Sequence[str],
        left: str = "true",
        right: str = "true",
    ):
        self.key = list(key)
        self.records = records.dropna(subset=self.key).selectExpr(
            "*", f"({left}) IS TRUE AS _left", f"({right}) IS TRUE AS _right"
        )
        self._block = f"xxhash64({', '.join(self.key)})"
        block_sizes = self.records.groupBy(expr(f"{self._block} AS _block")).agg(
            expr("count_if(_left) AS lefts"),
            expr("count_if(_right) AS rights"),
            expr("count_if(_left OR _right) AS size"),
        )
        self._is_crowded = f"greatest(lefts, rights) > {TILE_ROWS}"
        self._has_pair = "lefts > 0 AND rights > 0 AND size > 1"
        # Materialize the statistics for reuse. Unskewed blocks without pairs are only counted.
        block_id = expr(
            f"if({self._has_pair} OR {self._is_crowded}, _block, NULL) AS _block"
        )
        self._sizes = materialize(
            block_sizes.groupBy(block_id, "lefts", "rights", "size").count()
        )
        (
            self.crowded,
            self._work,
            self._paired,
            total_rows,
            unpaired_rows,
            skewed_rows,
        ) = self._sizes.selectExpr(
            f"count_if({self._is_crowded})",
            "coalesce(sum(count * (double(lefts) * rights + lefts + rights)), 0)",
            f"count_if({self._has_pair})",
            "coalesce(sum(count * size), 0)",
            f"coalesce(sum(count * size) FILTER (WHERE NOT ({self._has_pair})), 0)",
            f"coalesce(sum(size) FILTER (WHERE {self._is_crowded}), 0)",
        ).first()
        self._has_few_crowds = (
            not fits_broadcast(total_rows)
            and 0 < 2 * skewed_rows < total_rows - unpaired_rows
        )
        self._needs_sifting = (
            not fits_broadcast(total_rows)
            and unpaired_rows > MIN_IDLE_SHARE * total_rows
        )
        self._left_within_right = (
            not fits_broadcast(total_rows) and left != right == "true"
        )

    def carrying(self, **columns: str) -> Blocks:
        """Return a copy with non-key columns set to SQL expressions, evaluated before the join."""
        blocks = copy(self)
        column_exprs = {name: expr(sql) for name, sql in columns.items()}
        blocks.records = self.records.withColumns(column_exprs)
        return blocks

    def members(self) -> DataFrame:
        """Return a superset of the records in blocks that produce at least one pair."""
        return self._sifted().drop("_left", "_right")

    def parts(self) -> list[Blocks]:
        """Split into regular and skewed blocks if the latter are a minority of a large table.

        Skewed blocks need extra shuffles, which the regular blocks can then skip.
        """
        if not self._has_few_crowds:
            return [self]
        records = self._sifted()
        skewed_ids = self._sizes.where(self._is_crowded).select("_block")
        skewed_ids = broadcast_if_small(skewed_ids, self.crowded)
        on = expr(f"{self._block} = _block")
        regular, skewed = copy(self), copy(self)
        regular.records, regular.crowded = records.join(skewed_ids, on, "left_anti"), 0
        skewed.records = records.join(skewed_ids, on, "left_semi")
        regular._has_few_crowds = skewed._has_few_crowds = False
        return [regular, skewed]

    def pairs(self) -> DataFrame:
        """Return a pair table of the unique left-right record pairs within each block."""
        if self._has_few_crowds:
            return union_by_name(*[part.pairs() for part in self.parts()])
        records = self._sifted()
        left = records.where("_left")
        right = records.where("_right")
        join_keys = self.key
        if self.crowded:
            left, right = self._tiled(left, right)
            join_keys = [*join_keys, "_row", "_column"]
        num_partitions = self._task_count()
        left = left.repartition(num_partitions, *join_keys)
        right = right.repartition(num_partitions, *join_keys)
        if self._left_within_right and not self.crowded:
            # Filters on generated columns are not pushed down, so both sides reuse one shuffle.
            shuffled = with_costly_columns(
                right, _is_left=col("_left"), _is_right=col("_right")
            )
            left = shuffled.where("_is_left")
            right = shuffled.where("_is_right")
        left = add_side_suffix(left, "l")
        right = add_side_suffix(right, "r")
        same_block = " AND ".join(f"{name}_l = {name}_r" for name in join_keys)
        dedup_condition = "if(_right_l AND _left_r, record_id_l < record_id_r, record_id_l != record_id_r)"
        pairs = left.join(
            right.hint("merge"), expr(f"{same_block} AND {dedup_condition}")
        )
        return with_pair_ids(
            pairs.drop(*[name for name in pairs.columns if name[0] == "_"])
        )

    def pairs_across(self, group: str) -> DataFrame:
        """Return the :meth:`pairs` whose ``group`` column differs or is null on either side.

        When one group dominates a skewed block, nearly all of the block's pairs would be discarded.
        Its largest group is excluded from the left side, so pairs within it are never generated.
        """
        if self._has_few_crowds:
            return union_by_name(*[part.pairs_across(group) for part in self.parts()])
        if self.crowded:
            is_eligible = (
                "may_be_left_l AND may_be_right_r OR may_be_left_r AND may_be_right_l"
            )
            pairs = self._beside_largest(group).pairs().where(is_eligible)
        else:
            pairs = self.pairs()
        return pairs.where(f"({group}_l = {group}_r) IS NOT TRUE")

    def _sifted(self) -> DataFrame:
        if self._needs_sifting:
            bloom_filter = BloomFilter(
                self._sizes.where(self._has_pair).select("_block"), self._paired
            )
            self.records, self._needs_sifting = (
                bloom_filter.split(self.records, self._block)[0],
                False,
            )
        return self.records

    def _beside_largest(self, group: str) -> Blocks:
        records = self._sifted()
        largest_groups = materialize(
            records.dropna(subset=group)
            .groupBy(*self.key, group)
            .agg(expr("count(*) AS members"), expr("count_if(_left) AS lefts"))
            .where(f"lefts > {TILE_ROWS}")
            .groupBy(*self.key)
            .agg(expr(f"max(struct(members, {group})).{group} AS _bulk"))
        )
        joined = records.join(
            broadcast_if_small(largest_groups, largest_groups.count()), self.key, "left"
        )
        return Blocks(
            joined.withColumnsRenamed(
                {"_left": "may_be_left", "_right": "may_be_right"}
            ),
            self.key,
            left=f"if(_bulk IS NULL, may_be_left, NOT {group} <=> _bulk)",
        )

    def _task_count(self) -> int:
        cores = self.records.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(cores, math.ceil(self._work / MIN_ROWS_PER_TASK))
        return min(
            MAX_TASKS, max(1, usable_cores, math.ceil(self._work / ROWS_PER_TASK))
        )

    def _tiled(self, left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
        cores = self.records.sparkSession.sparkContext.defaultParallelism
        target_salts = math.ceil(math.sqrt(TILES_PER_CORE * cores))

        def salt_count_sql(size_col: str) -> str:
            """Return SQL for one side's salt count. Each salt value replicates the other side."""
            capped_salts = f"least(ceil({size_col} / {TILE_ROWS}), {target_salts})"
            return f"int(greatest({capped_salts}, ceil({size_col} / {MAX_TILE_ROWS})))"

        grids = self._sizes.where(self._is_crowded).selectExpr(
            "_block",
            f"{salt_count_sql('lefts')} AS _rows",
            f"{salt_count_sql('rights')} AS _columns",
        )
        grids = broadcast_if_small(grids, self.crowded)

        def salt_and_replicate(
            side: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            return side.join(grids, expr(f"{self._block} = _block"), "left").selectExpr(
                *side.columns,
                f"int(pmod(xxhash64(record_id), greatest({salt_col}s, 1))) AS {salt_col}",
                f"explode(sequence(0, greatest({replica_col}s, 1) - 1)) AS {replica_col}",
            )

        return salt_and_replicate(left, "_row", "_column"), salt_and_replicate(
            right, "_column", "_row"
        )
