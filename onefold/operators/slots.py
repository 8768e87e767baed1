"""Look up a small set of keys in a large Parquet table without a full scan.

The table has a ``slot`` column containing the hash of the lookup key, and is written in small pages
sorted by that column. Parquet statistics then let the reader skip pages with no requested slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from onefold.operators.joins import KeySet
from onefold.scratch import COMPRESSION_CODEC

SLOT = "slot"
PAGE_ROWS = 1_000
# Above this limit, an IN filter would read most pages anyway, so a join is used instead.
MAX_LISTED_SLOTS = 2_000


def with_slot(df: DataFrame, key: str) -> DataFrame:
    """Add a ``slot`` column containing the hash of the SQL expression ``key``."""
    return df.withColumn(SLOT, expr(f"xxhash64({key})"))


def write_by_slot(df: DataFrame, path: str) -> None:
    """Write a new Parquet directory, sorted by slot within partitions to enable page skipping."""
    sorted_df = df.hint("rebalance", SLOT).sortWithinPartitions(SLOT)
    writer = sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
    writer.parquet(path, compression=COMPRESSION_CODEC)


class Slots:
    """The distinct slots (key hashes) of a DataFrame, used as a lookup filter."""

    def __init__(self, df: DataFrame, key: str):
        slots = with_slot(df, key).select(SLOT).distinct()
        self._listed = slots.limit(MAX_LISTED_SLOTS + 1).toArrow()[SLOT].to_pylist()
        self._joined = KeySet(slots) if len(self._listed) > MAX_LISTED_SLOTS else None

    def of(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to these slots. Hash collisions may return rows for other keys too."""
        if self._joined is not None:
            return self._joined.keep(table, SLOT)
        slot_literals = ", ".join(f"{slot}L" for slot in self._listed)
        return table.where(f"{SLOT} IN ({slot_literals})" if slot_literals else "false")
