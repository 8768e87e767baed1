"""Output tables stored as Parquet directories and committed atomically.

Plain Parquet supports neither overwriting a table during a read nor atomic multi-table updates.
Every write therefore goes to a new directory, and a small manifest lists the directories that
make up each table. Changes become visible only when the next manifest is written, so a job that
fails midway publishes nothing. This module never deletes data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from onefold.operators.frames import union_by_name
from onefold.operators.joins import join_sparse
from onefold.operators.ordering import get_latest_rows
from onefold.operators.slots import SLOT, write_by_slot
from onefold.scratch import COMPRESSION_CODEC, releasing_shuffles, new_scratch_path
from onefold.session import run_concurrently
from onefold.sources.files import NumberedFiles, qualify_path, list_subfolders

# Compact this many appended parts, or patches, into one to keep reads cheap.
COMBINE_EVERY = 32
# Rewrite a table once its patch rows exceed this fraction of its base rows.
MAX_PATCHED_SHARE = 0.25


class MissingTable(LookupError):
    """Raised when a requested table has not been published or provided."""


@dataclass
class StoredTable:
    """A table's manifest entry: base ``parts``, and ``patches`` that override rows by ``key``."""

    columns: dict[str, str]
    parts: list[str]
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    appends: int = 0

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


class Release:
    """A snapshot of the tables and their job metadata (``notes``) at one manifest version."""

    def __init__(self, spark: SparkSession, root: str, manifest: Mapping[str, Any]):
        self.spark = spark
        self.root = root
        self.tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        self.notes: dict[str, Any] = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table with its patches applied."""
        if name not in self:
            raise MissingTable(f"no table {name!r} in {self.root}")
        table = self.tables[name]
        base_df = self._scan(table.parts, table.schema)
        if not table.patches:
            return base_df
        upserts = self._newest_patches(table).where("_live").drop("_patch", "_live")
        patched_keys = self._patches(table).select(*table.key, "_patch")
        unchanged = join_sparse(base_df, patched_keys, table.key, "left").where(
            "_patch IS NULL"
        )
        return upserts.unionByName(unchanged.drop("_patch"))

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories. There is only one after a full overwrite."""
        table = self.tables[name]
        return [f"{self.root}/{folder}" for folder in table.parts + table.patches]

    def _scan(self, folders: Sequence[str], schema: str) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _patches(self, table: StoredTable) -> DataFrame:
        return self._scan(table.patches, f"{table.schema}, _patch int, _live boolean")

    def _newest_patches(self, table: StoredTable) -> DataFrame:
        return get_latest_rows(self._patches(table), table.key, ["_patch", "_live"])


class Draft(Release):
    """An uncommitted release. Reads see the draft's own writes."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written data."""
        self.tables[name] = StoredTable(dict(df.dtypes), [self._write(name, df)])
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            *[partial(self.replace, *table) for table in tables.items()]
        )

    def replace_in_sections(self, name: str, sections: Mapping[str, DataFrame]) -> None:
        """Overwrite same-schema tables and expose their union as ``name``, sharing the files."""
        parent_folder = f"{name}/{uuid.uuid4().hex}"

        def write_section(section: str, df: DataFrame) -> None:
            self.tables[section] = StoredTable(
                dict(df.dtypes), [self._write(parent_folder, df)]
            )
            self.tables[name] = StoredTable(dict(df.dtypes), [parent_folder])

        run_concurrently(
            *[partial(write_section, *section) for section in sections.items()]
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only table.

        Parts are compacted in tiers of ``COMBINE_EVERY`` to keep write amplification low.
        """
        if name not in self:
            self.replace(name, df)
            return
        table = self._table_for(name, df)
        if table.patches:
            raise ValueError(f"table {name!r} is kept by key; merge into it instead")
        table.parts.append(self._write(name, df))
        table.appends += 1
        tier_count = table.appends
        while tier_count % COMBINE_EVERY == 0:
            recent_df = self._scan(table.parts[-COMBINE_EVERY:], table.schema)
            table.parts[-COMBINE_EVERY:] = [self._write(name, recent_df)]
            tier_count //= COMBINE_EVERY

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(*[partial(self.append, *table) for table in tables.items()])

    def merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        delete_keys: DataFrame | None = None,
    ) -> None:
        """Delete the rows matching ``delete_keys``, then upsert ``df`` on its non-null key.

        Only the changes are written, as a patch that is merged on read.
        """
        if name not in self:
            self.replace(name, df)
            return
        table = self._table_for(name, df)
        patch = df.selectExpr("*", "true AS _live")
        if delete_keys is not None:
            patch = union_by_name(patch, delete_keys.selectExpr(*key, "false AS _live"))
        table.key = list(key)
        versioned_patch = patch.selectExpr("*", f"{len(table.patches)} AS _patch")
        table.patches.append(self._write(name, versioned_patch))
        if len(table.patches) >= COMBINE_EVERY:
            self._combine_patches(name, table)

    def adopt(self, other: Release) -> None:
        """Register the tables of a store nested under this store's root, without copying data."""
        relative_root = other.root.removeprefix(f"{self.root}/")
        for name, table in other.tables.items():
            parts = [f"{relative_root}/{folder}" for folder in table.parts]
            patches = [f"{relative_root}/{folder}" for folder in table.patches]
            self.tables[name] = StoredTable(table.columns, parts, patches, table.key)

    def _table_for(self, name: str, df: DataFrame) -> StoredTable:
        table = self.tables[name]
        if dict(df.dtypes) != table.columns:
            raise ValueError(
                f"table {name!r} holds {table.columns}, not {dict(df.dtypes)}"
            )
        return table

    def _combine_patches(self, name: str, table: StoredTable) -> None:
        compacted = self._newest_patches(table).selectExpr(
            "* EXCEPT (_patch)", "0 AS _patch"
        )
        table.patches = [self._write(name, compacted)]
        base_row_count = self._scan(table.parts, table.schema).count()
        if self._patches(table).count() > MAX_PATCHED_SHARE * base_row_count:
            self.replace(name, self.read(name))

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        with releasing_shuffles(df.sparkSession):
            if SLOT in df.columns:
                write_by_slot(df, f"{self.root}/{folder}")
            else:
                df.write.parquet(f"{self.root}/{folder}", compression=COMPRESSION_CODEC)
        return folder


class TableStore:
    """Named tables under one root directory, supporting a single writer and concurrent readers.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, root or new_scratch_path(spark, "tables"))
        self._manifests = NumberedFiles(spark, f"{self.root}/_manifests")

    def current(self) -> Release:
        """Return the latest release, a consistent snapshot unaffected by later commits."""
        return Release(self.spark, self.root, self._manifest(self._manifests.last()))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, commit, and return the published data."""
        with self.update() as draft:
            return draft.replace(name, df)

    def unused_folders(self) -> list[str]:
        """List the directories of this store's tables that the latest release does not reference.

        They are safe to delete once no job is writing and no reader holds an earlier release.
        """
        release = self.current()
        referenced = {
            folder for name in release.tables for folder in release.folders(name)
        }
        existing = (
            list_subfolders(self.spark, f"{self.root}/{name}")
            for name in release.tables
        )
        return sorted(set().union(*existing) - referenced)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft and commit it atomically on exit. Nothing is committed on failure."""
        version = self._manifests.last()
        draft = Draft(self.spark, self.root, self._manifest(version))
        yield draft
        tables = {name: asdict(table) for name, table in draft.tables.items()}
        self._manifests.create(
            version + 1, json.dumps({"tables": tables, "notes": draft.notes})
        )

    def _manifest(self, version: int) -> dict[str, Any]:
        return (
            json.loads(self._manifests.read(version))
            if version
            else {"tables": {}, "notes": {}}
        )
