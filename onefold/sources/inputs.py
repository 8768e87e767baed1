"""Load a job's input tables from Parquet paths, catalog tables or DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from onefold.session import apply_defaults, run_concurrently
from onefold.sources.files import qualify_path
from onefold.sources.schemas import TABLE_SCHEMAS, conform_to_schema, quoted
from onefold.sources.store import MissingTable, Release


@dataclass(frozen=True)
class ParquetPath:
    """Path to a Parquet file or directory."""

    path: str


Source = ParquetPath | DataFrame | str
ColumnMappings = Mapping[str, Mapping[str, str]]


class Inputs:
    """Input tables by name, each loaded lazily and validated against its schema.

    A string source is a catalog table name, such as ``silver.merchants``. ``columns`` maps
    declared column names to source column names for each table. Because every job creates its
    inputs first, the constructor also applies defaults for any unset session tuning settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, Source],
        columns: ColumnMappings | None = None,
    ):
        self.spark = apply_defaults(spark)
        self.columns = dict(columns or {})
        self._sources = dict(sources)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Inputs:
        """Create inputs from tables stored as ``<folder>/<name>.parquet``."""
        return cls(
            spark,
            {name: ParquetPath(f"{folder}/{name}.parquet") for name in TABLE_SCHEMAS},
        )

    @classmethod
    def from_store(cls, release: Release) -> Inputs:
        """Create inputs from tables written to a table store by a full load."""
        names = [name for name in TABLE_SCHEMAS if name in release]
        return cls(
            release.spark, {name: ParquetPath(*release.folders(name)) for name in names}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(
                self._read(name), name, self.columns.get(name)
            )
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Load several tables, listing files and validating schemas concurrently."""
        return run_concurrently(*[partial(self.__getitem__, name) for name in names])

    def sql_name(self, name: str) -> str:
        """Return a table's SQL identifier for use in a view definition."""
        match self._sources.get(name):
            case ParquetPath(path):
                return f"parquet.{quoted(qualify_path(self.spark, path))}"
            case str(table):
                return table
        raise MissingTable(f"a view needs {name!r} as a path or a catalog table")

    def replacing(
        self, columns: ColumnMappings | None = None, **sources: Source
    ) -> Inputs:
        """Return a copy with the given sources or column mappings overridden."""
        inherited = {
            name: mapping
            for name, mapping in self.columns.items()
            if name not in sources
        }
        return Inputs(
            self.spark, self._sources | sources, inherited | dict(columns or {})
        )

    def _read(self, name: str) -> DataFrame:
        match self._sources.get(name):
            case None:
                raise MissingTable(f"the inputs have no table {name!r}")
            case ParquetPath(path):
                return self.spark.read.parquet(path)
            case str(table):
                return self.spark.table(table)
            case df:
                return df
