"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

# Performance tuning only; none of these settings affects results.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Record IDs share long prefixes and sort slowly, so use hash joins for small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Compressed IDs are small but expensive to process, so preserve parallelism in small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Cap Arrow batch size, since 10,000 long strings would use a lot of executor off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Unlike legacy INT96, this encoding supports Parquet row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# These can only be set when a session starts.
STARTUP_DEFAULTS = {
    # A single resolution run exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints that a long-running stream no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "onefold", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_DEFAULTS | settings
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults without overriding explicit session settings."""
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle.

    Results are returned in input order, and the first failure in that order is raised.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
