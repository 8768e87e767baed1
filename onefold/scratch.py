"""Materialize intermediate results in the cluster's shared checkpoint directory.

Nothing is cached on executors, so losing an executor only requires retrying its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from onefold.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Unlike Parquet's default, this codec compresses hexadecimal digests and IDs well.
COMPRESSION_CODEC = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory; a cluster must configure a shared one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="onefold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup right after execution for plans created in this block.

    Use this for plans whose output is persisted and never recomputed. Without it, shuffle files
    accumulate until garbage collection. An explicit session setting is not overridden.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to compute it once and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    with releasing_shuffles(df.sparkSession):
        # The cleanup setting is read at DataFrame creation, so create a new one with select.
        return df.select("*").checkpoint()


def materialize_as_table(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, for state in iterative algorithms.

    A checkpoint from :func:`materialize` inherits its plan's size estimate, which compounds with
    each iteration; a written table reports its actual size.
    """
    path = new_scratch_path(df.sparkSession, "state")
    with releasing_shuffles(df.sparkSession):
        df.write.options(**parquet_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize a large, wide DataFrame as compressed Parquet; checkpoints are uncompressed."""
    return materialize_as_table(df, compression=COMPRESSION_CODEC)
