"""Runs used by the built-in queries: the initial snapshot and a follow-up after the change feed."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from onefold.plans.resolution import Resolution
from onefold.sources.inputs import Inputs

SNAPSHOT_TIME = datetime(2026, 1, 1, tzinfo=UTC)
MISSED_RUN_DATE = date(2026, 1, 11)
FOLLOW_UP_TIME = datetime(2026, 2, 1, tzinfo=UTC)


def create_snapshot_run(spark: SparkSession, data_dir: str) -> Resolution:
    """Create a resolution run over the snapshot using the default rule version."""
    return Resolution(Inputs.from_parquet(spark, data_dir), SNAPSHOT_TIME)


def create_follow_up_run(snapshot_run: Resolution) -> Resolution:
    """Create an incremental run that applies the entire change feed to the snapshot."""
    return snapshot_run.after(snapshot_run.inputs["merchant_changes"], FOLLOW_UP_TIME)
