"""Registry of streaming jobs, with each job's input feed and output table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from onefold.plans import cases, source_records
from onefold.plans.resolution import Resolution
from onefold.sources.store import TableStore
from onefold.streaming import entities, monitors, records


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition. ``feed`` names the input table whose schema the stream uses."""

    function: Callable[..., StreamingQuery]
    table: str
    feed: str = "merchant_changes"
    needs_snapshot: bool = True

    def start(
        self,
        feed: DataFrame,
        store: TableStore,
        snapshot: Resolution,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume it where it stopped."""
        snapshot_args = [snapshot] if self.needs_snapshot else []
        return self.function(feed, store, *snapshot_args, every=every)


STREAM_JOBS = {
    "normalize_changes": StreamJob(
        records.normalize_changes, records.NORMALIZED, needs_snapshot=False
    ),
    "upsert_records": StreamJob(records.upsert_records, source_records.RECORDS),
    "real_changes": StreamJob(records.filter_real_changes, records.REAL_CHANGES),
    "feed_health": StreamJob(
        monitors.monitor_feed_health, monitors.FEED_HEALTH_TABLE, needs_snapshot=False
    ),
    "duplicate_alerts": StreamJob(
        monitors.alert_on_duplicates, monitors.ALERTS_TABLE, needs_snapshot=False
    ),
    "match_lookup": StreamJob(entities.look_up_matches, entities.LOOKUPS),
    "golden_records": StreamJob(entities.maintain_entities, entities.ENTITIES),
    "steward_decisions": StreamJob(
        entities.close_cases, cases.CASES_TABLE, feed="steward_decisions"
    ),
}
