"""Queries that incrementally update the snapshot run's stored results from the change feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from onefold.operators import history as periods
from onefold.operators.changes import filter_valid_changes, get_latest_changes
from onefold.operators.golden_keys import detect_merges_and_splits
from onefold.plans import history, source_records, stored_clusters, stored_evidence
from onefold.queries.runs import (
    FOLLOW_UP_TIME,
    MISSED_RUN_DATE,
    create_follow_up_run,
    create_snapshot_run,
)
from onefold.scratch import materialize
from onefold.session import run_concurrently
from onefold.sources.store import TableStore


def apply_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the snapshot records, then merge in the change feed's inserts, updates and deletes."""
    run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    if source_records.RECORDS not in store.current():
        with store.update() as draft:
            source_records.store_snapshot(draft, run.rows)
    with store.update() as draft:
        source_records.merge_changes(draft, run.inputs["merchant_changes"])
    return store.read(source_records.RECORDS).drop("record_id")


def detect_changed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store fingerprints before and after the change feed, and return the records that differ."""
    snapshot_run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    source_records.compare_with_last_run(store, snapshot_run.rows)
    return source_records.compare_with_last_run(
        store, create_follow_up_run(snapshot_run).rows
    )


def incremental_evidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the snapshot evidence, then rescore only the pairs affected by the change feed."""
    snapshot_run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    for run in (snapshot_run, create_follow_up_run(snapshot_run)):
        stored_evidence.update_evidence(store, run)
    return store.read(stored_evidence.EVIDENCE_TABLE)


def incremental_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the snapshot clusters, then merge or split only those affected by the change feed."""
    run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    with store.update() as draft:
        snapshot_members, latest_changes = run_concurrently(
            lambda: stored_clusters.store_clusters(draft, run),
            lambda: materialize(get_latest_changes(run.inputs["merchant_changes"])),
        )
    with store.update() as draft:
        stored_clusters.apply_to_clusters(draft, run, latest_changes)
    previous_clusters = snapshot_members.selectExpr(
        "record_id", "cluster_id AS previous_cluster_id"
    )
    current_clusters = store.read(stored_clusters.MEMBERS).select(
        "record_id", "cluster_id"
    )
    return current_clusters.join(previous_clusters, "record_id", "left")


def onboard_new_source(
    spark: SparkSession, data_dir: str, output: str | None = None, system: str = "ASSET"
) -> DataFrame:
    """Store clusters for all other sources, onboard ``system``, and report how its records match."""
    run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    merchants = run.inputs["merchants"]
    addresses = run.inputs["merchant_addresses"]
    is_new = col("source_system") == system
    existing_inputs = run.inputs.replacing(
        merchants=merchants.where(~is_new), merchant_addresses=addresses.where(~is_new)
    )
    baseline_run = replace(run, inputs=existing_inputs)
    with store.update() as draft:
        stored_clusters.store_clusters(draft, baseline_run)
    return stored_clusters.onboard_source(
        store, baseline_run, merchants.where(is_new), addresses.where(is_new)
    )


def evidence_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the evidence audit trail for both runs. A replayed run is stored only once."""
    snapshot_run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    follow_up_run = create_follow_up_run(snapshot_run)
    run_concurrently(lambda: snapshot_run.evidence, lambda: follow_up_run.evidence)
    for run_id, run in ((1, snapshot_run), (2, follow_up_run), (2, follow_up_run)):
        stored_evidence.append_evidence(store, run, run_id)
    return store.read(stored_evidence.EVIDENCE_HISTORY_TABLE)


def stable_golden_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each entity's golden key after the change feed: retained, merged or newly assigned."""
    return _store_snapshot_and_follow_up(spark, data_dir, output).read(history.KEYS)


def crosswalk_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the crosswalk across both runs, with changed mappings closed and new ones opened."""
    return _reorder_crosswalk_columns(
        _store_snapshot_and_follow_up(spark, data_dir, output).read(history.CROSSWALK)
    )


def dimension_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the merchant dimension across both runs as SCD Type 2 history on stable keys."""
    return _store_snapshot_and_follow_up(spark, data_dir, output, dimension=True).read(
        history.DIMENSION
    )


def entity_merges_and_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return golden keys merged or split by the change feed, with counts of reassigned records."""
    crosswalk = _store_snapshot_and_follow_up(spark, data_dir, output).read(
        history.CROSSWALK
    )
    previous_keys = periods.keys_before(crosswalk, FOLLOW_UP_TIME.date())
    return detect_merges_and_splits(previous_keys, periods.active_keys(crosswalk))


def backfill_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a missed run between the snapshot and follow-up, and return the crosswalk history."""
    run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    history.backfill(store, run, [MISSED_RUN_DATE], FOLLOW_UP_TIME, dimension=False)
    return _reorder_crosswalk_columns(store.read(history.CROSSWALK))


def golden_key_as_of(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the record's point-in-time and current golden keys for each valid change event."""
    changes = filter_valid_changes(
        create_snapshot_run(spark, data_dir).inputs["merchant_changes"]
    )
    events = changes.select("change_id", "record_id", "last_modified_ts").distinct()
    crosswalk = backfill_runs(spark, data_dir, output)
    return periods.golden_key_as_of(events, crosswalk, "last_modified_ts").drop(
        "last_modified_ts"
    )


def _store_snapshot_and_follow_up(
    spark: SparkSession, data_dir: str, output: str | None, dimension: bool = False
) -> TableStore:
    snapshot_run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    history.record_runs(
        store, [snapshot_run, create_follow_up_run(snapshot_run)], dimension
    )
    return store


def _reorder_crosswalk_columns(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.selectExpr("golden_key", "* EXCEPT (golden_key)")
