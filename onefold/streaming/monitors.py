"""Streaming monitors for the change feed: hourly health metrics and duplicate tax id alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from onefold.operators.changes import (
    IS_DELETE,
    IS_UPSERT,
    IS_VALID_CHANGE,
    normalize_upserts,
)
from onefold.operators.frames import union_by_name
from onefold.operators.joins import Blocks, broadcast_if_small, get_distinct_keys
from onefold.operators.matching import PAIR
from onefold.operators.normalize import validate_identifier
from onefold.scratch import materialize
from onefold.session import run_concurrently
from onefold.sources.store import Draft, TableStore
from onefold.streaming.feed import keep_current
from onefold.streaming.records import first_deliveries

FEED_HEALTH_TABLE = "feed_health"
COUNTED_CHANGES_TABLE = "counted_changes"
ALERTS_TABLE = "duplicate_alerts"
TAX_ID_OCCURRENCES_TABLE = "tax_id_sightings"

_HOUR_MICROS = 3_600_000_000
LATE_AFTER_HOURS = 1
DUPLICATE_WINDOW_HOURS = 24

# SQL predicate for each metric counted per source and hour.
_CHANGE_COUNTS = {
    "changes": "change_id IS NOT NULL",
    "upserts": f"{IS_VALID_CHANGE} AND {IS_UPSERT}",
    "deletes": f"{IS_VALID_CHANGE} AND {IS_DELETE}",
    "rejected": f"change_id IS NOT NULL AND NOT {IS_VALID_CHANGE}",
    "invalid_ids": f"{IS_VALID_CHANGE} AND {IS_UPSERT} AND NOT ein_valid",
    "late_changes": "unix_micros(received_ts) - unix_micros(last_modified_ts)"
    f" > {LATE_AFTER_HOURS * _HOUR_MICROS}",
}


def monitor_feed_health(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Track volume, lateness and tax id quality per source and event-time hour (UTC).

    A late change is counted in its event-time hour, regardless of how late it arrives.
    """
    key = ["source_system", "hour_start"]
    hour_sql = f"timestamp_micros({_window_start_sql(_HOUR_MICROS)}) AS hour_start"

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        new_changes = materialize(first_deliveries(draft, COUNTED_CHANGES_TABLE, batch))
        deliveries = batch.selectExpr("source_system", hour_sql, "true AS delivery")
        counts = (
            union_by_name(
                validate_identifier(new_changes).selectExpr("*", hour_sql), deliveries
            )
            .groupBy(*key)
            .agg(
                expr("count(delivery) AS deliveries"),
                *[
                    expr(f"count_if({cond}) AS {name}")
                    for name, cond in _CHANGE_COUNTS.items()
                ],
            )
        )
        run_concurrently(
            lambda: _accumulate(draft, FEED_HEALTH_TABLE, counts, key, F.sum),
            lambda: draft.append(
                COUNTED_CHANGES_TABLE, new_changes.select("change_id")
            ),
        )

    return keep_current("feed_health", feed, store, apply_batch, every=every)


def alert_on_duplicates(
    feed: DataFrame,
    store: TableStore,
    hours: int = DUPLICATE_WINDOW_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each pair of records seen with the same valid tax id within ``hours``.

    Changes are grouped into tumbling windows of that length, keeping each record's first and last
    timestamp per window. No collision is missed, and a frequently updated record is compared once
    per window instead of once per change.
    """
    window = hours * _HOUR_MICROS

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        new_occurrences = materialize(
            normalize_upserts(batch)
            .where("ein_valid")
            .groupBy(
                "ein_hash", "record_id", expr(f"{_window_start_sql(window)} AS period")
            )
            .agg(
                expr("unix_micros(min(last_modified_ts)) AS first"),
                expr("unix_micros(max(last_modified_ts)) AS last"),
            )
        )
        occurrences = new_occurrences.selectExpr("*", "true AS is_new")
        if TAX_ID_OCCURRENCES_TABLE in draft:
            periods_sql = f"explode(sequence(period - {window}, period + {window}, {window})) AS period"
            join_keys = get_distinct_keys(
                new_occurrences.selectExpr("ein_hash", periods_sql)
            )
            occurrences = union_by_name(
                occurrences,
                draft.read(TAX_ID_OCCURRENCES_TABLE).join(
                    join_keys, join_keys.columns, "semi"
                ),
            )

        def upsert_alerts() -> None:
            exploded = occurrences.selectExpr(
                "*", f"explode(array(period, period + {window})) AS slot"
            )
            alerts = (
                Blocks(exploded, ["ein_hash", "slot"], "is_new")
                .pairs()
                .where(f"greatest(first_l - last_r, first_r - last_l) <= {window}")
                .groupBy(*PAIR, expr("ein_hash_l AS ein_hash"))
                .agg(
                    expr(
                        "timestamp_micros(min(greatest(first_l, first_r))) AS first_seen"
                    )
                )
            )
            _accumulate(draft, ALERTS_TABLE, alerts, [*PAIR, "ein_hash"], F.min)

        run_concurrently(
            upsert_alerts,
            lambda: draft.append(TAX_ID_OCCURRENCES_TABLE, new_occurrences),
        )

    return keep_current("duplicate_alerts", feed, store, apply_batch, every=every)


def _window_start_sql(micros: int) -> str:
    return (
        f"unix_micros(last_modified_ts) - pmod(unix_micros(last_modified_ts), {micros})"
    )


def _accumulate(
    draft: Draft,
    table: str,
    df: DataFrame,
    key: list[str],
    agg_func: Callable[[str], Column],
) -> None:
    """Upsert ``df``, aggregating its non-key columns with the stored values for the same key."""
    if table in draft:
        df = materialize(df)
        aggregates = [
            agg_func(name).alias(name) for name in df.columns if name not in key
        ]
        keys = broadcast_if_small(df.select(*key), df.count())
        df = (
            union_by_name(df, draft.read(table).join(keys, key, "semi"))
            .groupBy(*key)
            .agg(*aggregates)
        )
    draft.merge(table, df, key)
