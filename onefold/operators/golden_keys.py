"""Generate golden keys and keep them stable across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit

from onefold.operators.joins import join_summary, split_by_affected_groups
from onefold.operators.ordering import number_rows
from onefold.scratch import materialize

# A golden key is a prefix, a hyphen and a zero-padded number, such as ENT-000000001.
KEY_PREFIX = "ENT"
KEY_DIGITS = 9


class GoldenKeyError(RuntimeError):
    """Raised when a new key would overflow the key format or collide with an existing key."""


def generate_keys(
    clusters: DataFrame,
    prefix: str = KEY_PREFIX,
    width: int = KEY_DIGITS,
    after: int = 0,
) -> tuple[DataFrame, int]:
    """Assign sequential keys in ``cluster_id`` order, starting at ``after + 1``.

    Expects one row per cluster. Returns the keyed rows and the highest key number issued.
    """
    numbered, count = number_rows(clusters, ["cluster_id"], "position")
    if after + count >= 10**width:
        raise GoldenKeyError(f"key number {after + count} does not fit {width} digits")
    padded_number = expr(f"lpad(string(position + {after}), {width}, '0')")
    keyed = numbered.withColumn("golden_key", concat(lit(f"{prefix}-"), padded_number))
    return keyed.drop("position"), after + count


def assign_stable_keys(
    clusters: DataFrame, previous_keys: DataFrame, prefix: str, highest: int
) -> tuple[DataFrame, int]:
    """Assign keys to clusters based on the previous ``record_id`` to ``golden_key`` mapping.

    Each previous key is a candidate for the cluster with the largest share of its former members.
    A cluster keeps its lowest candidate key and the rest are retired. Clusters with no candidate
    get new keys above the high-water mark ``highest``, so retired keys are never reused.

    Returns one row per cluster and the new high-water mark.
    """
    overlap = materialize(
        clusters.join(previous_keys, "record_id", "full")
        .groupBy("cluster_id", "golden_key")
        .agg(expr("count(*) AS members"))
    )
    current_overlap = overlap.where("cluster_id IS NOT NULL")
    candidate_keys = (
        current_overlap.where("golden_key IS NOT NULL")
        .groupBy("golden_key")
        .agg(expr("min_by(cluster_id, struct(-members, cluster_id)) AS cluster_id"))
    )
    status_expr = (
        "CASE count(golden_key) WHEN 0 THEN 'NEW' WHEN 1 THEN 'KEPT' ELSE 'MERGED' END"
    )
    assignments = materialize(
        candidate_keys.unionByName(
            current_overlap.drop("golden_key"), allowMissingColumns=True
        )
        .groupBy("cluster_id")
        .agg(
            expr("min(golden_key) AS golden_key"),
            expr(f"{status_expr} AS key_status"),
            expr("sum(members) AS members"),
        )
    )
    new_keys, highest = generate_keys(
        assignments.where("golden_key IS NULL"), prefix, after=highest
    )
    collision = (
        new_keys.join(overlap, "golden_key", "left_semi")
        .agg(F.min("golden_key"))
        .first()[0]
    )
    if collision:
        raise GoldenKeyError(f"{collision} has been issued before")
    return assignments.where("golden_key IS NOT NULL").unionByName(new_keys), highest


def detect_merges_and_splits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find keys that merged or split between two ``record_id`` to ``golden_key`` mappings.

    Returns one row per (old key, new key) pair, with the record count for that transition.
    """
    old = before.selectExpr("record_id", "golden_key AS old_key")
    new = after.selectExpr("record_id", "golden_key AS new_key")
    key_pairs = materialize(
        new.join(old, "record_id", "left")
        .groupBy("old_key", "new_key")
        .agg(expr("count(*) AS records"))
    )
    key_pairs, _ = split_by_affected_groups(key_pairs, "old_key", "new_key")
    transitions = key_pairs.where("old_key IS NOT NULL")
    merged = (
        transitions.groupBy("new_key")
        .agg(expr("count(*) > 1 AS merged"))
        .where("merged")
    )
    split = (
        transitions.groupBy("old_key").agg(expr("count(*) > 1 AS split")).where("split")
    )
    active_keys = key_pairs.selectExpr(
        "new_key AS old_key", "true AS in_use"
    ).distinct()
    events = join_summary(
        join_summary(transitions, merged, "new_key", "left"), split, "old_key", "left"
    )
    return join_summary(
        events.where("merged OR split"), active_keys, "old_key", "left"
    ).selectExpr(
        "old_key",
        "new_key",
        "CASE WHEN merged AND split THEN 'BOTH' WHEN merged THEN 'MERGE' ELSE 'SPLIT' END AS event",
        "records",
        "in_use IS NULL AS old_key_retired",
    )
