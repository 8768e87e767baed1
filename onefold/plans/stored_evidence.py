"""Persist match evidence in an incrementally updated current table and an append-only history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from onefold.operators.changes import CONTENT_STRUCT
from onefold.operators.current import MATCH_COLUMNS
from onefold.operators.evidence import assign_bands
from onefold.operators.frames import union_by_name
from onefold.operators.joins import KeySet
from onefold.operators.matching import COMPONENTS, PAIR, candidate_pairs
from onefold.operators.normalize import with_normalized_columns
from onefold.plans.resolution import Resolution
from onefold.scratch import materialize
from onefold.session import run_concurrently
from onefold.sources.store import TableStore
from onefold.vocabulary import FUZZY_TIER

EVIDENCE_TABLE = "current_evidence"
# Each record's state when last scored, and the timestamp of the run that detected its last change.
SCORED_RECORDS_TABLE = "scored_records"
EVIDENCE_HISTORY_TABLE = "evidence_history"

_OUTCOME_COLUMNS = ("weighted_score", "ein_status", "band")


def update_evidence(store: TableStore, run: Resolution) -> None:
    """Update the stored evidence for ``run``, rescoring only pairs that involve a changed record.

    The first run, or a run with different rules, scores all pairs. The content fingerprint does not
    distinguish nulls from empty strings but scoring does, so change detection also compares a hash
    of the match columns.
    """
    records = with_normalized_columns(run.rows, run.cleaning).selectExpr(
        *MATCH_COLUMNS,
        f"{CONTENT_STRUCT} AS content",
        f"md5(to_json(struct({', '.join(MATCH_COLUMNS)}))) AS compared",
    )
    records = records.withColumn("changed_at", lit(run.run_ts))
    state_columns = ["record_id", "content", "compared", "changed_at"]
    with store.update() as draft:
        if draft.notes.get("evidence_rules") != repr(run.rules):
            records = materialize(records)
            run_concurrently(
                lambda: draft.replace(
                    EVIDENCE_TABLE, _compute_evidence(records, run, "true")
                ),
                lambda: draft.replace(
                    SCORED_RECORDS_TABLE, records.select(*state_columns)
                ),
            )
            draft.notes["evidence_rules"] = repr(run.rules)
            return

        previous_state = draft.read(SCORED_RECORDS_TABLE).selectExpr(
            "record_id", "struct(*) AS was"
        )
        record_diff = materialize(
            records.join(previous_state, "record_id", "full").selectExpr(
                "* EXCEPT (changed_at, was)",
                "if(content <=> was.content, was.changed_at, changed_at) AS changed_at",
                "NOT (content <=> was.content AND compared <=> was.compared) AS changed",
            )
        )
        active_records = record_diff.where("content IS NOT NULL")
        changed_ids = record_diff.where("changed").select("record_id")
        changed_key_set, rescored_pairs = run_concurrently(
            lambda: KeySet(changed_ids),
            lambda: _compute_evidence(active_records, run, "changed"),
        )
        stale_pairs = union_by_name(
            *[
                changed_key_set.keep(draft.read(EVIDENCE_TABLE), id_column)
                for id_column in PAIR
            ]
        )
        new_state = active_records.where("changed").select(*state_columns)
        run_concurrently(
            lambda: draft.merge(EVIDENCE_TABLE, rescored_pairs, PAIR, stale_pairs),
            lambda: draft.merge(
                SCORED_RECORDS_TABLE, new_state, ["record_id"], changed_ids
            ),
        )


def append_evidence(store: TableStore, run: Resolution, run_id: int) -> None:
    """Append a run's evidence and score components to the history. Idempotent per ``run_id``."""
    if run_id in store.current().notes.get("evidence_runs", []):
        return
    rows = run.evidence.selectExpr(
        f"{run_id:d} AS run_id",
        *PAIR,
        "tier",
        "rule",
        *[f"if(tier = '{FUZZY_TIER}', {name}, NULL) AS {name}" for name in COMPONENTS],
        *_OUTCOME_COLUMNS,
        "rule_version",
        "scored_at",
    )
    with store.update() as draft:
        draft.append(EVIDENCE_HISTORY_TABLE, rows)
        draft.notes.setdefault("evidence_runs", []).append(run_id)


def _compute_evidence(
    records: DataFrame, run: Resolution, record_predicate: str
) -> DataFrame:
    scored_pairs = candidate_pairs(records, run.rules.weights, record_predicate)
    return assign_bands(scored_pairs, run.rules.thresholds).selectExpr(
        *PAIR,
        "tier",
        "rule",
        *_OUTCOME_COLUMNS,
        "greatest(changed_at_l, changed_at_r) AS scored_at",
    )
