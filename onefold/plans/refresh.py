"""Full refresh: write all resolution tables stage by stage, then publish them atomically.

Each run checkpoints its completed stages in its own store, so an interrupted run resumes when
restarted with the same ID. Readers of the main store see the previous run's tables until the last
stage completes, and then see all the new tables at once.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime

from onefold.graph.components import connected_components, attach_cluster_ids
from onefold.graph.edges import spanning_edges_from_evidence, effective_merge_decisions
from onefold.operators import matching, outputs, review
from onefold.operators.current import MATCH_COLUMNS, get_excluded_rows
from onefold.operators.evidence import EVIDENCE_COLUMNS
from onefold.plans.resolution import Resolution
from onefold.session import run_concurrently
from onefold.sources.schemas import ADDRESS_VALUES, MERCHANT_VALUES
from onefold.sources.store import Draft, Release, TableStore
from onefold.vocabulary import EXACT_TIER, FUZZY_TIER

log = logging.getLogger(__name__)

REQUIRED_INPUTS = (
    "merchants",
    "merchant_addresses",
    "steward_decisions",
    "field_weights",
    "match_thresholds",
    "source_priority",
)


def write_records(run: Resolution, draft: Draft) -> None:
    """Write the current records and the source rows excluded from them."""
    merchants = run.inputs["merchants"]
    addresses = run.inputs["merchant_addresses"]
    draft.replace_all(
        {
            "current_records": run.current,
            "set_aside_merchants": get_excluded_rows(merchants, MERCHANT_VALUES),
            "set_aside_addresses": get_excluded_rows(addresses, ADDRESS_VALUES),
        }
    )


def _write_normalized(run: Resolution, draft: Draft) -> None:
    run_concurrently(
        lambda: write_records(run, draft),
        lambda: draft.replace("normalize_records", run.normalized),
    )


def _write_evidence(run: Resolution, draft: Draft) -> None:
    records = draft.read("current_records").selectExpr(*MATCH_COLUMNS)
    draft.replace(
        "match_evidence", run.evidence_for(records).selectExpr(*EVIDENCE_COLUMNS)
    )


def _write_cases(run: Resolution, draft: Draft) -> None:
    evidence = draft.read("match_evidence")
    candidates = evidence.withColumnRenamed("weighted_score", "raw_score")
    candidates = candidates.selectExpr(*matching.CANDIDATE_COLUMNS)
    tiers = {"exact_pairs": EXACT_TIER, "fuzzy_pairs": FUZZY_TIER}
    sections = {
        name: candidates.where(f"tier = '{tier}'") for name, tier in tiers.items()
    }
    run_concurrently(
        lambda: draft.replace_in_sections("candidate_pairs", sections),
        lambda: draft.replace("review_cases", review.review_cases(evidence)),
    )


def _write_ledger(run: Resolution, draft: Draft) -> None:
    cases = draft.read("review_cases")
    draft.replace("decision_ledger", review.decision_ledger(run.decisions, cases))


def _write_clusters(run: Resolution, draft: Draft) -> None:
    merge_edges = effective_merge_decisions(
        draft.read("decision_ledger"), by=matching.PAIR
    )
    records = draft.read("current_records")
    edges = spanning_edges_from_evidence(
        draft.read("match_evidence"), records, run.rules
    ).union(merge_edges)
    draft.replace(
        "cluster_records", connected_components(records.select("record_id"), edges)
    )


def _write_golden(run: Resolution, draft: Draft) -> None:
    members = attach_cluster_ids(
        draft.read("current_records"), draft.read("cluster_records")
    )
    golden = outputs.golden_records(members, run.source_ranks)
    draft.replace_all(
        {
            "golden_records": golden,
            "crosswalk": outputs.crosswalk(golden, members, run.run_date),
        }
    )


def _write_consumer_tables(run: Resolution, draft: Draft) -> None:
    draft.replace_all(
        {
            "enrich_records": outputs.enrich_records(
                draft.read("crosswalk"), *run.staged
            ),
            "entity_dimension": outputs.entity_dimension(
                draft.read("golden_records"), run.run_ts
            ),
        }
    )


Stage = Callable[[Resolution, Draft], None]
STAGES: dict[str, Stage] = {
    "records": _write_normalized,
    "evidence": _write_evidence,
    "cases": _write_cases,
    "ledger": _write_ledger,
    "clusters": _write_clusters,
    "golden": _write_golden,
    "consumers": _write_consumer_tables,
}


def get_run_store(store: TableStore, run_id: str) -> TableStore:
    """Return the store where a run checkpoints its completed stages."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
        raise ValueError(
            f"run id {run_id!r} cannot name a folder; use letters, digits and hyphens"
        )
    return TableStore(store.spark, f"{store.root}/runs/{run_id}")


def resolve(
    run: Resolution,
    store: TableStore,
    run_id: str | None = None,
    stop_after: str | None = None,
    stages: Mapping[str, Stage] = STAGES,
) -> Release:
    """Write and publish all tables of ``run``, replacing the store's previous versions.

    Passing the ``run_id`` of an interrupted run resumes it, reusing its completed stages, timestamp
    and rule version. Passing the ID of a published run is a no-op. ``stop_after`` pauses after the
    given stage without publishing; decisions made while paused after ``cases`` apply on resume.
    """
    if stop_after not in (None, *stages):
        raise ValueError(f"no stage {stop_after!r}; the stages are {', '.join(stages)}")
    run_id = run_id or uuid.uuid4().hex
    if run_id in store.current().notes.get("published_runs", []):
        return store.current()

    run_store = get_run_store(store, run_id)
    run = _initialize_run(run, run_store, run_id)
    for name, write_stage in stages.items():
        if name not in run_store.current().notes["finished_stages"]:
            log.info("run %s: writing stage %s", run_id, name)
            with run_store.update() as draft:
                write_stage(run, draft)
                draft.notes["finished_stages"].append(name)
        if name == stop_after:
            return run_store.current()

    with store.update() as draft:
        draft.adopt(run_store.current())
        draft.notes.setdefault("published_runs", []).append(run_id)
    return store.current()


def _initialize_run(run: Resolution, run_store: TableStore, run_id: str) -> Resolution:
    """Validate inputs and rules up front, and pin the run's timestamp and rule version."""
    metadata = run_store.current().notes
    if metadata:
        run_ts = datetime.fromisoformat(metadata["run_ts"])
        run = replace(run, run_ts=run_ts, version=metadata["rule_version"])
    run.inputs.open(*REQUIRED_INPUTS)
    run.need("weights", "thresholds", "source_ranks")
    if not metadata:
        with run_store.update() as draft:
            draft.notes.update(
                run_id=run_id,
                run_ts=run.run_ts.isoformat(),
                rule_version=run.version,
                finished_stages=[],
            )
    return run
