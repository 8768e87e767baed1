"""Queries for data stewards who review ambiguous record pairs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from onefold.graph.paths import shortest_paths
from onefold.graph.reports import compare_clusterings
from onefold.operators import review, worklists
from onefold.operators.matching import PAIR
from onefold.plans import cases, stored_clusters
from onefold.quality.checks import check_kept_separate
from onefold.queries.runs import create_snapshot_run
from onefold.scratch import materialize, materialize_compressed
from onefold.session import run_concurrently
from onefold.sources.store import TableStore


def review_cases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one open case, with its reason, for each pair that needs manual review."""
    return TableStore(spark, output).replace(
        "review_cases", create_snapshot_run(spark, data_dir).cases
    )


def decision_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the decisions on current cases, each with its record pair."""
    ledger = create_snapshot_run(spark, data_dir).ledger
    return TableStore(spark, output).replace("decision_ledger", ledger)


def standing_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective decision for each pair, whether or not it is still under review."""
    return review.get_effective_decisions(
        *create_snapshot_run(spark, data_dir).need("decisions", "records")
    )


def case_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the review cases and mark those with an effective decision as decided."""
    run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    with store.update() as draft:
        cases.store_cases(draft, run.cases)
        cases.merge_decisions(draft, run.decisions)
    return store.read(cases.CASES_TABLE)


def unmatched_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions that a run would silently drop, with the reason for each."""
    run = create_snapshot_run(spark, data_dir)
    return review.get_unmatched_decisions(*run.need("decisions", "records", "rules"))


def steward_review_cycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve without decisions, open review cases, apply the decisions and report the changes."""
    run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    stored_clusters.open_review(store, run)
    return stored_clusters.close_review(store, run.decisions)


def incremental_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = date(2025, 10, 1),
    withdrawn_steward: str = "reviewer_01",
) -> DataFrame:
    """Write baseline clusters, update them incrementally and report the changes.

    The update adds decisions made on or after ``since`` and withdraws those made by
    ``withdrawn_steward``.
    """
    run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    is_new = coalesce(col("decided_at") >= since, lit(False))
    prior_decisions = run.decisions.where(~is_new)
    new_decisions = run.decisions.where(is_new)
    baseline_run = replace(
        run, inputs=run.inputs.replacing(steward_decisions=prior_decisions)
    )
    with store.update() as draft:
        baseline_clusters = stored_clusters.store_clusters(draft, baseline_run)
    withdrawn = run.decisions.where(col("decided_by") == withdrawn_steward)
    with store.update() as draft:
        stored_clusters.revise_decisions(
            draft, baseline_run.rules, new_decisions, withdrawn
        )
    return compare_clusterings(baseline_clusters, store.read(stored_clusters.MEMBERS))


def entity_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group open cases into one ranked review task per entity pair."""
    run = create_snapshot_run(spark, data_dir)

    def get_undecided_pairs() -> DataFrame:
        scored = run.pairs_under_review.select(*PAIR, "weighted_score", "ein_status")
        with_decisions = review.with_effective_decision(
            materialize_compressed(scored), run.decisions
        )
        return with_decisions.where("decision IS NULL").select(scored.columns)

    return worklists.entity_review_queue(
        *run_concurrently(get_undecided_pairs, lambda: run.clusters)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of pairs from each rule and band for manual audit."""
    run = create_snapshot_run(spark, data_dir)
    return worklists.audit_sample(run.evidence, run.records)


def explain_breach_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest match path for each pair that violates a keep-separate decision."""
    run = create_snapshot_run(spark, data_dir)
    ledger, clusters = run_concurrently(
        lambda: materialize(run.ledger),
        lambda: run.graph.clusters(run.records.select("record_id")),
    )
    return shortest_paths(check_kept_separate(ledger, clusters), run.graph, clusters)
