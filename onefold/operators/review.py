"""Build review cases and apply steward decisions to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from onefold.operators.evidence import MIN_RUNNER_UP_GAP, assign_bands
from onefold.operators.joins import (
    attach_records,
    symmetrize_pairs,
    join_sparse,
    join_summary,
    split_by_bloom_filter,
)
from onefold.operators.matching import FIRST_RULE, PAIR, score_pairs
from onefold.rules import MatchRules
from onefold.scratch import materialize
from onefold.vocabulary import (
    CONFLICT,
    DECIDED,
    DECISIONS,
    KEEP_SEPARATE,
    MERGE,
    OPEN,
    SPLIT,
    STEWARD_REVIEW,
)

CASE_ID = "concat(record_a, '__', record_b)"
DECISION_COLUMNS = ("decision", "decided_by", "decided_at")

# Sort key that puts a pair's effective decision first: the latest one, with same-day ties going
# to the most conservative decision.
_DECISION_ORDER = f"""struct(
    decided_at IS NULL, -unix_date(decided_at),
    array_position(array('{KEEP_SEPARATE}', '{SPLIT}', '{MERGE}'), decision),
    decided_by IS NULL, decided_by)"""
_EFFECTIVE_DECISION = (
    f"min_by(struct({', '.join(DECISION_COLUMNS)}), {_DECISION_ORDER}) AS ruling"
)


def review_cases(evidence: DataFrame, min_gap: float = MIN_RUNNER_UP_GAP) -> DataFrame:
    """Return an open case, with a review reason, for each pair in the review band."""
    if "gap_to_runner_up" not in evidence.columns:
        evidence = evidence.selectExpr("*", "double(NULL) AS gap_to_runner_up")
    score_sql, gap_sql = (
        f"CAST({x} AS decimal(9, 4))" for x in ("weighted_score", "gap_to_runner_up")
    )
    reason_sql = f"""CASE WHEN ein_status = '{CONFLICT}' THEN concat('EIN conflict at ', {score_sql})
                      WHEN gap_to_runner_up < {min_gap}D THEN concat('gap ', {gap_sql})
                      ELSE concat('score ', {score_sql}) END"""
    return evidence.where(f"band = '{STEWARD_REVIEW}'").selectExpr(
        f"{CASE_ID} AS case_id", *PAIR, f"{reason_sql} AS reason", f"'{OPEN}' AS status"
    )


def decision_ledger(decisions: DataFrame, cases: DataFrame) -> DataFrame:
    """Join decisions to the pairs of current cases, keeping duplicate and conflicting decisions."""
    return decisions.join(cases, "case_id").selectExpr(
        "case_id", *PAIR, *DECISION_COLUMNS
    )


def join_candidates_by_case_id(
    df: DataFrame, records: DataFrame, rules: MatchRules
) -> DataFrame:
    """Join each row to the scored and banded candidate pair identified by its ``case_id``.

    Only the referenced pairs are scored, so cost scales with the number of decisions rather than
    block size. Record IDs may contain underscores, so every possible split of the case ID is tried.
    """
    record_ids = get_case_record_ids(df).distinct()
    referenced_records = split_by_bloom_filter(records, "record_id", record_ids)[
        0
    ].join(record_ids, "record_id")
    pairs = attach_records(_split_at_each_separator(df), referenced_records).where(
        f"{FIRST_RULE} IS NOT NULL"
    )
    return assign_bands(score_pairs(pairs, rules.weights), rules.thresholds)


def get_case_record_ids(df: DataFrame) -> DataFrame:
    """Return every ``record_id`` that a row's ``case_id`` could refer to."""
    return symmetrize_pairs(_split_at_each_separator(df)).select("record_id")


def get_decided_cases(
    decisions: DataFrame, records: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the review cases referenced by at least one decision."""
    return review_cases(
        join_candidates_by_case_id(
            decisions.select("case_id").distinct(), records, rules
        )
    )


def get_unmatched_decisions(
    decisions: DataFrame, records: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the decisions excluded from the ledger, each with a reason code."""
    bands = (
        join_candidates_by_case_id(
            decisions.select("case_id").distinct(), records, rules
        )
        .groupBy("case_id")
        .agg(
            expr(f"bool_or(band = '{STEWARD_REVIEW}') AS under_review"),
            expr("max(band) FILTER (WHERE cut = instr(case_id, '__')) AS band"),
        )
    )
    unmatched = join_summary(decisions, bands, "case_id", "left").where(
        "under_review IS NOT TRUE"
    )
    reason_sql = """CASE
        WHEN case_id IS NULL OR cut = 0 OR '' IN (record_a, record_b) OR record_a = record_b
            THEN 'MALFORMED'
        WHEN record_id_l IS NULL OR record_id_r IS NULL THEN 'UNKNOWN_RECORD'
        WHEN record_a > record_b THEN 'REVERSED'
        ELSE coalesce(band, 'NOT_COMPARED')
    END AS reason"""
    joined = attach_records(
        _split_at_first_separator(unmatched), records.select("record_id"), "left"
    )
    return joined.selectExpr("case_id", *DECISION_COLUMNS, reason_sql)


def with_decision_pair(decisions: DataFrame) -> DataFrame:
    """Add the pair parsed from ``case_id``, in canonical order, and a ``well_formed`` flag."""
    return _split_at_first_separator(decisions).selectExpr(
        *decisions.columns,
        "least(record_a, record_b) AS record_a",
        "greatest(record_a, record_b) AS record_b",
        f"(cut > 0 AND record_a != record_b AND decision IN {DECISIONS}) IS TRUE AS well_formed",
    )


def get_latest_decisions(pair_decisions: DataFrame) -> DataFrame:
    """Return the effective decision for each pair, given rows with pair and decision columns."""
    return (
        pair_decisions.groupBy(*PAIR)
        .agg(expr(_EFFECTIVE_DECISION))
        .selectExpr(*PAIR, "ruling.*")
    )


def get_effective_decisions(decisions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the effective decision per pair of current records, even if no longer under review."""
    effective_decisions = (
        with_decision_pair(decisions.distinct())
        .where("well_formed")
        .groupBy(*PAIR)
        .agg(
            expr(_EFFECTIVE_DECISION),
            expr("count(*) AS rulings"),
            expr(f"count_if(decision = '{MERGE}') AS merges"),
        )
    )
    return attach_records(effective_decisions, records.select("record_id")).selectExpr(
        *PAIR, "ruling.*", "rulings", "merges > 0 AND merges < rulings AS disputed"
    )


def with_null_decision(cases: DataFrame) -> DataFrame:
    """Add null decision columns to open cases."""
    return cases.selectExpr(
        "*",
        "string(NULL) AS decision",
        "string(NULL) AS decided_by",
        "date(NULL) AS decided_at",
    )


def close_cases(cases: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the cases matched by ``decisions``, marked as decided, with their effective decision.

    A case's existing decision is ranked together with the incoming ones, so the update is
    idempotent and independent of arrival order and batching.
    """
    incoming = get_latest_decisions(with_decision_pair(decisions).where("well_formed"))
    incoming = incoming.selectExpr(
        *PAIR, f"struct({', '.join(DECISION_COLUMNS)}) AS new"
    )
    case_columns = ("case_id", *PAIR, "reason")
    return (
        cases.join(incoming, list(PAIR))
        .selectExpr(
            *case_columns, f"inline(array(new, struct({', '.join(DECISION_COLUMNS)})))"
        )
        .where("decision IS NOT NULL")
        .groupBy(*case_columns)
        .agg(expr(_EFFECTIVE_DECISION))
        .selectExpr(*case_columns, f"'{DECIDED}' AS status", "ruling.*")
    )


def with_effective_decision(pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add the effective decision to pairs of current records, or null if there is none.

    Pairs without a decision are not shuffled. ``pairs`` may be evaluated twice, so materialize it
    first if it is expensive to compute.
    """
    latest_decisions = get_latest_decisions(
        with_decision_pair(decisions).where("well_formed")
    )
    return join_sparse(pairs, materialize(latest_decisions), PAIR, "left")


def _split_at_first_separator(df: DataFrame) -> DataFrame:
    return _split_case_id(df.selectExpr("*", "instr(case_id, '__') AS cut"))


def _split_at_each_separator(df: DataFrame) -> DataFrame:
    positions_sql = "filter(sequence(1, length(case_id)), place -> substr(case_id, place, 2) = '__')"
    return _split_case_id(df.selectExpr("*", f"explode({positions_sql}) AS cut")).where(
        "record_a < record_b"
    )


def _split_case_id(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "left(case_id, cut - 1) AS record_a",
        "substr(case_id, cut + 2) AS record_b",
    )
