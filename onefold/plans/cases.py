"""Maintain the review case table, closing cases as steward decisions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from onefold.operators.joins import get_distinct_keys
from onefold.operators.matching import PAIR
from onefold.operators.review import close_cases, with_null_decision, with_decision_pair
from onefold.scratch import materialize
from onefold.session import run_concurrently
from onefold.sources.store import Draft

CASES_TABLE = "cases"
REJECTED_DECISIONS_TABLE = "set_aside_decisions"


def store_cases(draft: Draft, cases: DataFrame) -> None:
    """Initialize the case table with open review cases, replacing any existing rows."""
    draft.replace(CASES_TABLE, with_null_decision(cases))


def merge_decisions(draft: Draft, decisions: DataFrame) -> None:
    """Close the matching cases and record malformed or unmatched decisions as rejected.

    Decisions may arrive out of order or more than once.
    """
    parsed = with_decision_pair(decisions.distinct())
    decided_pairs = get_distinct_keys(parsed.where("well_formed").select(*PAIR))
    affected_cases = materialize(
        draft.read(CASES_TABLE).join(decided_pairs, list(PAIR), "left_semi")
    )
    unmatched = parsed.where("well_formed").join(
        affected_cases, list(PAIR), "left_anti"
    )
    rejected = unmatched.unionByName(parsed.where("NOT well_formed")).selectExpr(
        f"md5(to_json(struct({', '.join(decisions.columns)}))) AS row_hash",
        *decisions.columns,
        "if(well_formed, 'NO_CASE', 'UNUSABLE') AS reason",
    )
    run_concurrently(
        lambda: draft.merge(CASES_TABLE, close_cases(affected_cases, decisions), PAIR),
        lambda: draft.merge(REJECTED_DECISIONS_TABLE, rejected, ["row_hash"]),
    )
