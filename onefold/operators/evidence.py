"""Assign match bands to scored pairs and record the evidence for each decision."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from onefold.operators.matching import CONFLICTING_TAX_IDS, PAIR, SAME_TAX_ID
from onefold.rules import MatchRules, Thresholds
from onefold.vocabulary import (
    ABSTAIN,
    AGREE,
    AUTO_MATCH,
    CONFLICT,
    NO_MATCH,
    STEWARD_REVIEW,
)

EVIDENCE_COLUMNS = (
    *PAIR,
    "tier",
    "rule",
    "weighted_score",
    "ein_status",
    "gap_to_runner_up",
    "band",
    "rule_version",
    "scored_at",
)

# The best match is ambiguous if its score exceeds the runner-up's by less than this margin.
MIN_RUNNER_UP_GAP = 0.05


def with_ein_status(pairs: DataFrame) -> DataFrame:
    """Add ``ein_status``. A missing or invalid tax ID counts as neither agreement nor conflict."""
    status_expr = f"""CASE WHEN {SAME_TAX_ID} THEN '{AGREE}'
                      WHEN {CONFLICTING_TAX_IDS} THEN '{CONFLICT}'
                      ELSE '{ABSTAIN}' END"""
    return pairs.withColumn("ein_status", expr(status_expr))


def band_sql(score: str, thresholds: Thresholds) -> str:
    """Build SQL that maps a score to a band. Conflicting tax IDs always require steward review."""
    return f"""CASE WHEN ein_status = '{CONFLICT}' THEN '{STEWARD_REVIEW}'
                    WHEN {score} >= {thresholds.auto_min}D THEN '{AUTO_MATCH}'
                    WHEN {score} >= {thresholds.review_min}D THEN '{STEWARD_REVIEW}'
                    ELSE '{NO_MATCH}' END"""


def assign_bands(scored_pairs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``ein_status``, ``weighted_score`` and ``band`` to a pair table with ``raw_score``."""
    return with_ein_status(scored_pairs).selectExpr(
        "*",
        "raw_score AS weighted_score",
        f"{band_sql('raw_score', thresholds)} AS band",
    )


def match_evidence(
    scored_pairs: DataFrame, rules: MatchRules, run_ts: datetime
) -> DataFrame:
    """Add all :data:`EVIDENCE_COLUMNS` to scored pairs.

    ``gap_to_runner_up`` is null because only the search tier ranks candidates against each other.
    """
    return assign_bands(scored_pairs, rules.thresholds).withColumns(
        {
            "gap_to_runner_up": expr("double(NULL)"),
            "rule_version": lit(rules.version),
            "scored_at": lit(run_ts),
        }
    )


def score_difference_sql(higher: str, lower: str) -> str:
    """Build SQL for the difference between two scores, exact to four decimal places."""
    return f"(rint({higher} * 1e4) - rint({lower} * 1e4)) / 1e4"
