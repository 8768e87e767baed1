"""Compare trial versions of the weights and thresholds with the active (baseline) version.

Field similarities are computed once. Versions differ only in weighting and thresholds, so all
of them are evaluated in a single pass over the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from onefold.graph.components import component_labels
from onefold.graph.edges import clique_members, clique_star_edges
from onefold.operators.evidence import band_sql, with_ein_status
from onefold.operators.frames import union_by_name
from onefold.operators.joins import join_summary
from onefold.operators.matching import (
    COMPONENTS,
    PAIR,
    candidate_pairs,
    find_candidates_across_cliques,
    score_points_sql,
)
from onefold.operators.review import CASE_ID
from onefold.rules import MatchRules
from onefold.scratch import materialize
from onefold.tuning.histogram import build_candidate_histogram
from onefold.vocabulary import (
    AUTO_MATCH,
    EXACT_TIER,
    KEEP_SEPARATE,
    MERGE,
    STEWARD_REVIEW,
)

# Width of the version-number prefix on node ids, which keeps the versions' graphs disjoint.
_TAG_WIDTH = 5


def count_band_transitions(
    records: DataFrame, baseline: MatchRules, trials: Sequence[MatchRules]
) -> DataFrame:
    """Return the pair count and mean score change per trial version and band transition."""
    versions = [baseline, *trials]
    count_sql = "sum(pairs) FILTER (WHERE points IS NOT NULL)"
    transitions = (
        _score_pairs_by_version(
            build_candidate_histogram(records, baseline.weights), versions
        )
        .where("number > 0")
        .groupBy("number", "band_before", expr("band AS band_after"))
        .agg(
            expr("sum(pairs) AS pairs"),
            expr(
                f"sum(pairs * (points - points_before)) / 1e4 / {count_sql} AS mean_shift"
            ),
        )
    )
    return _with_version_name(transitions, versions)


def cluster_impact(
    records: DataFrame,
    decisions: DataFrame,
    baseline: MatchRules,
    trials: Sequence[MatchRules],
) -> DataFrame:
    """Return each version's review workload, entity metrics and differences from the baseline."""
    versions = [baseline, *trials]
    scored = _score_pairs_by_version(
        _pairs_with_decisions(records, decisions, versions), versions
    )
    is_case = f"band = '{STEWARD_REVIEW}'"
    is_auto_match = f"band = '{AUTO_MATCH}'"
    review_flags = scored.selectExpr(
        "number",
        f"{is_case} AS is_case",
        f"kept_separate AND band_before = '{STEWARD_REVIEW}' AND {is_auto_match} AS overridden",
    )
    edges = scored.where(
        f"{is_auto_match} OR ({is_case} AND merged AND NOT kept_separate)"
    )
    totals = (
        union_by_name(
            review_flags,
            _entity_metrics(records, _non_root_records(edges), len(versions)),
        )
        .groupBy("number")
        .agg(
            expr("count_if(is_case) AS cases"),
            expr("sum(entities) AS entities"),
            expr("max(size) AS largest_entity"),
            expr("count(moved) AS moved_records"),
            expr("count_if(overridden) AS overridden_pairs"),
        )
    )
    return _with_version_name(totals, versions)


def _pairs_with_decisions(
    records: DataFrame, decisions: DataFrame, versions: Sequence[MatchRules]
) -> DataFrame:
    """Join the compared pairs to their steward decisions.

    Cliques are reduced to star edges if they auto-match under every version.
    """
    weights = versions[0].weights
    if all(rules.thresholds.exact_band == AUTO_MATCH for rules in versions):
        star_edges = clique_star_edges(clique_members(records)).selectExpr(
            *PAIR, "origin AS tier"
        )
        pairs = union_by_name(
            find_candidates_across_cliques(records, weights), star_edges
        )
    else:
        pairs = candidate_pairs(records, weights)
    comparisons = with_ein_status(pairs).selectExpr(
        *PAIR, f"{CASE_ID} AS case_id", "tier", "ein_status", *COMPONENTS
    )
    decision_flags = decisions.groupBy("case_id").agg(
        expr(f"bool_or(decision = '{MERGE}') AS merged"),
        expr(f"bool_or(decision = '{KEEP_SEPARATE}') AS kept_separate"),
    )
    return materialize(
        join_summary(comparisons, decision_flags, "case_id", "left").drop("case_id")
    )


def _non_root_records(edges: DataFrame) -> DataFrame:
    """Return the records that are not their cluster's root, per version ``number``.

    Node ids are prefixed with that number, so one connected components run covers all versions.
    """
    prefixed_ids = [
        f"lpad(string(number), {_TAG_WIDTH}, '0') || {col} AS {col}" for col in PAIR
    ]
    return materialize(
        component_labels(edges.selectExpr(*prefixed_ids))
        .where("node != root")
        .selectExpr(
            f"int(left(node, {_TAG_WIDTH})) AS number",
            f"substr(node, {_TAG_WIDTH + 1}) AS record_id",
            f"substr(root, {_TAG_WIDTH + 1}) AS cluster_id",
        )
    )


def _entity_metrics(
    records: DataFrame, non_roots: DataFrame, num_versions: int
) -> DataFrame:
    """Return rows to aggregate into per-version ``entities``, max ``size`` and ``moved`` ids."""
    numbers_sql = f"explode(sequence(0, {num_versions - 1})) AS number"
    record_count = records.groupBy().count()
    non_root_counts = non_roots.groupBy("number", "cluster_id").count()
    baseline = non_roots.where("number = 0").selectExpr(
        numbers_sql, "record_id", "cluster_id"
    )
    reassigned = (
        non_roots.union(baseline).groupBy(*non_roots.columns).count().where("count = 1")
    )
    return union_by_name(
        record_count.selectExpr(
            numbers_sql, "count AS entities", "least(count, 1) AS size"
        ),
        non_root_counts.selectExpr("number", "-count AS entities", "count + 1 AS size"),
        reassigned.selectExpr("number", "record_id AS moved").distinct(),
    )


def _score_pairs_by_version(
    pairs: DataFrame, versions: Sequence[MatchRules]
) -> DataFrame:
    """Return one row per pair and version ``number``, with its points and band.

    Each row also has the points and band under the first (baseline) version.
    """

    def points_and_band_sql(rules: MatchRules) -> str:
        points = score_points_sql(rules.weights)
        return f"{points}, {band_sql(f'{points} / 1e4', rules.thresholds)}"

    baseline_sql = points_and_band_sql(versions[0])
    rows = [
        f"{i}, {points_and_band_sql(rules)}, {baseline_sql}"
        for i, rules in enumerate(versions)
    ]
    columns = "number, points, band, points_before, band_before"
    return pairs.selectExpr(
        "*", f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"
    )


def _with_version_name(df: DataFrame, versions: Sequence[MatchRules]) -> DataFrame:
    version_name = lit([rules.version for rules in versions])[F.col("number")]
    return df.select(version_name.alias("version"), *df.drop("number").columns)
