"""Build match graph edges from automatic matches and steward merges.

The graph has three representations. :func:`match_edges` lists every edge. :class:`MatchGraph`
stores clique membership instead of intra-clique edges. :func:`spanning_edges` keeps just enough
edges to connect each cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from onefold.graph.components import connected_components
from onefold.operators.evidence import assign_bands
from onefold.operators.frames import union_by_name
from onefold.operators.joins import Blocks, attach_records, join_summary
from onefold.operators.matching import (
    BLOCK,
    COMPARED_VALUES,
    FOUND_BY_BLOCKING,
    NAME_AND_ADDRESS,
    NO_TAX_ID,
    PAIR,
    find_candidates_across_cliques,
    find_cross_reference_pairs,
    find_references_across_cliques,
    score_pairs,
    with_clique,
    with_first_word,
    with_rule,
)
from onefold.operators.ordering import get_latest_rows
from onefold.operators.review import join_candidates_by_case_id
from onefold.operators.screening import prefilter_pairs, with_letter_sets
from onefold.rules import MatchRules, Weights
from onefold.scratch import materialize, materialize_compressed
from onefold.session import run_concurrently
from onefold.vocabulary import (
    AUTO_MATCH,
    CROSS_REFERENCE_RULE,
    EXACT_TIER,
    KEEP_SEPARATE,
    MERGE,
    NAME_ADDRESS_RULE,
    STEWARD,
    STEWARD_REVIEW,
    TAX_ID_RULE,
)


def automatic_edges(evidence: DataFrame) -> DataFrame:
    """Return edges for the pairs in the auto-match band."""
    matched = evidence.where(f"band = '{AUTO_MATCH}'")
    return matched.selectExpr(*PAIR, "tier AS origin", "rule", "weighted_score")


def effective_merge_decisions(
    decisions: DataFrame, by: Sequence[str] = ("case_id",)
) -> DataFrame:
    """Return cases with a MERGE decision. Any KEEP_SEPARATE overrides it, regardless of date."""
    is_effective = (
        f"bool_or(decision = '{MERGE}') AND NOT bool_or(decision = '{KEEP_SEPARATE}')"
    )
    by_case = decisions.groupBy(*by).agg(expr(f"{is_effective} AS merged"))
    return by_case.where("merged").drop("merged")


def steward_edges(
    decisions: DataFrame, records: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return edges for review-band pairs that a steward merged, even if their tax ids conflict."""
    merged = join_candidates_by_case_id(
        effective_merge_decisions(decisions), records, rules
    )
    return merged.where(f"band = '{STEWARD_REVIEW}'").selectExpr(
        *PAIR, f"'{STEWARD}' AS origin", "rule", "weighted_score"
    )


def match_edges(
    records: DataFrame, decisions: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return each edge once. Decisions only affect review-band pairs, so edge types are disjoint."""

    def build_intra_clique_edges() -> DataFrame:
        pairs = with_rule(Blocks(with_clique(records), ["clique"]).pairs())
        exact_pairs = pairs.selectExpr("*", "1D AS raw_score")
        return automatic_edges(assign_bands(exact_pairs, rules.thresholds))

    return union_by_name(
        *run_concurrently(
            build_intra_clique_edges,
            lambda: _cross_clique_edges(records, decisions, rules),
        )
    )


def one_sided_tax_id_matches(records: DataFrame, rules: MatchRules) -> DataFrame:
    """Return the banded auto-match pairs in which exactly one record has a tax id."""
    comparable = with_first_word(records.where("street_norm IS NOT NULL"))
    comparable = materialize(with_letter_sets(comparable))
    candidate_pairs = (
        Blocks(comparable, BLOCK, NO_TAX_ID, f"NOT {NO_TAX_ID}")
        .pairs()
        .where(FOUND_BY_BLOCKING)
    )
    scored = score_pairs(
        prefilter_pairs(candidate_pairs, rules.weights, rules.thresholds.auto_min),
        rules.weights,
    )
    xref_pairs = find_cross_reference_pairs(records).where(
        "isnull(ein_hash_l) != isnull(ein_hash_r)"
    )
    return assign_bands(union_by_name(scored, xref_pairs), rules.thresholds).where(
        f"band = '{AUTO_MATCH}'"
    )


def clique_members(records: DataFrame) -> DataFrame:
    """Return records that share a clique, with its ``size`` and its smallest id as ``leader``.

    ``rule`` is the first rule by which the record matches its leader.
    """
    members = Blocks(with_clique(records), ["clique"]).members()
    cliques = members.groupBy("clique").agg(
        expr("min(record_id) AS leader"),
        expr("min_by(struct(source_key, platform_sid), record_id) AS keys"),
        expr("count(*) AS size"),
    )
    rule_expr = f"""CASE
        WHEN ein_hash IS NOT NULL THEN '{TAX_ID_RULE}'
        WHEN platform_sid = keys.source_key OR source_key = keys.platform_sid
            THEN '{CROSS_REFERENCE_RULE}'
        ELSE '{NAME_ADDRESS_RULE}'
    END AS rule"""
    members_with_leader = join_summary(members, cliques.where("size > 1"), "clique")
    return members_with_leader.selectExpr("record_id", "leader", "size", rule_expr)


def clique_star_edges(members: DataFrame) -> DataFrame:
    """Return the edges from each clique's leader to its other members."""
    return members.where("record_id != leader").selectExpr(
        "leader AS record_a",
        "record_id AS record_b",
        f"'{EXACT_TIER}' AS origin",
        "rule",
        "1D AS weighted_score",
    )


def candidates_with_clique_stars(records: DataFrame, weights: Weights) -> DataFrame:
    """Return scored candidate pairs, representing each clique by its star edges only."""
    star_pairs = attach_records(clique_star_edges(clique_members(records)), records)
    star_pairs = star_pairs.withColumnsRenamed(
        {"origin": "tier", "weighted_score": "raw_score"}
    )
    return union_by_name(find_candidates_across_cliques(records, weights), star_pairs)


def clique_double_star_edges(members: DataFrame) -> DataFrame:
    """Return the edges incident to either of the two smallest record ids in each clique.

    They link every member to its two best matches, and keep any clique of three or more connected
    when a single edge is removed.
    """
    non_leaders = members.where("record_id != leader")
    second_leaders = non_leaders.groupBy("leader").agg(expr("min(record_id) AS deputy"))
    second_star_members = join_summary(
        non_leaders, second_leaders, "leader"
    ).selectExpr("record_id", "deputy AS leader", "rule")
    return (
        clique_star_edges(members)
        .union(clique_star_edges(second_star_members))
        .drop("rule")
    )


@dataclass(frozen=True)
class MatchGraph:
    """Compact match graph that omits the quadratic number of intra-clique edges.

    ``edges`` holds the cross-clique edges. Records in ``cliques`` with the same ``leader`` are
    all implicitly adjacent to each other.
    """

    edges: DataFrame
    cliques: DataFrame

    @classmethod
    def build(
        cls, records: DataFrame, decisions: DataFrame | None, rules: MatchRules
    ) -> MatchGraph:
        """Build the graph of current records. Without ``decisions``, use only automatic matches."""
        edges, cliques = run_concurrently(
            lambda: materialize(_cross_clique_edges(records, decisions, rules)),
            lambda: materialize(_matched_cliques(records, rules)),
        )
        return cls(edges, cliques)

    def links(self) -> DataFrame:
        """Return the cross-clique and star edges, which together connect each cluster."""
        return self.edges.union(clique_star_edges(self.cliques))

    def clusters(self, records: DataFrame) -> DataFrame:
        """Return the records with their ``cluster_id`` in this graph."""
        return materialize(connected_components(records, self.links()))


def spanning_edges(
    records: DataFrame, decisions: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return a subset of the match edges that yields the same clusters. May contain duplicates.

    Each clique is connected only through its leader.
    """
    if rules.thresholds.exact_band != AUTO_MATCH:
        return _cross_clique_edges(records, decisions, rules).selectExpr(*PAIR)
    edge_sets = run_concurrently(
        lambda: _block_edges(records, rules, skip_copies=True),
        lambda: steward_edges(decisions, records, rules),
        lambda: clique_star_edges(clique_members(records)),
        lambda: find_cross_reference_pairs(records),
    )
    return union_by_name(*[edges.selectExpr(*PAIR) for edges in edge_sets])


def spanning_edges_from_evidence(
    evidence: DataFrame, records: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return edges that yield the same clusters as the automatic matches in stored evidence.

    Pairs matched by tax id, or by name and address, grow quadratically with group size. They are
    skipped, and each such group is connected through its smallest record id instead.
    """
    filtered_evidence = evidence.where(f"rule NOT IN {TAX_ID_RULE, NAME_ADDRESS_RULE}")
    edge_sets = [automatic_edges(filtered_evidence).select(*PAIR)]
    if rules.thresholds.exact_band == AUTO_MATCH:
        # A record without a tax id matches every other record with the same name and address.
        for key, link_condition in (
            (["ein_hash"], "true"),
            (list(NAME_AND_ADDRESS), NO_TAX_ID),
        ):
            members = Blocks(records, key, link_condition).members()
            leader_expr = f"if(count(*) > 1 AND any({link_condition}), min(record_id), NULL) AS record_a"
            leaders = (
                members.groupBy(*key)
                .agg(expr(leader_expr))
                .where("record_a IS NOT NULL")
            )
            star_edges = join_summary(members, leaders, key).where(
                "record_id != record_a"
            )
            edge_sets.append(star_edges.selectExpr("record_a", "record_id AS record_b"))
    return union_by_name(*edge_sets)


def _cross_clique_edges(
    records: DataFrame, decisions: DataFrame | None, rules: MatchRules
) -> DataFrame:
    xref_pairs = assign_bands(find_references_across_cliques(records), rules.thresholds)
    edges = union_by_name(
        _block_edges(records, rules, skip_copies=False), automatic_edges(xref_pairs)
    )
    return (
        edges
        if decisions is None
        else union_by_name(edges, steward_edges(decisions, records, rules))
    )


def _block_edges(records: DataFrame, rules: MatchRules, skip_copies: bool) -> DataFrame:
    """Return the automatic cross-clique matches found by blocking.

    With ``skip_copies``, return just enough matches to yield the same clusters: records with
    identical compared values have the same matches, so they can be deduplicated. Deduplicating
    and prefiltering pairs before scoring each cost a pass that only pays off for large blocks.
    """
    comparable = with_clique(with_first_word(records.where("street_norm IS NOT NULL")))
    block_groups = Blocks(comparable, BLOCK, NO_TAX_ID).parts()
    return union_by_name(
        *[_match_within_blocks(blocks, rules, skip_copies) for blocks in block_groups]
    )


def _match_within_blocks(
    blocks: Blocks, rules: MatchRules, skip_copies: bool
) -> DataFrame:
    has_large_blocks = blocks.crowded
    if has_large_blocks:
        comparable = blocks.members()
        if skip_copies:
            comparable = get_latest_rows(comparable, COMPARED_VALUES, ["record_id"])
        blocks = Blocks(
            materialize_compressed(with_letter_sets(comparable)), BLOCK, NO_TAX_ID
        )

    # One record in each pair has no tax id, so only the presence of the other's tax id matters.
    blocks = blocks.carrying(
        ein_hash="left(ein_hash, 0)", clique="nvl2(ein_hash, NULL, clique)"
    )
    pairs = blocks.pairs() if skip_copies else blocks.pairs_across("clique")
    if has_large_blocks:
        pairs = prefilter_pairs(pairs, rules.weights, rules.thresholds.auto_min)
    scored = score_pairs(pairs.where(FOUND_BY_BLOCKING), rules.weights)
    return automatic_edges(assign_bands(scored, rules.thresholds))


def _matched_cliques(records: DataFrame, rules: MatchRules) -> DataFrame:
    """Return clique members, or no rows if a threshold above 1 disables even exact auto-matches."""
    return clique_members(records).where(lit(rules.thresholds.exact_band == AUTO_MATCH))
