"""Histogram of candidate pairs by comparison result, for statistics that need no pair ids.

Records with identical values are compared once and weighted by frequency, and clique pairs are
counted from clique sizes. Only cross-references depend on record identity, so each is counted as
an exact match and subtracted from the bin that its values alone would put it in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from onefold.operators.evidence import with_ein_status
from onefold.operators.frames import union_by_name
from onefold.operators.matching import (
    COMPONENTS,
    NO_TAX_ID,
    SAME_BLOCK,
    find_block_pairs_across_cliques,
    count_clique_pairs,
    count_pairs_by_values,
    get_value_counts,
    find_references_across_cliques,
    score_pairs,
    with_clique,
)
from onefold.rules import Weights
from onefold.vocabulary import EXACT_TIER

_CROSS_REFERENCE_COLUMNS = (
    "platform_sid_l",
    "source_key_l",
    "platform_sid_r",
    "source_key_r",
)


def build_candidate_histogram(
    records: DataFrame, weights: Weights, include_conflicts: bool = True
) -> DataFrame:
    """Count candidate ``pairs`` by ``tier``, ``ein_status``, score components and ``raw_score``.

    Exact matches may have a null status and null components. If ``include_conflicts`` is false,
    pairs with conflicting tax ids are neither generated nor counted.
    """
    value_counts = get_value_counts(records)
    pair_counts = count_pairs_by_values(
        find_block_pairs_across_cliques(
            value_counts, "true" if include_conflicts else NO_TAX_ID
        ),
        with_clique(value_counts).where("clique IS NULL"),
    )
    cross_refs = find_references_across_cliques(records)
    corrections = (
        cross_refs.where(SAME_BLOCK)
        .selectExpr("*", "-1L AS pairs")
        .select(pair_counts.columns)
    )
    value_pairs = pair_counts.union(corrections).withColumns(
        dict.fromkeys(_CROSS_REFERENCE_COLUMNS, lit(None))
    )
    exact_counts = count_clique_pairs(records).union(cross_refs.selectExpr("1L"))
    return (
        union_by_name(
            with_ein_status(score_pairs(value_pairs, weights)),
            exact_counts.selectExpr(
                "pairs", f"'{EXACT_TIER}' AS tier", "1D AS raw_score"
            ),
        )
        .groupBy("tier", "ein_status", *COMPONENTS, "raw_score")
        .agg(expr("sum(pairs) AS pairs"))
        .where("pairs > 0")
    )
