"""Candidate pair generation: exact rules (tier 1) and scored comparison within blocks (tier 2).

Operators take current records and return pair tables (see :mod:`onefold.operators.joins`). Each
rule is an equi-join on its own key. Higher-priority rules can be evaluated on the pair row itself,
so deduplicating pairs needs no extra shuffle.

``involving``, where accepted, is a SQL predicate that at least one record of a pair must satisfy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from onefold.functions.similarity import jaro_winkler_pct
from onefold.operators.frames import union_by_name
from onefold.operators.joins import (
    Blocks,
    add_side_suffix,
    split_by_bloom_filter,
    with_pair_ids,
)
from onefold.operators.ordering import group_by_hashed_key
from onefold.rules import Weights, to_hundredths
from onefold.scratch import materialize
from onefold.session import run_concurrently
from onefold.vocabulary import (
    CROSS_REFERENCE_RULE,
    EXACT_TIER,
    FUZZY_RULE,
    FUZZY_TIER,
    NAME_ADDRESS_RULE,
    TAX_ID_RULE,
)

PAIR = ("record_a", "record_b")
CANDIDATE_COLUMNS = (*PAIR, "tier", "rule", "raw_score")
COMPONENTS = ("name_pct", "street_pct", "zip_equal", "city_equal")

NAME_AND_ADDRESS = ("name_norm", "street_norm", "zip5")
BLOCK = ("zip5", "first_word")
# All record columns that determine a pair's score and band within a block.
COMPARED_VALUES = (*NAME_AND_ADDRESS, "city_norm", "ein_hash")

# Two tax ids either agree or conflict, so a pair that matches on anything else involves a record
# without one.
NO_TAX_ID = "ein_hash IS NULL"

SAME_TAX_ID = "(ein_hash_l = ein_hash_r) IS TRUE"
CONFLICTING_TAX_IDS = "(ein_hash_l != ein_hash_r) IS TRUE"
CROSS_REFERENCED = (
    "(platform_sid_l = source_key_r OR platform_sid_r = source_key_l) IS TRUE"
)
SAME_NAME_AND_ADDRESS = " AND ".join(
    f"{name}_l = {name}_r" for name in NAME_AND_ADDRESS
)


def first_word(column: str) -> str:
    """Return SQL that extracts the text before the first space in ``column``."""
    return f"substring_index({column}, ' ', 1)"


SAME_BLOCK = f"(zip5_l = zip5_r AND {first_word('name_norm_l')} = {first_word('name_norm_r')}) IS TRUE"

# The first exact rule that matches a pair; null if none does.
EXACT_RULE = f"""CASE
    WHEN {SAME_TAX_ID} THEN '{TAX_ID_RULE}'
    WHEN {CONFLICTING_TAX_IDS} THEN NULL
    WHEN {CROSS_REFERENCED} THEN '{CROSS_REFERENCE_RULE}'
    WHEN {SAME_NAME_AND_ADDRESS} THEN '{NAME_ADDRESS_RULE}'
END"""
# The first matching rule of either tier; null when the two records are never compared.
FIRST_RULE = f"coalesce({EXACT_RULE}, if({SAME_BLOCK}, '{FUZZY_RULE}', NULL))"
# Pairs found only by the blocking join. Records with equal names and addresses share a block, so
# that rule needs no separate join.
FOUND_BY_BLOCKING = f"({EXACT_RULE} != '{NAME_ADDRESS_RULE}') IS NOT TRUE"


def with_first_word(records: DataFrame) -> DataFrame:
    """Add ``first_word``, which forms the blocking key together with the ZIP code."""
    return records.withColumn("first_word", expr(first_word("name_norm")))


def with_clique(records: DataFrame) -> DataFrame:
    """Add ``clique``: the tax id hash, falling back to the name and address.

    All records in a clique match each other exactly. Jobs that do not need to enumerate those
    pairs process the clique as a unit, which keeps them linear when a junk tax id or a heavily
    duplicated record makes it very large.
    """
    name_address_key = (
        "concat(length(name_norm), '|', name_norm, zip5, '|', street_norm)"
    )
    return records.withColumn("clique", expr(f"coalesce(ein_hash, {name_address_key})"))


def count_clique_pairs(records: DataFrame) -> DataFrame:
    """Return one row with the number of intra-clique ``pairs``, computed from clique sizes."""
    clique_sizes = (
        with_clique(records).where("clique IS NOT NULL").groupBy("clique").count()
    )
    return clique_sizes.selectExpr("ifnull(sum(count * (count - 1) div 2), 0) AS pairs")


def match_identifier(
    records: DataFrame, column: str = "ein_hash", involving: str = "true"
) -> DataFrame:
    """Return pairs with the same valid identifier."""
    return Blocks(records, [column], involving).pairs()


def match_composite_key(
    records: DataFrame,
    columns: Sequence[str] = NAME_AND_ADDRESS,
    involving: str = "true",
) -> DataFrame:
    """Return pairs that match on all ``columns``. Nulls never match."""
    return Blocks(records, columns, involving).pairs()


def match_cross_reference(
    records: DataFrame,
    foreign_key: str = "platform_sid",
    key: str = "source_key",
    involving: str = "true",
    targets: str = "true",
) -> DataFrame:
    """Return pairs in which one record's ``foreign_key`` references the other's ``key``.

    ``targets`` can restrict the referenced records, e.g. to one system. Keys are unique per
    system, so the pair count is linear in the references, and Spark handles hot keys itself.
    """
    flagged = records.selectExpr(
        "*", f"{involving} AS involved", f"{targets} AS target"
    )
    references_right = f"{foreign_key}_l = {key}_r AND target_r"
    references_left = f"({foreign_key}_r = {key}_l AND target_l) IS TRUE"
    dedup_condition = (
        f"if({references_left}, record_id_l < record_id_r, record_id_l != record_id_r)"
    )
    referenced, _ = split_by_bloom_filter(
        flagged, key, records.select(foreign_key).dropna()
    )
    pairs = add_side_suffix(flagged, "l").join(
        add_side_suffix(referenced, "r"),
        expr(
            f"{references_right} AND {dedup_condition} AND (involved_l OR involved_r)"
        ),
    )
    return with_pair_ids(pairs.drop("involved_l", "involved_r", "target_l", "target_r"))


def drop_tax_id_conflicts(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose records have different valid tax ids."""
    return pairs.where(f"NOT {CONFLICTING_TAX_IDS}")


def find_tax_id_pairs(records: DataFrame, involving: str = "true") -> DataFrame:
    """Return exact matches on tax id."""
    return _mark_exact_match(
        match_identifier(records, involving=involving), TAX_ID_RULE
    )


def find_cross_reference_pairs(
    records: DataFrame, involving: str = "true"
) -> DataFrame:
    """Return exact cross-reference matches, excluding pairs with equal or conflicting tax ids."""
    pairs = drop_tax_id_conflicts(match_cross_reference(records, involving=involving))
    return _mark_exact_match(pairs.where(f"NOT {SAME_TAX_ID}"), CROSS_REFERENCE_RULE)


def find_references_across_cliques(
    records: DataFrame, involving: str = "true"
) -> DataFrame:
    """Like :func:`find_cross_reference_pairs`, but exclude intra-clique pairs."""
    pairs = find_cross_reference_pairs(with_clique(records), involving)
    return pairs.where("(clique_l = clique_r) IS NOT TRUE")


def find_name_address_pairs(records: DataFrame) -> DataFrame:
    """Return exact matches on name and address only. At least one side has no tax id."""
    pairs = match_composite_key(records, involving=NO_TAX_ID)
    return _mark_exact_match(pairs.where(f"NOT {CROSS_REFERENCED}"), NAME_ADDRESS_RULE)


def exact_pairs(records: DataFrame) -> DataFrame:
    """Return each exact (tier 1) match once, labeled with its first matching rule."""
    tax_id_pairs, name_address_pairs = run_concurrently(
        lambda: find_tax_id_pairs(records), lambda: find_name_address_pairs(records)
    )
    return union_by_name(
        tax_id_pairs, find_cross_reference_pairs(records), name_address_pairs
    )


def find_vetoed_pairs(records: DataFrame) -> DataFrame:
    """Return exact matches vetoed by tax id conflicts, flagging those tier 2 sends to review."""
    with_tax_id = records.where("ein_hash IS NOT NULL")
    reference_pairs = match_cross_reference(with_tax_id).where(CONFLICTING_TAX_IDS)
    name_address_pairs = Blocks(with_tax_id, NAME_AND_ADDRESS).pairs_across("ein_hash")
    return union_by_name(
        _mark_exact_match(reference_pairs, CROSS_REFERENCE_RULE),
        _mark_exact_match(
            name_address_pairs.where(f"NOT {CROSS_REFERENCED}"), NAME_ADDRESS_RULE
        ),
    ).selectExpr(*PAIR, "rule", f"{SAME_BLOCK} AS reaches_review")


def find_block_pairs(
    records: DataFrame, blocking_key: Sequence[str] = BLOCK, involving: str = "true"
) -> DataFrame:
    """Return pairs that share a blocking key, by default the ZIP code and the name's first word."""
    return Blocks(with_first_word(records), blocking_key, involving).pairs()


def find_block_pairs_across_cliques(
    records: DataFrame, involving: str = "true"
) -> DataFrame:
    """Like :func:`find_block_pairs`, but exclude intra-clique pairs."""
    return Blocks(with_clique(with_first_word(records)), BLOCK, involving).pairs_across(
        "clique"
    )


def get_value_counts(records: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct :data:`COMPARED_VALUES` combination in a block."""
    return materialize(
        group_by_hashed_key(
            records.dropna(subset=["zip5", "name_norm"]), COMPARED_VALUES
        )
        .agg(expr("min(record_id) AS record_id"), expr("count(*) AS copies"))
        .drop("_hash")
    )


def count_pairs_by_values(value_pairs: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Count the record pairs behind ``value_pairs`` and among the duplicates in ``value_counts``.

    Both inputs derive from :func:`get_value_counts`. Only the :data:`COMPARED_VALUES` are kept,
    and ``pairs`` is the number of record pairs that each row represents.
    """
    duplicate_pairs = value_counts.where("copies > 1").selectExpr(
        *[f"{name} AS {name}_{side}" for name in COMPARED_VALUES for side in "lr"],
        "copies * (copies - 1) div 2 AS pairs",
    )
    value_pairs = value_pairs.selectExpr("*", "copies_l * copies_r AS pairs")
    return duplicate_pairs.union(value_pairs.select(duplicate_pairs.columns))


def count_block_pairs_by_values(records: DataFrame) -> DataFrame:
    """Summarize :func:`find_block_pairs` for statistics, using :func:`count_pairs_by_values`."""
    value_counts = get_value_counts(records)
    return count_pairs_by_values(find_block_pairs(value_counts), value_counts)


def exclude_resolved(pairs: DataFrame) -> DataFrame:
    """Keep the block pairs that match no exact rule."""
    return pairs.where(f"{EXACT_RULE} IS NULL")


def compare_fields(pairs: DataFrame) -> DataFrame:
    """Add name and street similarity percentages, and 0/1 equality flags for ZIP code and city."""
    return pairs.withColumns(
        {
            "name_pct": jaro_winkler_pct("name_norm_l", "name_norm_r"),
            "street_pct": jaro_winkler_pct("street_norm_l", "street_norm_r"),
            "zip_equal": expr("if(zip5_l = zip5_r, 1, 0)"),
            "city_equal": expr("if(city_norm_l = city_norm_r, 1, 0)"),
        }
    )


def score_points_sql(weights: Weights) -> str:
    """Return SQL for the score of a compared pair in ten-thousandths.

    Integer sums are exact, and a single division then yields the same double as a threshold of
    equal value, so floating-point error never pushes a boundary score below its threshold.
    """
    fuzzy_score = f"""{to_hundredths(weights.name)} * name_pct + {to_hundredths(weights.street)} * street_pct
        + {100 * to_hundredths(weights.zip)} * zip_equal
        + {100 * to_hundredths(weights.city)} * city_equal"""
    return f"if(tier = '{EXACT_TIER}', 10000, {fuzzy_score})"


def with_rule(pairs: DataFrame) -> DataFrame:
    """Add each pair's first matching ``rule`` and its ``tier``, both null if no rule matches."""
    tier_sql = f"""CASE WHEN rule = '{FUZZY_RULE}' THEN '{FUZZY_TIER}'
                    WHEN rule IS NOT NULL THEN '{EXACT_TIER}' END AS tier"""
    return pairs.selectExpr("*", f"{FIRST_RULE} AS rule").selectExpr("*", tier_sql)


def weighted_score(compared_pairs: DataFrame, weights: Weights) -> DataFrame:
    """Add ``raw_score``. Weights are not rescaled, so a missing street leaves the score null."""
    return compared_pairs.selectExpr(
        "*", f"{score_points_sql(weights)} / 1e4 AS raw_score"
    )


def score_pairs(pairs: DataFrame, weights: Weights) -> DataFrame:
    """Add the rule, the tier, the score and its components to any pair table."""
    return weighted_score(compare_fields(with_rule(pairs)), weights)


def fuzzy_pairs(records: DataFrame, weights: Weights) -> DataFrame:
    """Score the block pairs that are not exact matches (tier 2). Low-scoring pairs are kept."""
    return score_pairs(
        exclude_resolved(find_block_pairs_across_cliques(records)), weights
    )


def find_conflicting_pairs(records: DataFrame, weights: Weights) -> DataFrame:
    """Generate and score only the :func:`fuzzy_pairs` with conflicting tax ids."""
    with_tax_id = with_first_word(records.where(f"NOT {NO_TAX_ID}"))
    return score_pairs(Blocks(with_tax_id, BLOCK).pairs_across("ein_hash"), weights)


def candidate_pairs(
    records: DataFrame, weights: Weights, involving: str = "true"
) -> DataFrame:
    """Return the scored pairs of both tiers, without duplicates."""
    key_pairs, block_pairs = _find_key_and_block_pairs(records, involving)
    return union_by_name(key_pairs, score_pairs(block_pairs, weights))


def find_unscored_candidates(records: DataFrame) -> DataFrame:
    """Return :func:`candidate_pairs` without scores, for callers that apply their own scoring."""
    return union_by_name(*_find_key_and_block_pairs(records, "true")).drop(
        "rule", "tier", "raw_score"
    )


def find_candidates_across_cliques(
    records: DataFrame, weights: Weights, involving: str = "true"
) -> DataFrame:
    """Like :func:`candidate_pairs`, but exclude intra-clique pairs, which all score 1."""
    block_pairs = find_block_pairs_across_cliques(records, involving).where(
        FOUND_BY_BLOCKING
    )
    return union_by_name(
        find_references_across_cliques(records, involving),
        score_pairs(block_pairs, weights),
    )


def _find_key_and_block_pairs(
    records: DataFrame, involving: str
) -> tuple[DataFrame, DataFrame]:
    tax_id_pairs, block_pairs = run_concurrently(
        lambda: find_tax_id_pairs(records, involving),
        lambda: find_block_pairs(records, involving=involving),
    )
    key_pairs = union_by_name(
        tax_id_pairs, find_cross_reference_pairs(records, involving)
    )
    return key_pairs, block_pairs.where(FOUND_BY_BLOCKING)


def _mark_exact_match(pairs: DataFrame, rule: str) -> DataFrame:
    return pairs.selectExpr(
        "*", f"'{rule}' AS rule", f"'{EXACT_TIER}' AS tier", "1D AS raw_score"
    )
