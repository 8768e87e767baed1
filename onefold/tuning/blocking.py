"""Evaluate blocking keys by comparison cost and recall of true matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from onefold.operators.evidence import assign_bands
from onefold.operators.frames import union_by_name
from onefold.operators.joins import Blocks
from onefold.operators.matching import (
    FIRST_RULE,
    NAME_AND_ADDRESS,
    PAIR,
    SAME_NAME_AND_ADDRESS,
    find_cross_reference_pairs,
    fuzzy_pairs,
    score_pairs,
    with_first_word,
)
from onefold.rules import Thresholds, Weights, collect_rules
from onefold.session import run_concurrently, create_small_df
from onefold.vocabulary import BANDS

# Maps each term allowed in a key expression to its column. Terms are joined with " + ".
KEY_TERMS = {
    "ein_hash": "ein_hash",
    "zip5": "zip5",
    "name_norm": "name_norm",
    "street_norm": "street_norm",
    "city_norm": "city_norm",
    "first_token(name_norm)": "first_word",
}
TERM_SEPARATOR = " + "

# At this sample size, a band's estimated proportion has a standard error under 0.16%.
SAMPLED_PAIRS = 100_000


def get_blocking_keys(rule_table: DataFrame, min_terms: int = 1) -> list[str]:
    """Return sorted, distinct, valid keys with at least ``min_terms`` terms, from all versions."""
    expressions = {
        row[0] for row in collect_rules(rule_table.select("key_expression").dropna())
    }
    return sorted(
        key
        for key in expressions
        if is_valid_blocking_key(key) and len(_get_key_columns(key)) >= min_terms
    )


def is_valid_blocking_key(key: str) -> bool:
    """Return whether a key expression contains only supported terms."""
    return all(term in KEY_TERMS for term in key.split(TERM_SEPARATOR))


def compute_blocking_costs(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute block and comparison counts for each key, using only block sizes."""
    block_sizes = (
        _explode_blocking_keys(records, keys).groupBy("key_expression", "block").count()
    )
    all_keys = create_small_df(records.sparkSession, zip(keys), "key_expression string")
    return (
        union_by_name(block_sizes, all_keys.selectExpr("*", "0L AS count"))
        .groupBy("key_expression")
        .agg(
            expr("sum(count) AS keyed_records"),
            expr("count(block) AS blocks"),
            expr("max(count) AS largest_block"),
            expr("sum(count * (count - 1) div 2) AS pairs"),
        )
    )


def find_pairs_by_blocking_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return record pairs that match on any blocking key, listing those keys in ``shared``.

    A single join handles all keys. Pairs are deduplicated by keeping the first matching key.
    """
    pairs = Blocks(
        _explode_blocking_keys(records, keys), ["block", "key_expression"]
    ).pairs()
    matches_sql = ", ".join(
        f"if({_same_block_sql(key)}, '{key}', NULL)" for key in keys
    )
    shared_sql = f"array_compact(CAST(array({matches_sql}) AS array<string>)) AS shared"
    return pairs.selectExpr("*", shared_sql).where(
        "key_expression_l = array_min(shared)"
    )


def find_multi_rule_pairs(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the pairs from :func:`find_pairs_by_blocking_keys`, flagging any the rules miss."""
    return find_pairs_by_blocking_keys(records, keys).selectExpr(
        *PAIR,
        "size(shared) AS key_count",
        "key_expression_l AS first_key",
        f"{FIRST_RULE} IS NULL AS is_new",
    )


def compute_blocking_recall(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's coverage and recall on labelled pairs; ``current`` is the active rules.

    ``labelled`` must be a pair table of records that have a ``first_word`` column.
    """
    conditions = {
        "current": f"{FIRST_RULE} IS NOT NULL",
        **{key: _same_block_sql(key) for key in keys},
    }
    entries_sql = ", ".join(
        f"'{key}', {condition}" for key, condition in conditions.items()
    )
    coverage = labelled.selectExpr(
        "is_match", f"explode(map({entries_sql})) AS (key_expression, covered)"
    )
    all_keys = create_small_df(
        labelled.sparkSession, zip(conditions), "key_expression string"
    )
    return (
        union_by_name(coverage, all_keys)
        .groupBy("key_expression")
        .agg(
            expr("count_if(is_match AND covered) AS true_covered"),
            expr("count_if(is_match AND NOT covered) AS true_missed"),
            expr("count_if(NOT is_match AND covered) AS false_covered"),
        )
        .selectExpr(
            "*", "try_divide(true_covered, true_covered + true_missed) AS recall"
        )
    )


def estimate_zip_only_bands(
    records: DataFrame,
    weights: Weights,
    thresholds: Thresholds,
    sample_size: int = SAMPLED_PAIRS,
) -> DataFrame:
    """Estimate the number of pairs per band when blocking on zip code alone.

    The total is computed from group sizes. Pairs excluded by the current blocking are sampled by
    hashing each zip's records into the same number of buckets and pairing within a bucket, which
    gives every pair the same sampling probability regardless of its zip's size.
    """
    with_zip = records.where("zip5 IS NOT NULL")
    total, current = run_concurrently(
        lambda: _count_unresolved_zip_pairs(with_zip),
        lambda: _count_by_band(fuzzy_pairs(with_zip, weights), thresholds),
    )
    num_new_pairs = total - sum(current.values())
    num_buckets = max(1, num_new_pairs // sample_size)
    bucketed = with_zip.selectExpr(
        "*", f"pmod(xxhash64(record_id), {num_buckets}) AS lot"
    )
    new_pairs = Blocks(bucketed, ["zip5", "lot"]).pairs().where(f"{FIRST_RULE} IS NULL")
    sampled = _count_by_band(score_pairs(new_pairs, weights), thresholds)
    scale = num_new_pairs / max(1, sum(sampled.values()))
    rows = [
        (band, total, current[band], current[band] + round(sampled[band] * scale))
        for band in BANDS
    ]
    schema = (
        "band string, total_pairs bigint, current_pairs bigint, estimated_pairs bigint"
    )
    return create_small_df(records.sparkSession, rows, schema)


def _count_unresolved_zip_pairs(records: DataFrame) -> int:
    """Count same-zip pairs that are not exact matches, without enumerating them."""

    def count_pairs(df: DataFrame, key: Sequence[str], sign: int) -> DataFrame:
        group_sizes = df.dropna(subset=key).groupBy(*key).count()
        return group_sizes.selectExpr(f"{sign} * (count * (count - 1) div 2) AS pairs")

    reference_only_sql = f"zip5_l = zip5_r AND ({SAME_NAME_AND_ADDRESS}) IS NOT TRUE"
    signed_counts = union_by_name(
        count_pairs(records, ["zip5"], 1),
        count_pairs(records, ["zip5", "ein_hash"], -1),
        # Equal name and address is an exact match, but tax ids take precedence if both are set.
        count_pairs(records, NAME_AND_ADDRESS, -1),
        count_pairs(records.where("ein_hash IS NOT NULL"), NAME_AND_ADDRESS, 1),
        find_cross_reference_pairs(records)
        .where(reference_only_sql)
        .selectExpr("-1L AS pairs"),
    )
    return signed_counts.selectExpr("ifnull(sum(pairs), 0)").first()[0]


def _count_by_band(scored_pairs: DataFrame, thresholds: Thresholds) -> dict[str, int]:
    counts = assign_bands(scored_pairs, thresholds).selectExpr(
        *[f"count_if(band = '{band}') AS {band}" for band in BANDS]
    )
    return counts.first().asDict()


def _get_key_columns(key: str) -> list[str]:
    return [KEY_TERMS[term] for term in key.split(TERM_SEPARATOR)]


def _same_block_sql(key: str) -> str:
    return (
        "("
        + " AND ".join(f"{name}_l = {name}_r" for name in _get_key_columns(key))
        + ") IS TRUE"
    )


def _explode_blocking_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record and key with no null terms, with the key's values in ``block``."""
    entries_sql = ", ".join(
        f"'{key}', array({', '.join(_get_key_columns(key))})" for key in keys
    )
    explode_sql = f"explode(CAST(map({entries_sql}) AS map<string, array<string>>)) AS (key_expression, block)"
    return (
        with_first_word(records)
        .selectExpr("*", explode_sql)
        .where("array_compact(block) = block")
    )
