"""Score pairs with alternative comparators and summarize the current score distribution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from onefold.functions.similarity import edit_distance_pct, exact_pct, jaro_winkler_pct
from onefold.operators.matching import PAIR
from onefold.rules import RuleError, collect_rules, to_hundredths
from onefold.vocabulary import FUZZY_TIER

COMPARATORS = {
    "EXACT": exact_pct,
    "JAROWINKLER": jaro_winkler_pct,
    "EDITDISTANCE": edit_distance_pct,
}
PERCENT_COLUMNS = {
    "name_norm": "name_pct",
    "street_norm": "street_pct",
    "zip5": "zip_pct",
    "city_norm": "city_pct",
}
QUANTILE_PERCENTS = (5, 25, 50, 75, 95)


class FieldRule(NamedTuple):
    """The comparator and weight for one field."""

    comparator: str
    weight: float


def get_field_rules(weight_table: DataFrame, version: str) -> dict[str, FieldRule]:
    """Return each field's highest-weight rule, breaking ties alphabetically by comparator."""
    rows = collect_rules(
        weight_table.where(col("version") == version).dropna(subset="weight")
    )
    rules = {}
    for field in PERCENT_COLUMNS:
        field_rows = [row for row in rows if row.field == field]
        if not field_rows:
            raise RuleError(f"rule version {version!r} has no weight for {field}")
        best = min(
            field_rows,
            key=lambda row: (-row.weight, row.comparator is None, row.comparator),
        )
        if best.comparator not in COMPARATORS:
            raise RuleError(
                f"unknown comparator {best.comparator!r} for {field} in {version!r}"
            )
        rules[field] = FieldRule(best.comparator, float(best.weight))
    return rules


def compute_configured_scores(
    pairs: DataFrame, rules: Mapping[str, FieldRule]
) -> DataFrame:
    """Return only the pair ids and the columns added by :func:`with_configured_score`."""
    return with_configured_score(pairs, rules).select(
        *PAIR, *PERCENT_COLUMNS.values(), "score"
    )


def with_configured_score(
    pairs: DataFrame, rules: Mapping[str, FieldRule]
) -> DataFrame:
    """Add each field's similarity percentage, using its comparator, and the weighted ``score``."""
    similarities, weighted_terms = {}, []
    for field, rule in rules.items():
        compare = COMPARATORS[rule.comparator]
        column = PERCENT_COLUMNS[field]
        similarities[column] = compare(col(f"{field}_l"), col(f"{field}_r"))
        weighted_terms.append(f"{to_hundredths(rule.weight)} * {column}")
    score_sql = f"({' + '.join(weighted_terms)}) / 1e4 AS score"
    return pairs.withColumns(similarities).selectExpr("*", score_sql)


def compute_score_quantiles(
    histogram: DataFrame, percentiles: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute exact quantiles of the tier 2 scores in a candidate histogram, by tax id status.

    Scores have four decimal places, so each window partition sorts only thousands of values.
    """
    return (
        histogram.where(f"tier = '{FUZZY_TIER}' AND raw_score IS NOT NULL")
        .groupBy("ein_status", "raw_score")
        .agg(expr("sum(pairs) AS tied"))
        .selectExpr(
            "*",
            "sum(tied) OVER (PARTITION BY ein_status) AS pairs",
            "sum(tied) OVER (PARTITION BY ein_status ORDER BY raw_score) AS so_far",
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .where("100 * so_far >= percent * pairs")
        .groupBy("ein_status", "percent", "pairs")
        .agg(expr("min(raw_score) AS score"))
    )
