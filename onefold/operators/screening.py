"""Prefilter pairs within the join, pruning most of those that cannot reach a high score.

Jaro-Winkler only matches characters present in both strings, so a character bitmap of each string
gives an upper bound on the similarity. The bound takes a few native instructions, a small fraction
of the cost of the full computation. Pairs that reach the minimum score are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from onefold.functions.letters import jaro_winkler_upper_bound_sql, char_signature
from onefold.operators.matching import SAME_NAME_AND_ADDRESS
from onefold.rules import Weights


def with_letter_sets(records: DataFrame) -> DataFrame:
    """Add the character signature columns required by :func:`prefilter_pairs`."""
    return records.withColumns(
        {
            "name_letters": char_signature("name_norm"),
            "street_letters": char_signature("street_norm"),
        }
    )


def prefilter_pairs(
    blocked_pairs: DataFrame, weights: Weights, min_score: float
) -> DataFrame:
    """Keep pairs that match on name and address or whose score could reach ``min_score``."""
    name_bound, street_bound = (
        jaro_winkler_upper_bound_sql(f"{field}_letters_l", f"{field}_letters_r")
        for field in ("name", "street")
    )
    upper_bound = f"""{max(weights.name, 0)}D * {name_bound} + {max(weights.street, 0)}D * {street_bound}
        + {weights.zip}D + if(city_norm_l = city_norm_r, {weights.city}D, 0)"""
    return blocked_pairs.where(
        f"{upper_bound} >= {min_score}D - 1e-9 OR ({SAME_NAME_AND_ADDRESS})"
    )
