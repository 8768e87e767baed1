"""Numeric features of compared record pairs, defined as SQL expressions. Nulls default to 0."""

from __future__ import annotations

from collections.abc import Mapping

from onefold.operators.matching import (
    CONFLICTING_TAX_IDS,
    CROSS_REFERENCED,
    SAME_TAX_ID,
    first_word,
)

# The fields scored by the match rules, plus tax id agreement and conflict.
FIELD_FEATURES = {
    "name": "name_pct / 100",
    "street": "street_pct / 100",
    "zip": "zip_equal",
    "city": "city_equal",
    "ein_agree": SAME_TAX_ID,
    "ein_conflict": CONFLICTING_TAX_IDS,
}


def _word_jaccard_sql(field: str) -> str:
    left, right = (f"split({field}_{side}, ' ')" for side in "lr")
    return (
        f"size(array_intersect({left}, {right})) / size(array_union({left}, {right}))"
    )


# Even unrelated strings score 60 to 80 percent, so high similarities get dedicated features.
MATCH_FEATURES = {
    **FIELD_FEATURES,
    "name_close": "greatest(name_pct - 80, 0) / 20",
    "name_very_close": "greatest(name_pct - 92, 0) / 8",
    "name_words": _word_jaccard_sql("name_norm"),
    "name_missing": "(name_norm_l != '' AND name_norm_r != '') IS NOT TRUE",
    "street_close": "greatest(street_pct - 75, 0) / 25",
    "street_words": _word_jaccard_sql("street_norm"),
    "house_number": f"{first_word('street_norm_l')} = {first_word('street_norm_r')}",
    "street_missing": "(street_norm_l != '' AND street_norm_r != '') IS NOT TRUE",
    "cross_referenced": CROSS_REFERENCED,
}


def build_feature_exprs(features: Mapping[str, str]) -> list[str]:
    """Return SQL expressions that cast each feature to double and replace nulls with 0."""
    return [f"ifnull(double({sql}), 0D)" for sql in features.values()]
