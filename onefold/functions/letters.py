"""Compact character signatures that give an upper bound on string similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from onefold.functions.cleaning import ColumnOrName
from onefold.functions.codepoints import (
    CODE_POINT_BITS,
    CodePoints,
    byte_sizes,
    split_rows_by_bytes,
)
from onefold.functions.shipping import register_pickle_by_value
from onefold.functions.similarity import PREFIX_LENGTH, PREFIX_SCALE

register_pickle_by_value(__name__)

_BITMAP_BITS = 128
# Code point span of digits and A-Z, so that their first three occurrences map to separate bits.
_STRIDE = ord("Z") - ord("0") + 1


def char_signature(text: ColumnOrName) -> Column:
    """Compute a string's ``length``, ``first`` character and character bitmap (``low``, ``high``).

    The n-th occurrence of a character always sets the same bit, so each bit set in only one of two
    signatures represents a character that cannot be matched. Null is treated as an empty string.
    """
    signature_schema = (
        "struct<length: bigint, first: bigint, low: bigint, high: bigint>"
    )
    return arrow_udf(letter_sets, signature_schema)(text)


def jaro_winkler_upper_bound_sql(left: str, right: str) -> str:
    """Build SQL for a Jaro-Winkler upper bound (0 to 1) from two :func:`char_signature` columns."""

    def max_matches_sql(side: str, other: str) -> str:
        unmatched = " + ".join(
            f"bit_count({side}.{word} & ~{other}.{word})" for word in ("low", "high")
        )
        return f"{side}.length - ({unmatched})"

    max_matches = (
        f"least({max_matches_sql(left, right)}, {max_matches_sql(right, left)})"
    )
    match_ratio_sum = f"{max_matches} * (1 / greatest({left}.length, 1) + 1 / greatest({right}.length, 1))"
    prefix_bonus = (
        f"if({left}.first = {right}.first, {PREFIX_LENGTH * PREFIX_SCALE}D, 0)"
    )
    return f"(1 - (1 - {prefix_bonus}) * (2 - {match_ratio_sum}) / 3)"


def letter_sets(texts: pa.Array) -> pa.Array:
    """Compute :func:`char_signature` for one Arrow batch."""
    texts = texts.fill_null("")
    slices = split_rows_by_bytes(np.arange(len(texts)), byte_sizes(texts))
    return pa.concat_arrays(
        [_compute_signatures(CodePoints(texts.take(rows))) for rows in slices]
    )


def _compute_signatures(texts: CodePoints) -> pa.StructArray:
    char_keys = np.sort(texts.rows << CODE_POINT_BITS | texts.values)
    occurrence = np.arange(len(char_keys)) - np.searchsorted(char_keys, char_keys)
    bits = np.zeros((len(texts.lengths), _BITMAP_BITS), bool)
    bits[texts.rows, (char_keys + _STRIDE * occurrence) % _BITMAP_BITS] = True
    low, high = np.packbits(bits, axis=1).view(np.int64).T
    first_chars = np.where(
        texts.lengths > 0, np.append(texts.values, 0)[texts.starts], 0
    )
    columns = {"length": texts.lengths, "first": first_chars, "low": low, "high": high}
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
