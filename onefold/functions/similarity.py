"""String similarity functions, computed over the code points of the full values.

Spark has no built-in Jaro-Winkler function, so it is implemented in NumPy over Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import IntegerType

from onefold.functions.cleaning import ColumnOrName
from onefold.functions.codepoints import (
    CODE_POINT_BITS,
    CodePoints,
    byte_sizes,
    split_rows_by_bytes,
)
from onefold.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Winkler's (1990) bonus for a common prefix, and the Jaro similarity above which it applies.
PREFIX_LENGTH = 4
PREFIX_SCALE = 0.1
BONUS_THRESHOLD = 0.7


def jaro_winkler_pct(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return Jaro-Winkler similarity as an integer percentage: null for null input, 0 for empty."""
    return _jaro_winkler_udf(left, right)


def edit_distance_pct(left: Column, right: Column) -> Column:
    """Return normalized Levenshtein similarity (integer 0-100): null for null input, 0 for empty."""
    max_length = greatest(length(left), length(right)).cast("long")
    unchanged_chars = max_length - levenshtein(left, right)
    return floor(unchanged_chars * 100 / greatest(max_length, lit(1))).cast("int")


def exact_pct(left: Column, right: Column) -> Column:
    """Return 100 if the strings are equal, or 0 if they differ or either is null."""
    return when(left == right, 100).otherwise(0)


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct code point trigrams of a string, without padding."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def jaro_winkler_percents(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute :func:`jaro_winkler_pct` for one Arrow batch, short-circuiting equal strings."""
    is_equal = pc.equal(left, right)
    sizes = byte_sizes(left) + byte_sizes(right)
    scores = np.where(sizes > 0, 100, 0)
    for rows in split_rows_by_bytes(
        pc.indices_nonzero(pc.invert(is_equal)).to_numpy(), sizes
    ):
        similarity = _jaro_winkler(
            CodePoints(left.take(rows)), CodePoints(right.take(rows))
        )
        scores[rows] = np.floor(100 * similarity + 1e-9)
    return pa.array(
        scores, pa.int32(), mask=is_equal.is_null().to_numpy(zero_copy_only=False)
    )


# Marked non-deterministic only so that filtering on a score does not evaluate the UDF twice.
_jaro_winkler_udf = arrow_udf(jaro_winkler_percents, IntegerType()).asNondeterministic()


def _jaro_winkler(left: CodePoints, right: CodePoints) -> np.ndarray:
    num_rows = len(left.lengths)
    left_mask, right_mask = _matching_characters(left, right)
    match_rows = left.rows[left_mask]
    matches = np.bincount(match_rows, minlength=num_rows)
    out_of_order = left.values[left_mask] != right.values[right_mask]
    transpositions = np.bincount(match_rows[out_of_order], minlength=num_rows) // 2
    jaro = (
        matches / np.maximum(left.lengths, 1)
        + matches / np.maximum(right.lengths, 1)
        + (matches - transpositions) / np.maximum(matches, 1)
    ) / 3

    prefix_lengths = np.zeros(num_rows)
    min_lengths = np.minimum(left.lengths, right.lengths)
    active_rows = np.flatnonzero(jaro > BONUS_THRESHOLD)
    for pos in range(PREFIX_LENGTH):
        active_rows = active_rows[min_lengths[active_rows] > pos]
        is_equal = (
            left.values[left.starts[active_rows] + pos]
            == right.values[right.starts[active_rows] + pos]
        )
        active_rows = active_rows[is_equal]
        prefix_lengths[active_rows] += 1
    return jaro + prefix_lengths * PREFIX_SCALE * (1 - jaro)


def _matching_characters(
    left: CodePoints, right: CodePoints
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask for each side marking the characters matched within the match window.

    Different characters never compete for a match. Both sides are therefore sorted by row,
    character and position, and the n-th occurrences of all characters are matched in one step.
    """
    max_lengths = np.maximum(left.lengths, right.lengths)
    window = np.maximum(max_lengths // 2 - 1, 0)
    position_bits = int(2 * max_lengths.max(initial=0)).bit_length()
    row_shift = position_bits + CODE_POINT_BITS

    def build_sorted_keys(side: CodePoints) -> np.ndarray:
        return np.sort(
            side.rows << row_shift | side.values << position_bits | side.places
        )

    def build_mask(side: CodePoints, keys: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(side.values), bool)
        mask[side.starts[keys >> row_shift] + (keys & ((1 << position_bits) - 1))] = (
            True
        )
        return mask

    left_keys = build_sorted_keys(left)
    right_keys = build_sorted_keys(right)
    max_distance = window[left_keys >> row_shift]
    right_idx = np.searchsorted(right_keys, left_keys - max_distance)
    right_keys = np.append(right_keys, np.iinfo(np.int64).max)
    is_repeat = np.diff(left_keys >> position_bits, prepend=-1, append=-2) == 0
    matched = np.zeros(len(left_keys), bool)
    left_idx = np.flatnonzero(~is_repeat[:-1])
    while len(left_idx):
        matched[left_idx] = (
            right_keys[right_idx[left_idx]]
            <= left_keys[left_idx] + max_distance[left_idx]
        )
        left_idx = left_idx[is_repeat[left_idx + 1]] + 1
        right_idx[left_idx] = np.maximum(
            right_idx[left_idx], right_idx[left_idx - 1] + matched[left_idx - 1]
        )
    return build_mask(left, left_keys[matched]), build_mask(
        right, right_keys[right_idx[matched]]
    )
