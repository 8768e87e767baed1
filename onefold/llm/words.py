"""Vectorized word tokenization and hashing for batches of text, with no per-word Python loop."""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import RaggedArray, concat_ranges, find_run_starts, mix64

register_pickle_by_value(__name__)


def build_byte_class_table(*byte_groups: Iterable[int]) -> bytes:
    """Build a lookup table mapping each byte to its one-based group index, or 0 if ungrouped."""
    table = bytearray(256)
    for class_id, group in enumerate(byte_groups, start=1):
        for byte in group:
            table[byte] = class_id
    return bytes(table)


NON_ASCII = bytes(range(128, 256))
LETTERS = string.ascii_letters.encode() + NON_ASCII
DIGITS = string.digits.encode()
ASCII_LOWER = bytes(range(256)).lower()

_NON_WHITESPACE = build_byte_class_table(
    set(range(256)) - set(string.whitespace.encode())
)
_LETTER_OR_DIGIT = build_byte_class_table(LETTERS, DIGITS)
_DIGIT_CLASS = _LETTER_OR_DIGIT[ord("0")]
# UTF-8 punctuation and symbol ranges, as (lead byte, maximum second byte, sequence length):
# U+0080-00BF, U+2000-2BFF and U+3000-303F.
_SYMBOL_BLOCKS = ((0xC2, 0xBF, 2), (0xE2, 0xAF, 3), (0xE3, 0x80, 3))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_ODD_MULTIPLIER = 0x2545F4914F6CDD1D


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def find_class_runs(
    classes: np.ndarray, bounds: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of runs of one nonzero class."""
    run_bounds = np.append(find_run_starts(classes, bounds), len(classes))
    nonzero_runs = np.flatnonzero(classes[run_bounds[:-1]])
    starts = run_bounds[nonzero_runs]
    return (
        RaggedArray(starts, np.searchsorted(starts, bounds)),
        run_bounds[nonzero_runs + 1],
    )


def int64_windows(data: np.ndarray) -> np.ndarray:
    """Return sliding 8-byte windows as int64 values, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    windows = int64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) >> 3
    spans = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    tail_blocks = (
        windows[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    hashes[long_spans] += RaggedArray.from_sizes(
        mix64(mix64(tail_blocks) + offsets), n_tail_blocks
    ).sums()
    return mix64(hashes + lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    text = RaggedArray.unpack(strings)
    return hash_spans(text.values, text.bounds[:-1], text.bounds[1:])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, zero-padded at the end."""
    windows = hashes.copy()
    for offset in range(1, width):
        windows *= _ODD_MULTIPLIER
        windows[:-offset] += hashes[offset:]
    return mix64(windows)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all word and number tokens (e.g. ``1,250.5``) and each text's offsets into them."""
    text = RaggedArray.unpack(texts)
    data = text.values
    classes = translate(text.values, _LETTER_OR_DIGIT)
    for lead_byte, max_second_byte, length in _SYMBOL_BLOCKS:
        offsets = np.flatnonzero(data == lead_byte)
        classes[
            offsets[data[offsets + 1] <= max_second_byte, None] + np.arange(length)
        ] = 0
    is_digit = classes == _DIGIT_CLASS
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    inside_text = ~np.isin(between_digits, text.bounds) & ~np.isin(
        between_digits + 1, text.bounds
    )
    classes[
        between_digits[np.isin(data[between_digits], list(b".,")) & inside_text]
    ] = _DIGIT_CLASS

    starts, ends = find_class_runs(classes, text.bounds)
    words = RaggedArray.from_sizes(data[classes != 0], ends - starts.values)
    return words.pack().view(pa.string()), starts.bounds


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize with :func:`split_words` and lowercase the tokens."""
    words, bounds = split_words(texts)
    return pc.utf8_lower(words), bounds


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash the tokens from :func:`split_lowercase_words`, grouped by text."""
    words, bounds = split_lowercase_words(texts)
    return RaggedArray(hash_strings(words), bounds)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``width`` words produces a single shingle, and a text with no words produces none.
    """
    text = RaggedArray.unpack(texts)
    starts, ends = find_class_runs(translate(text.values, _NON_WHITESPACE), text.bounds)
    hashes = hash_spans(translate(text.values, ASCII_LOWER), starts.values, ends)
    word_counts = starts.sizes
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    padded = RaggedArray.from_sizes(
        np.zeros(padded_counts.sum(), np.int64), padded_counts
    )
    padded.values[concat_ranges(padded.bounds[:-1], word_counts)] = hashes
    shingles = RaggedArray(hash_windows(padded.values, width), padded.bounds)
    return shingles.where(padded.room >= width).tally()[0]
