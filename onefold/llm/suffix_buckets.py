"""Suffix sorting by bucket-pointer refinement, to the depth of one window.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer, the q-gram with
the lowest hash. Equal windows have equal anchors, so partitioning by anchor keeps matching suffixes
together. Adjacent windows usually have the same anchor and are shuffled together as one *segment*
of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import (
    Batches,
    RaggedArray,
    groups,
    find_run_starts,
    slice_batches,
)
from onefold.llm.words import int64_windows, hash_spans

register_pickle_by_value(__name__)

# Periodic text keeps the same anchor throughout, so segments are capped at about this many windows.
SEGMENT_WINDOWS = 1024
_SCAN_WINDOWS = 1 << 16
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


def cut_segments(batches: Batches, length: int, gram: int) -> Batches:
    """Split each ``owner``'s ``data`` into segments.

    ``anchor`` is a hash of the q-gram, ``sites`` the number of positions at which it anchors a
    window of the segment, and ``form`` a 128-bit digest of the segment's bytes.
    """
    for batch in slice_batches(batches, column="data"):
        strings = RaggedArray.unpack(batch["data"])
        for chunk_start in range(0, len(strings.values) - length + 1, _SCAN_WINDOWS):
            data = strings.values[
                chunk_start : chunk_start + _SCAN_WINDOWS + length - 1
            ]
            bounds = strings.bounds - chunk_start
            rows, starts, window_counts, anchors, anchor_counts = _split_segments(
                data, bounds, length, gram
            )
            view, ends = memoryview(data), starts + window_counts + length - 1
            digests = [
                xxh3_128_digest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(rows),
                    "start": (starts - bounds[rows]).astype(np.int32),
                    "windows": window_counts.astype(np.int32),
                    "sites": anchor_counts.astype(np.int32),
                    "anchor": anchors,
                    "form": pa.array(digests, pa.binary()),
                }
            )


def sort_shards(batches: Batches, length: int) -> Batches:
    """Yield, per ``form``, the offset ranges ``low .. high`` of windows repeated in its shard."""
    for shard in groups(batches, "shard"):
        segments = RaggedArray.unpack(shard["data"])
        duplicates = np.sort(find_tied_suffixes(segments, length))
        run_starts = find_run_starts(
            duplicates - np.arange(len(duplicates)),
            np.searchsorted(duplicates, segments.bounds),
        )
        rows = (
            np.searchsorted(segments.bounds, duplicates[run_starts], side="right") - 1
        )
        low = duplicates[run_starts] - segments.bounds[rows]
        high = low + np.diff(run_starts, append=len(duplicates))
        yield pa.record_batch(
            {"form": shard["form"].take(rows), "low": low, "high": high}
        )


def find_tied_suffixes(strings: RaggedArray, length: int) -> np.ndarray:
    """Return the suffixes that share their first ``length`` bytes with another, grouped by bucket.

    Suffixes are initially bucketed by their first eight bytes, and each points to its bucket. Each
    step sorts every bucket by the pointers found ``offset`` bytes later and updates the pointers,
    which the next step reuses to double the depth (Schürmann and Stoye, "An Incomplex Algorithm
    for Fast Suffix Array Construction", 2007). A suffix is dropped if it is alone in its bucket,
    would run past the end of its string, or continues with a suffix that is already unique.
    """
    suffix_lengths = strings.room
    depth = min(8, length)
    suffixes = np.flatnonzero(suffix_lengths >= depth)
    prefixes = int64_windows(strings.values)[suffixes] << 8 * (8 - depth)
    suffix_bits = len(suffix_lengths).bit_length()
    suffixes, buckets = _split_buckets(suffixes, prefixes, 64, suffix_bits)
    for offset in _doubling_offsets(depth, length):
        pointers = np.zeros(len(suffix_lengths) + offset, np.int32)
        pointers[suffixes] = buckets
        depth += offset
        offset_buckets = pointers[suffixes + offset]
        candidates = np.flatnonzero(
            (offset_buckets > 0) & (suffix_lengths[suffixes] >= depth)
        )
        keys = (buckets << suffix_bits | offset_buckets)[candidates]
        suffixes, buckets = _split_buckets(
            suffixes[candidates], keys, 2 * suffix_bits, suffix_bits
        )
    return suffixes


def _split_buckets(
    suffixes: np.ndarray, keys: np.ndarray, key_bits: int, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes with duplicate keys, sorted by key, and their 1-based bucket numbers."""
    if key_bits + suffix_bits < 64:
        # Sorting packed integers is faster than argsort.
        packed = np.sort(keys << suffix_bits | suffixes)
        keys = packed >> suffix_bits
        suffixes = packed & (1 << suffix_bits) - 1
    else:
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
    is_bucket_start = np.ones(len(keys) + 1, bool)
    is_bucket_start[1:-1] = keys[1:] != keys[:-1]
    duplicate_indices = np.flatnonzero(~(is_bucket_start[:-1] & is_bucket_start[1:]))
    return suffixes[duplicate_indices], np.cumsum(is_bucket_start[duplicate_indices])


def _doubling_offsets(current_length: int, target_length: int) -> Iterator[int]:
    """Yield the offsets that repeatedly double ``current_length``, capped at ``target_length``."""
    while current_length < target_length:
        offset = min(current_length, target_length - current_length)
        yield offset
        current_length += offset


def _split_segments(
    data: np.ndarray, bounds: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    anchor_positions = _minimizer_positions(data, length, gram)
    starts = find_run_starts(
        anchor_positions,
        np.append(bounds, bounds - length + 1).clip(0, len(anchor_positions)),
    )
    window_counts = np.diff(starts, append=len(anchor_positions))
    rows = np.searchsorted(bounds, starts, side="right") - 1
    in_bounds = starts + length <= bounds[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    anchors = hash_spans(
        data, anchor_positions[starts], anchor_positions[starts] + gram
    )

    run_starts = find_run_starts(anchors, find_run_starts(rows))
    offsets_in_run = starts - np.repeat(
        starts[run_starts], np.diff(run_starts, append=len(starts))
    )
    run_starts = find_run_starts(offsets_in_run // SEGMENT_WINDOWS, run_starts)
    merged = RaggedArray(window_counts, np.append(run_starts, len(starts)))
    return (
        rows[run_starts],
        starts[run_starts],
        merged.sums(),
        anchors[run_starts],
        merged.sizes,
    )


def _minimizer_positions(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Return the start position of each window's leftmost q-gram with the lowest hash."""
    hashes = (data + np.uint32(1)) * _ODD_MULTIPLIER
    for offset in _doubling_offsets(1, gram):
        prefix_hashes = hashes[:-offset]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> 15)) + hashes[offset:]
        ) * _ODD_MULTIPLIER
    min_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    for offset in _doubling_offsets(1, length - gram + 1):
        min_keys = np.minimum(min_keys[:-offset], min_keys[offset:])
    return min_keys & 0x7FFFFFFF
