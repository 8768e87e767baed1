"""Tests for the vectorized word helpers, checked against pure Python equivalents."""

from __future__ import annotations

from itertools import combinations, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold.llm.arrays import groups, slice_batches
from onefold.llm.words import hash_strings, shingle_sets, split_words
from tests.llm.test_jaccard_join import shingles

TEXTS = st.lists(st.text("abAÉé\x00 \n ", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts, width):
    hashed = shingle_sets(pa.array(["skipped", *texts])[1:], width)
    expected = [shingles(text, width) for text in texts]
    assert hashed.sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    for i, j in combinations(range(len(texts)), 2):
        assert len(set(hashed[i]) & set(hashed[j])) == len(expected[i] & expected[j])


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=30)))
def test_only_equal_strings_have_equal_hashes(strings):
    hashes = hash_strings(pa.array(strings, pa.string())).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(strings, hashes)))


def test_splits_on_unicode_punctuation_and_keeps_numbers_intact():
    texts = ["«Déjà-vu», it’s 1,250.5km… 3", ".5", "", "漢字。x"]
    words, offsets = split_words(pa.array(texts))
    assert [words[start:end].to_pylist() for start, end in pairwise(offsets)] == [
        ["Déjà", "vu", "it", "s", "1,250.5", "km", "3"],
        ["5"],
        [],
        ["漢字", "x"],
    ]


def test_batch_slicing_and_grouping_preserve_all_rows():
    batch = pa.record_batch(
        {"key": [1, 1, 1, 2, 3, 3], "text": ["a" * 900, "", "b", "c", "", "d"]}
    )
    slices = list(slice_batches([batch, batch.slice(0, 0)], limit=400))
    assert len(slices) > 2
    assert [group["key"].to_pylist() for group in groups(slices, "key")] == [
        [1, 1, 1],
        [2],
        [3, 3],
    ]
