"""Tests for exact substring deduplication, checked against brute-force sliding-window counts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold.llm import queries, repeats
from onefold.llm.arrays import RaggedArray
from onefold.llm.suffix_buckets import cut_segments, find_tied_suffixes
from onefold.operators import joins
from tests.llm.texts import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    make_edge_case_docs_df,
    generate_text,
    load_shared_texts,
)
from tests.support import assert_same_rows, data_folder, count_shuffled_rows


def brute_force_repeats(texts: dict, length: int) -> dict[int, dict]:
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        ]
        for doc_id, text in encoded_texts.items()
    }
    counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    rows_by_id = {}
    for doc_id, text in encoded_texts.items():
        mask = bytearray(b"." * len(text))
        for offset, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                mask[offset : offset + length] = b"x" * length
        rows_by_id[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "spans": [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"x+", mask)
            ],
            "kept": b"".join(
                text[slice(*run.span())] for run in re.finditer(rb"\.+", mask)
            ),
        }
    return rows_by_id


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=80), min_size=1, max_size=4), st.integers(1, 25))
def test_tied_suffixes_match_duplicate_windows(texts, length):
    strings = RaggedArray.unpack(pa.array(texts))
    windows = {
        text_start + offset: text[offset : offset + length]
        for text, text_start in zip(texts, strings.bounds)
        for offset in range(len(text) - length + 1)
    }
    counts = Counter(windows.values())
    duplicate_offsets = [
        offset for offset, window in windows.items() if counts[window] > 1
    ]
    assert sorted(find_tied_suffixes(strings, length)) == duplicate_offsets


def test_periodic_text_yields_few_segments_covering_all_windows():
    batch = pa.record_batch(
        {"owner": [0, 1], "data": [b"a" * 200_000, b"abc" * 50_000]}
    )
    segments = pa.Table.from_batches(cut_segments([batch], length=400, gram=134))
    assert len(segments) < 400
    assert sum(segments["windows"].to_pylist()) == 350_000 - 2 * 399


def test_shared_dataset_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["spans"]),
            hashlib.sha256(row["kept"]).hexdigest(),
        )
        for doc_id, row in brute_force_repeats(load_shared_texts(), 400).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, data_folder("sf0.01")), expected)


def test_skewed_buckets_from_frequent_passage_are_redistributed(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 500)
    passage = generate_text(1, 40)
    texts = [
        f"{generate_text(n, 9)}{passage[n % 7 : 50 + n]}{generate_text(-n, 9)}"
        for n in range(100, 160)
    ]
    texts = dict(
        enumerate(
            texts + [replace_random_words(passage, 2, seed) for seed in range(40)]
        )
    )
    result_df = repeats.remove_repeats(
        documents(spark, texts).repartition(3), min_bytes=60
    )
    assert collect_by_id(result_df) == brute_force_repeats(texts, 60)


def test_handles_edge_case_rows_and_repeats_at_minimum_length(spark):
    ascii_text = re.sub("[^a-z ]", "", generate_text(9, 900))
    boundary_texts = {
        20: f"1{ascii_text[:400]}2 and 3{ascii_text[1000:1399]}4",
        21: f"5{ascii_text[:400]}6 and 7{ascii_text[1000:1399]}8",
        22: f"{ascii_text[2000:2450]}é|{ascii_text[2000:2450]}è",
        23: ascii_text[3000:3300],
        24: ascii_text[3300:3600],
        25: ascii_text[3000:3600],
        26: "k" * 400,
        27: "m" * 401,
    }
    docs_df = make_edge_case_docs_df(spark).unionByName(
        documents(spark, boundary_texts), True
    )
    rows_by_id = collect_by_id(repeats.remove_repeats(docs_df))
    assert rows_by_id == brute_force_repeats(ODD_TEXTS | boundary_texts, 400)
    assert [len(rows_by_id[doc_id]["spans"]) for doc_id in boundary_texts] == [
        1,
        1,
        2,
        0,
        0,
        0,
        0,
        1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_texts_without_repeats_are_not_shuffled_when_spans_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    texts = {
        n: generate_text(n, 60) + (generate_text(-1, 40) if n < 110 else "")
        for n in range(100, 400)
    }
    result_df = repeats.remove_repeats(documents(spark, texts), min_bytes=100)
    assert count_shuffled_rows(result_df, "data") < 30
    assert collect_by_id(result_df) == brute_force_repeats(texts, 100)
