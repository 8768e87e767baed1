"""Tests for token counting, checked against unchunked encoding with the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from onefold.llm import queries
from onefold.llm.token_counts import count_tokens
from tests.llm.texts import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_docs_df,
    generate_text,
    load_shared_texts,
)
from tests.support import assert_same_rows, data_folder

WORD_BPE_FILE = "word_bpe_49k.json"
# Fragments used to generate texts that exercise tokenizer edge cases.
EDGE_CASE_FRAGMENTS = [
    *("the", "It's", "'ll", "'", "12345", "...", "漢字漢", "😀", "İΣ", "ẹ́", "가"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        " ",
        " ",
        "   ",
        "\n\n",
        " ",
        "\x1c",
        "\x85",
    ),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name: str, texts: dict) -> list[tuple]:
    input_texts = [text or "" for text in texts.values()]
    if name.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=tokenizer_path(name)).encode(
            input_texts
        )
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        encodings = [
            tokenizer.encode(text, add_special_tokens=False) for text in input_texts
        ]
    return [
        (doc_id, len(text.encode()), len(tokens))
        for doc_id, text, tokens in zip(texts, input_texts, encodings)
    ]


def make_edge_case_texts() -> dict[int, str]:
    rng = random.Random(3)
    fragments = EDGE_CASE_FRAGMENTS + [" "] * 8
    return {
        100 + n: "".join(rng.choices(fragments, k=rng.randrange(600)))
        for n in range(150)
    }


def test_shared_dataset_matches_reference_counts(spark):
    counts_df = queries.token_counts(spark, data_folder("sf0.001")).drop("n_chunks")
    expected = reference_token_counts(WORD_BPE_FILE, load_shared_texts("sf0.001"))
    assert_same_rows(counts_df, [(*row, row[2] > 2048) for row in expected])


@pytest.mark.parametrize(
    "name", [WORD_BPE_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunking_edge_case_texts_preserves_token_counts(spark, name):
    texts = make_edge_case_texts()
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_path(name), 200, overlap_chars=100
    )
    assert counts_df.where("n_chunks > 3").count() > 10
    assert_same_rows(counts_df.drop("n_chunks"), reference_token_counts(name, texts))


def test_chunk_overlap_grows_only_when_it_has_no_split_point(spark):
    texts = {
        0: generate_text(0, 3000),
        1: f"{generate_text(1, 1500)} {'x' * 700} {generate_text(2, 1500)}",
        2: "y" * 3000,
    }
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_path(WORD_BPE_FILE), 256, overlap_chars=128
    )
    assert_same_rows(
        counts_df.drop("n_chunks"), reference_token_counts(WORD_BPE_FILE, texts)
    )
    chunk_counts = {
        doc_id: row["n_chunks"] for doc_id, row in collect_by_id(counts_df).items()
    }
    assert chunk_counts[0] > 50 > chunk_counts[1] > chunk_counts[2] == 1


def test_counting_by_distinct_words_handles_edge_case_rows(spark):
    docs_df = make_edge_case_docs_df(spark).unionByName(
        documents(spark, make_edge_case_texts()), True
    )
    counts_df = count_tokens(
        docs_df, tokenizer_path(WORD_BPE_FILE), ignores_spacing=True
    ).drop("n_chunks")
    assert_same_rows(
        counts_df,
        reference_token_counts(WORD_BPE_FILE, ODD_TEXTS | make_edge_case_texts()),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(WORD_BPE_FILE)).count() == 0
    )
