"""Exact token counting, with large documents split into overlapping chunks across tasks.

A tokenizer first pre-tokenizes text into *words* from left to right, and never merges tokens
across word boundaries. If two adjacent chunks share a word boundary inside their overlap, away
from the chunk edges, the left chunk's tokens are correct up to that boundary and the right chunk's
from there on. The chunks are spliced at that point. If any overlap has no shared boundary, the
document is retried with wider overlaps, eventually as a single chunk.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead, length, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import (
    Batches,
    RaggedArray,
    coalesce_batches,
    find_run_starts,
    slice_batches,
)
from onefold.llm.corpus import materialize_for_join, prepare_texts
from onefold.scratch import materialize_as_table

register_pickle_by_value(__name__)

# Minimum distance from a splice point to a chunk edge, which may have split a special token.
EDGE_CHARS = 32
_OVERLAP_GROWTH = 4
# Words are deduplicated over this many bytes of text, then encoded this many per tokenizer call.
_COALESCE_BYTES = 32 << 20
_WORDS_PER_CALL = 1024
_CHUNK_SCHEMA = "doc_id long, n_bytes long, start long, n_tokens long"


class Encoding(NamedTuple):
    """Token ids, their starting character offsets, and the indices of word-initial tokens."""

    ids: list[int]
    starts: np.ndarray
    openers: np.ndarray


class JsonVocabulary:
    """A ``tokenizers`` vocabulary, loaded lazily in each task from a ``.json`` file's contents."""

    def __init__(self, content: bytes):
        overrides = {"post_processor": None, "truncation": None, "padding": None}
        self._definition = json.dumps(json.loads(content) | overrides)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        text_indices = self._tokenizer.encode(texts, is_pretokenized=True).word_ids
        return np.bincount(np.array(text_indices, np.int64), minlength=len(texts))

    def encode(self, text: str) -> Encoding:
        """Tokenize a single text."""
        tokens = self._tokenizer.encode(text)
        starts = np.array([start for start, _ in tokens.offsets], np.int64)
        return Encoding(tokens.ids, starts, find_run_starts(np.array(tokens.word_ids)))


class PieceVocabulary:
    """A SentencePiece ``.model`` vocabulary. Assumes pieces do not span words (the default)."""

    def __init__(self, content: bytes):
        self._model = content

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.array(
            [len(ids) for ids in self._processor.encode(texts, num_threads=1)]
        )

    def encode(self, text: str) -> Encoding:
        """Tokenize a single text."""
        tokens = self._processor.encode(text, out_type="offset_mapping")
        pieces = tokens["pieces"]
        word_starts = [
            i
            for i in range(1, len(pieces))
            if pieces[i][0] == "▁" and pieces[i - 1][-1] != "▁"
        ]
        starts = np.array([start for start, _ in tokens["offsets"]], np.int64)
        return Encoding(tokens["ids"], starts, np.array(word_starts, np.int64))


Vocabulary = JsonVocabulary | PieceVocabulary


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    ignores_spacing: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each document.

    Counts match tokenizing the full text without BOS or EOS tokens. Set ``ignores_spacing`` if
    the tokenizer drops whitespace and encodes each whitespace-delimited word independently: words
    are then deduplicated across single-chunk texts before encoding.

    Null and empty texts have zero tokens. Rows with a null id are dropped, and duplicate ids are
    counted once. The vocabulary file is read on the driver and shipped to the tasks.
    """
    if overlap_chars < 1:
        raise ValueError("overlap_chars must be positive")
    path = Path(vocabulary_path)
    vocabulary_classes = {".json": JsonVocabulary, ".model": PieceVocabulary}
    if path.suffix not in vocabulary_classes:
        raise ValueError(
            f"a vocabulary must be a .json or a .model file, not {path.name}"
        )
    vocabulary = vocabulary_classes[path.suffix](path.read_bytes())

    texts = prepare_texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    needs_chunking = length("text") > chunk_chars
    counts = texts.where(~needs_chunking).mapInArrow(
        partial(_count_unchunked, vocabulary=vocabulary, by_word=ignores_spacing),
        "doc_id long, n_bytes long, n_tokens long",
    )
    counts = counts.withColumn("n_chunks", expr("1L"))
    pending = texts.where(needs_chunking)
    while True:
        spliced = materialize_as_table(
            _splice_chunks(pending, vocabulary, chunk_chars, overlap_chars)
        )
        counts = counts.unionByName(spliced.where("aligned").drop("aligned"))
        failed_ids = spliced.where("NOT aligned").select("doc_id")
        if failed_ids.isEmpty():
            return counts
        pending = texts.join(materialize_for_join(failed_ids), "doc_id", "left_semi")
        overlap_chars *= _OVERLAP_GROWTH


def _splice_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    # A chunk's two overlaps must be disjoint, or its splice points could be out of order.
    stride = max(chunk_chars, 2 * overlap)
    encoded = (
        texts.mapInArrow(
            partial(_split_into_chunks, stride=stride, overlap=overlap),
            "doc_id long, n_bytes long, start long, text string",
        )
        .repartition("doc_id", "start")
        .mapInArrow(
            partial(
                _encode_chunks, vocabulary=vocabulary, stride=stride, overlap=overlap
            ),
            f"{_CHUNK_SCHEMA}, before map<string, long>, after map<string, long>",
        )
    )
    next_chunk = lead("before").over(Window.partitionBy("doc_id").orderBy("start"))
    return (
        encoded.withColumn("next", next_chunk)
        .withColumn(
            "seam", expr("get(array_intersect(map_keys(after), map_keys(next)), 0)")
        )
        .groupBy("doc_id", "n_bytes")
        .agg(
            expr("sum(n_tokens - ifnull(after[seam] + next[seam], 0)) AS n_tokens"),
            expr("count(*) AS n_chunks"),
            expr("count(seam) = count(next) AS aligned"),
        )
    )


def _split_into_chunks(batches: Batches, stride: int, overlap: int) -> Batches:
    for batch in slice_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "doc_id": doc["doc_id"],
                    "n_bytes": doc["n_bytes"],
                    "start": start,
                    "text": doc["text"][start : start + stride + overlap],
                }
                for doc in batch.to_pylist()
                for start in range(0, max(len(doc["text"]) - overlap, 1), stride)
            ]
        )


def _encode_chunks(
    batches: Batches, vocabulary: Vocabulary, stride: int, overlap: int
) -> Batches:
    """Count chunk tokens in total, ``before`` each leading splice and ``after`` each trailing one."""
    splice_map_type = pa.map_(pa.string(), pa.int64())
    for chunks in slice_batches(batches):
        counts, before, after = [], [], []
        for text in chunks["text"].to_pylist():
            encoding = vocabulary.encode(text)
            n_tokens = len(encoding.ids)
            counts.append(n_tokens)
            before.append(list(_find_word_boundaries(text, encoding, 0, overlap)))
            tail_boundaries = _find_word_boundaries(text, encoding, stride, overlap)
            after.append(
                [(key, n_tokens - token_idx) for key, token_idx in tail_boundaries]
            )
        yield (
            chunks.drop_columns("text")
            .append_column("n_tokens", pa.array(counts))
            .append_column("before", pa.array(before, splice_map_type))
            .append_column("after", pa.array(after, splice_map_type))
        )


def _find_word_boundaries(
    text: str, encoding: Encoding, overlap_start: int, width: int
) -> Iterator[tuple[str, int]]:
    """Yield ``(key, token index)`` for word starts in an overlap, keyed by offset and token ids.

    Skips the outermost words, which may be truncated, and words starting with a combining mark,
    which may belong to the preceding character.
    """
    ids, starts, word_starts = encoding
    offsets = starts[word_starts] - overlap_start
    is_interior = (offsets >= EDGE_CHARS) & (offsets <= width - EDGE_CHARS)
    for i in np.flatnonzero(is_interior[1:-2]) + 1:
        if not unicodedata.category(text[overlap_start + offsets[i]]).startswith("M"):
            yield f"{offsets[i]}:{ids[word_starts[i] : word_starts[i + 1]]}", int(
                word_starts[i]
            )


def _count_unchunked(
    batches: Batches, vocabulary: Vocabulary, by_word: bool
) -> Batches:
    for batch in (
        coalesce_batches(batches, _COALESCE_BYTES)
        if by_word
        else slice_batches(batches)
    ):
        texts = batch["text"]
        counts = (
            _count_by_word(texts, vocabulary)
            if by_word
            else vocabulary.count(texts.to_pylist())
        )
        yield batch.select(["doc_id", "n_bytes"]).append_column(
            "n_tokens", pa.array(counts)
        )


def _count_by_word(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    token_counts = np.zeros(len(dict_encoded.dictionary), np.int64)
    for start in range(0, len(token_counts), _WORDS_PER_CALL):
        word_slice = slice(start, start + _WORDS_PER_CALL)
        token_counts[word_slice] = vocabulary.count(
            dict_encoded.dictionary[word_slice].to_pylist()
        )
    sizes = words.value_lengths().to_numpy()
    return RaggedArray.from_sizes(
        token_counts[dict_encoded.indices.to_numpy()], sizes
    ).sums()
