"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Every token has a sparse random *index vector* derived from its hash. Its *context vector* is the
sum of its neighbours' index vectors over the whole corpus, so tokens that occur in similar contexts
get similar vectors. Tokens are hashed into a fixed number of slots, which bounds the size of the
embedding table regardless of corpus size.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import Batches, RaggedArray, groups, mix64, slice_batches
from onefold.llm.words import (
    ASCII_LOWER,
    DIGITS,
    LETTERS,
    NON_ASCII,
    build_byte_class_table,
    find_class_runs,
    hash_spans,
    hash_windows,
    translate,
)

register_pickle_by_value(__name__)

HASH_SLOTS = 1 << 16
DIMENSIONS = 32
NONZEROS = 4
POOLED_DIMENSIONS = 3 * DIMENSIONS + 4

# The table of context sums is split into this many bands, which are aggregated in parallel.
_BANDS = 1024
# Tokens are runs of letters and digits, of punctuation, or of line feeds.
_TOKEN_CLASSES = build_byte_class_table(
    LETTERS + DIGITS, string.punctuation.encode(), b"\n"
)
# A token's shape encodes its length (capped at 15 bytes) and its first and last byte classes.
_SHAPE_CLASSES = build_byte_class_table(
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    NON_ASCII,
    DIGITS,
    b"\n",
    b".,",
)
_NUM_SHAPES = 16 * 8 * 8


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts, stored as the shape of each token and the hash of its lowercase form."""

    hashes: RaggedArray
    shapes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize a column of texts."""
        text_bytes = RaggedArray.unpack(texts)
        starts, ends = find_class_runs(
            translate(text_bytes.values, _TOKEN_CLASSES), text_bytes.bounds
        )
        hashes = hash_spans(
            translate(text_bytes.values, ASCII_LOWER), starts.values, ends
        )
        classes = translate(text_bytes.values, _SHAPE_CLASSES)
        lengths = np.minimum(ends - starts.values, 15)
        shapes = lengths << 6 | classes[starts.values] << 3 | classes[ends - 1]
        return cls(
            RaggedArray(hashes, starts.bounds), RaggedArray(shapes, starts.bounds)
        )

    @property
    def slots(self) -> RaggedArray:
        """Each token's row index in the embedding table."""
        return RaggedArray(
            (self.hashes.values & HASH_SLOTS - 1).astype(np.int32), self.hashes.bounds
        )


@dataclass(frozen=True)
class WordVectors:
    """Token embeddings: a unit context vector per hash slot and an index vector per shape."""

    contexts: np.ndarray
    shapes: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text into its mean token vector and the standard deviation of its contexts.

        Averages do not capture length or repetition, so each row ends with the log token count and
        the fractions of distinct tokens, distinct trigrams and consecutively repeated tokens.
        """
        tokens = Tokens.of(texts)
        hashes, sizes = tokens.hashes, tokens.hashes.sizes
        mean, mean_square = _compute_moments(tokens.slots, self.contexts)
        shape_mean, _ = _compute_moments(tokens.shapes, self.shapes)
        remaining = hashes.room
        trigrams = RaggedArray(hash_windows(hashes.values, 3), hashes.bounds).where(
            remaining >= 3
        )
        repeats = hashes.where(
            (hashes.values == np.roll(hashes.values, -1)) & (remaining >= 2)
        )
        count_features = [
            np.log1p(sizes),
            (hashes.tally()[0].sizes + 1) / (sizes + 1),
            (trigrams.tally()[0].sizes + 1) / (trigrams.sizes + 1),
            repeats.sizes / (sizes + 1),
        ]
        std = np.sqrt(np.maximum(mean_square - mean**2, 0))
        return np.column_stack([mean, std, shape_mean, *count_features]).astype(
            np.float32
        )


def learn_word_vectors(texts: DataFrame) -> WordVectors:
    """Learn word vectors from all texts. Integer sums make them independent of partitioning."""
    schema = "band long, sums binary"
    bands = (
        texts.select("text")
        .mapInArrow(_sum_contexts, schema)
        .repartition("band")
        .sortWithinPartitions("band")
        .mapInArrow(_sum_bands, schema)
    )
    contexts = np.zeros((HASH_SLOTS, DIMENSIONS), np.float32)
    for batch in bands.toArrow().to_batches():
        sums = RaggedArray.unpack(batch["sums"], np.int64).values
        contexts.reshape(_BANDS, -1)[batch["band"].to_numpy()] = sums.reshape(
            len(batch), -1
        )
    contexts /= np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)

    shapes = np.zeros((_NUM_SHAPES, DIMENSIONS), np.float32)
    shape_ids = np.arange(_NUM_SHAPES)
    _add_index_vectors(shapes, shape_ids, mix64(shape_ids))
    return WordVectors(contexts, shapes)


def _add_index_vectors(
    table: np.ndarray, row_indices: np.ndarray, hashes: np.ndarray
) -> None:
    """Add a sparse vector of alternating +1 and -1 to each row, at positions given by hash bytes."""
    flat_table = table.reshape(-1)
    row_offsets = row_indices * DIMENSIONS
    for i in range(NONZEROS):
        sign = table.dtype.type((-1) ** i)
        np.add.at(flat_table, row_offsets + (hashes >> 8 * i & DIMENSIONS - 1), sign)


def _sum_contexts(batches: Batches) -> Batches:
    table = np.zeros((HASH_SLOTS, DIMENSIONS), np.int64)
    for batch in slice_batches(batches):
        tokens = Tokens.of(batch["text"])
        slots = tokens.slots.values
        hashes = mix64(tokens.hashes.values)
        left = np.flatnonzero(tokens.hashes.room > 1)
        # Left and right neighbours use different halves of the hash to capture word order.
        _add_index_vectors(table, slots[left], hashes[left + 1])
        _add_index_vectors(table, slots[left + 1], hashes[left] >> 32)
    bands = table.reshape(_BANDS, -1)
    nonzero_bands = np.flatnonzero(bands.any(axis=1))
    sums = RaggedArray.from_sizes(
        bands[nonzero_bands].ravel(), np.full(len(nonzero_bands), bands.shape[1])
    )
    yield pa.record_batch({"band": nonzero_bands, "sums": sums.pack()})


def _sum_bands(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for rows in groups([batch], "band"):
            band = rows["band"][0].as_py()
            sums = RaggedArray.unpack(rows["sums"], np.int64).values
            totals[band] = totals.get(band, 0) + sums.reshape(len(rows), -1).sum(axis=0)
    for band, sums in totals.items():
        yield pa.record_batch({"band": [band], "sums": [sums.tobytes()]})


def _compute_moments(
    row_indices: RaggedArray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and mean square of each text's vectors, looked up in ``table``."""
    distinct, counts = row_indices.tally()
    weights = RaggedArray(counts / row_indices.sizes[distinct.owners], distinct.bounds)
    mean, mean_square = np.zeros((2, len(row_indices), DIMENSIONS))
    for i in range(len(row_indices)):
        vectors = table[distinct[i]].astype(np.float64)
        mean[i], mean_square[i] = weights[i] @ vectors, weights[i] @ vectors**2
    return mean, mean_square
