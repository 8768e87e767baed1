"""Flat NumPy representation of string batches, for vectorized helpers that run on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from onefold.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CODE_POINT_BITS = 21
SLICE_BYTES = 100_000


def split_rows_by_bytes(rows: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split row indices into slices of about :data:`SLICE_BYTES` of text each.

    Each slice fits in the CPU cache, and a batch of long strings cannot exhaust memory.
    """
    return np.split(
        rows, np.flatnonzero(np.diff(np.cumsum(sizes[rows]) // SLICE_BYTES)) + 1
    )


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the size of each string in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


class CodePoints:
    """Flattened code points of a string batch, each with its row index and position in that row."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string()))
        joined = pc.binary_join(text_list, "")[0].as_py()
        self.values = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        self.rows = np.repeat(np.arange(len(texts)), self.lengths)
        self.places = np.arange(len(self.values)) - np.repeat(self.starts, self.lengths)
