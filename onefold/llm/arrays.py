"""NumPy and Arrow utilities for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from onefold.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Text is processed in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead, so that rows with empty text also count towards the slice size.
ROW_BYTES = 256


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split flat values into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> RaggedArray:
        """Group values by row index, preserving their order within each row."""
        order = np.argsort(row_indices, kind="stable")
        return cls.from_sizes(
            values[order], np.bincount(row_indices, minlength=num_rows)
        )

    @classmethod
    def unpack(cls, column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Return a view of the bytes of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return self.bounds[1:] - self.bounds[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def room(self) -> np.ndarray:
        """The number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.bounds[1:], self.sizes) - np.arange(len(self.values))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        starts = self.bounds[row_indices]
        sizes = self.bounds[row_indices + 1] - starts
        return RaggedArray.from_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        run_starts = find_run_starts(values, self.bounds)
        distinct = RaggedArray(
            values[run_starts], np.searchsorted(run_starts, self.bounds)
        )
        return distinct, np.diff(run_starts, append=len(values))

    def sums(self) -> np.ndarray:
        """Sum each row's values, which may be vectors."""
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty_rows = np.flatnonzero(self.sizes)
        sums[non_empty_rows] = np.add.reduceat(self.values, self.bounds[non_empty_rows])
        return sums

    def pack(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    indices = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    indices += np.arange(len(indices))
    return indices


def find_run_starts(
    values: np.ndarray, boundaries: np.ndarray | None = None
) -> np.ndarray:
    """Return the start index of each run of equal values, also splitting at ``boundaries``."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    if boundaries is not None:
        is_start[boundaries] = True
    return np.flatnonzero(is_start[:-1])


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ascending ``keys``, and the matched key indices."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Split batches at row boundaries into slices with about ``limit`` bytes in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
        slice_starts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
        for start, end in pairwise([*slice_starts, len(sizes)]):
            yield batch.slice(start, end - start)


def coalesce_batches(batches: Iterable[pa.RecordBatch], limit: int) -> Batches:
    """Split batches with :func:`slice_batches`, then merge the slices up to ``limit`` bytes."""
    pending, pending_bytes = [], 0
    for batch in slice_batches(batches, min(limit, SLICE_BYTES)):
        batch_bytes = batch["text"].nbytes + ROW_BYTES * len(batch)
        if pending and pending_bytes + batch_bytes > limit:
            merged = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield merged
        pending.append(batch)
        pending_bytes += batch_bytes
    if pending:
        yield pa.concat_batches(pending)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Yield one batch per value of the integer ``key`` column. Input must be sorted by ``key``."""
    pending, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            current_key = keys[start]
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.concat_batches(pending)
