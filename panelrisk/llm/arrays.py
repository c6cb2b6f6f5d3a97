"""NumPy views of variable-length Arrow columns, and vectorized operations on them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, which is bijective."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def batch_row_ranges(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges of at most ``batch_size`` values, not counting each range's last row."""
    return pairwise(run_offsets(offsets[:-1] // batch_size).tolist())


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored as a flat array of values plus row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a numeric Arrow list column, treating null lists as empty."""
        column = _combine_chunks(column)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary column, treating nulls as empty."""
        column = _combine_chunks(column).cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.arange(len(self)).repeat(self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Truncate each row to its corresponding length in ``lengths``."""
        return RaggedArray(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = mask.nonzero()[0]
        return RaggedArray(self.values[indices], indices.searchsorted(self.offsets))

    def as_sets(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_first_occurrence[:-1])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of text in ``column`` to bound downstream memory use."""
    for batch in batches:
        for start, end in batch_row_ranges(
            RaggedArray.of_bytes(batch[column]).offsets, size
        ):
            yield batch.slice(start, end - start)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
