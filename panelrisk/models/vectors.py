"""Conversions between Arrow columns of equal-length arrays and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def as_byte_matrix(binary_array: pa.Array) -> np.ndarray:
    """Return a zero-copy matrix view of a column of equal-length byte strings, with one row per string."""
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(binary_array.type) else np.int32
    )
    start = offsets[binary_array.offset]
    end = offsets[binary_array.offset + len(binary_array)]
    return np.frombuffer(data, np.uint8)[start:end].reshape(len(binary_array), -1)
