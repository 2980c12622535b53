"""Vectorised conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa


def flatten_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column of any depth into a 1-D array, preserving order."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    while pa.types.is_list(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return (
        flatten_values(column).astype(np.float64, copy=False).reshape(len(column), -1)
    )


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert an N-D array to a nested list column, using the first axis as rows."""
    column = pa.array(values.reshape(-1))
    for width in reversed(values.shape[1:]):
        offsets = np.arange(0, len(column) + 1, width, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def to_ragged_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def split_matrices(column: pa.ListArray) -> list[np.ndarray]:
    """Convert each row to a matrix. Rows must be non-empty lists of equal-length lists."""
    end_offsets = np.cumsum(column.value_lengths().to_numpy())
    return np.split(to_matrix(column.flatten()), end_offsets[:-1])
