"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_parts(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths (0 for null) and the flattened values."""
    return (
        pc.list_value_length(lists).fill_null(0).to_numpy(),
        pc.list_flatten(lists).to_numpy(),
    )


def build_list_array(
    lengths: Sequence[int] | np.ndarray, values: np.ndarray
) -> pa.ListArray:
    """Build a list array from lengths and flattened values. Inverse of :func:`list_parts`."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    lengths, values = list_parts(lists)
    width = lengths.max(initial=0)
    if (lengths != width).any():
        raise ValueError(
            f"Vectors must have one length, but lengths run from {lengths.min()} to {width}"
        )
    return values.reshape(len(lengths), width)


def lists_of_matrix(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def columns_to_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Stack numeric columns into a float64 matrix. Nulls become NaN."""
    return np.column_stack([np.asarray(table[name], np.float64) for name in columns])


def positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group. Group ids must be sorted and non-negative."""
    sizes = np.bincount(group_ids)
    return np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]
