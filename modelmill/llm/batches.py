"""Helpers for applying NumPy and Arrow kernels to a text column in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from modelmill.execution import ship_package

SLICE_BYTES = 2 * 1024 * 1024


def whole_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to slices of :func:`whole_text` and any extra columns."""

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(values[rows] for values in columns))
                for rows in iter_text_slices(columns[0])
            ]
        )

    ship_package(SparkSession.active())
    # The kernels are deterministic, but marking the UDF nondeterministic stops filter pushdown from evaluating it twice.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(
        whole_text(text), *extra_cols
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES``. Texts are never split, so a long text can exceed the target."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, target: int) -> Iterator[slice]:
    """Yield consecutive slices, each totalling at most ``target`` plus the size of its first element."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Invert :func:`byte_view`. ``offsets`` count elements of ``data``, which may be wider than a byte."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
