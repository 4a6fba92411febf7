"""Helpers for ragged arrays stored as flat NumPy and Arrow arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TOKEN_ID_DTYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spread(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[start, start + length)` into parallel arrays of range ids and element indices."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def flatten_span_bounds(
    spans: pa.ListArray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its `start` and `end` offsets in the concatenated rows.

    Spans are clipped to the row sizes in `lengths`. A span with a null bound is empty (end <= start).
    """
    row_ids = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    flat = spans.flatten()
    base = lengths_to_offsets(lengths)[row_ids]
    starts = flat.field("start").fill_null(2**62).to_numpy()
    ends = flat.field("end").fill_null(0).to_numpy()
    return (
        row_ids,
        base + np.clip(starts, 0, lengths[row_ids]),
        base + np.clip(ends, 0, lengths[row_ids]),
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most `budget`. An oversized item gets its own slice."""
    prefix_sums, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each list, without copying `values`."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary_array(
    column: pa.Array, dtype: np.dtype = TOKEN_ID_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into offsets and values, treating nulls as empty lists. Inverse of `to_binary_array`."""
    column = column.cast(pa.binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    base_offset = offsets[0]
    offsets = offsets - offsets[0]
    if (offsets % dtype.itemsize).any():
        raise ValueError(f"expected numbers of {dtype.itemsize} bytes each")
    offsets //= dtype.itemsize
    return offsets, np.frombuffer(data or b"", dtype, offsets[-1], base_offset)
