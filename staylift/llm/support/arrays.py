"""Conversions between Arrow's ragged arrays and flat NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of each list within ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index for each position in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binary(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each run of ``values``."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a string array."""
    _, offset_buffer, data = texts.cast(pa.binary()).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def filter_list_items(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the items of all lists by one flat mask."""
    return as_lists(
        lengths_to_offsets(mask)[list_offsets(lists)], lists.flatten().filter(mask)
    )


def concatenate_runs(offsets: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate each run of consecutive lists into a single list."""
    return as_lists(list_offsets(lists)[offsets], lists.flatten())


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of consecutive equal values."""
    positions = np.arange(len(sorted_values))
    starts = np.where(sorted_values != np.roll(sorted_values, 1), positions, 0)
    return positions - np.maximum.accumulate(starts)


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the element-wise pairs of two arrays. Values must be below 2^31."""
    packed = np.sort(first << 32 | second)
    return np.divmod(packed[np.diff(packed, prepend=-1) > 0], 1 << 32)
