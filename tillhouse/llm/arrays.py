"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like `np.isin`, but with a hash table instead of a sort."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset from 0 to `len(data)` inclusive, zero-padding the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
