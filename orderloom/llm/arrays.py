"""Helpers for converting ragged data between Arrow arrays and flat NumPy buffers within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Slice size that bounds memory for operations needing several machine words per byte of text.
SLICE_BYTES = 2 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets into it."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def slice_by_size(
    values: pa.Array, sizes: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices totaling about ``target_size``; a larger value is never split."""
    starts, _ = find_runs(
        np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    )
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def extend_dictionary(
    dictionary: pa.Array, unique_values: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the values missing from ``dictionary`` and each unique value's index after appending.

    The hash table is built only on ``unique_values``, so it stays small as the dictionary grows.
    """
    matches = pc.index_in(dictionary, unique_values)
    indices = np.full(len(unique_values), -1, np.int32)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    missing = np.flatnonzero(indices < 0)
    indices[missing] = len(dictionary) + np.arange(len(missing))
    return unique_values.take(missing), indices


def column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()
