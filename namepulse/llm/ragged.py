"""Utilities for ragged arrays stored in Arrow's layout: a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SEARCH_BLOCK_SIZE = 2**12


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, np.int64)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    if len(nonempty_rows):
        sums[nonempty_rows] = np.add.reduceat(
            values, offsets[nonempty_rows], dtype=np.int64
        )
    return sums


def iter_row_slices(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive row ranges of up to roughly ``max_elements``, never splitting a row."""
    num_slices = max(1, -(-int(offsets[-1]) // max_elements))
    split_points = np.searchsorted(
        offsets, np.arange(1, num_slices) * int(offsets[-1]) // num_slices
    )
    return pairwise(np.unique([0, *split_points, len(offsets) - 1]).tolist())


def at_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _IS_WHITESPACE[data[positions]]


def iter_byte_ranges(
    data: np.ndarray,
    chunk_size: int,
    is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray] = at_space,
) -> Iterator[tuple[int, int]]:
    """Yield ranges covering ``data``, each ending at the first boundary after ``chunk_size`` bytes."""
    start, search_pos = 0, chunk_size
    while search_pos < len(data):
        positions = np.arange(
            search_pos, min(search_pos + _SEARCH_BLOCK_SIZE, len(data))
        )
        search_pos += len(positions)
        if len(boundaries := positions[is_boundary(data, positions)]):
            stop = int(boundaries[0])
            yield start, stop
            start, search_pos = stop, stop + chunk_size
    yield start, len(data)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on every input bit."""
    mixed = values.view(np.uint64) * _HASH_MULTIPLIER
    for _ in range(2):
        mixed ^= mixed >> np.uint64(32)
        mixed *= _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (a read-only view) and offsets of a binary array, which must have no nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one row."""
    byte_offsets = np.ascontiguousarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def list_rows(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
