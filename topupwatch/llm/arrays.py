"""NumPy utilities for ragged arrays and hashed keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for every group."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[find_runs(values)[0]]


def slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    for start, length in zip(*find_runs(counts_to_offsets(weights)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per consecutive group of values."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to a binary value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return to_binary_array(matrix.tobytes(), offsets).cast(pa.binary())


def unpack_rows(
    packed: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Deserialize the output of :func:`pack_rows` back into a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(-1, width)


class KeyIndex:
    """Static index of 64-bit keys. A Bloom-style prefilter rejects most missing keys before the binary search."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._bits = min(max(len(keys).bit_length() + 6, 12), 25)
        self._flags = np.zeros(1 << self._bits, bool)
        self._flags[self._slots(keys)] = True

    def matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and key indices of all matching pairs."""
        candidates = np.flatnonzero(self._flags[self._slots(queries)])
        starts = np.searchsorted(self._keys, queries[candidates])
        counts = np.searchsorted(self._keys, queries[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> (64 - self._bits)).view(np.int64)
