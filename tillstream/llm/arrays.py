"""Executor-side helpers for ragged arrays, stored as flat values and row offsets (``bounds``)."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate bytes of text a task processes at once, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 19


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets, so that row ``i`` spans ``bounds[i]:bounds[i + 1]``."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to 0."""
    non_empty = bounds[:-1] < bounds[1:]
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(positions * run_start_mask(values))


def find_max_subarray(scores: np.ndarray) -> tuple[int, int, float]:
    """Return the start, stop and sum of the maximum subarray, using a linear prefix-sum scan.

    Ties are broken by earliest end. The subarray is empty if no score is positive.
    """
    prefix_sums = np.append(0.0, np.cumsum(scores))
    stop = int(np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums)))
    start = int(np.argmin(prefix_sums[: stop + 1]))
    return start, stop, float(prefix_sums[stop] - prefix_sums[start])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and row offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and row offsets of an Arrow list array. Null lists become empty rows."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_chunk_ranges(bounds: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges, each with under ``chunk_size`` values excluding its last row."""
    return pairwise(
        [
            *np.flatnonzero(run_start_mask(bounds[:-1] // chunk_size)).tolist(),
            len(bounds) - 1,
        ]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``."""
    for batch in batches:
        for start, stop in iter_chunk_ranges(
            flatten_bytes(batch[column])[1], target_bytes
        ):
            yield batch[start:stop]
