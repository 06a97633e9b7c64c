"""Helpers for ragged arrays stored as flat values plus offsets, a layout NumPy and Arrow both use without copying."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, end)` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment defined by `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one half-open range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each value."""
    return is_run_start(np.maximum.accumulate(factorize(values)))


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in `value_set`, or -1 if it is absent."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is a bijection."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    keys: np.ndarray, values: np.ndarray | pa.Array, group_keys: np.ndarray
) -> pa.ListArray:
    """Group `values` by `keys` into one list per entry of `group_keys`.

    Both key arrays must be sorted in ascending order, and every key must appear in `group_keys`.
    """
    return to_list_array(
        values, np.append(np.searchsorted(keys, group_keys), len(keys))
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow column of numeric lists into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in an Arrow column, or 0 for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy()
