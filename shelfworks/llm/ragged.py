"""Ragged arrays stored as flat values plus offsets: list ``i`` is ``bounds[i]:bounds[i + 1]``."""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return totals


def segment_histograms(
    values: np.ndarray, bounds: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one histogram row per list, counting the values 0 to ``n_bins - 1``."""
    n_lists = len(bounds) - 1
    flat_indices = np.repeat(np.arange(n_lists) * n_bins, np.diff(bounds))
    flat_indices += values
    return np.bincount(flat_indices, minlength=n_lists * n_bins).reshape(
        n_lists, n_bins
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a numeric Arrow list array, treating nulls as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_bounds(lengths)


def expand_codes(
    lookup_table: pa.ListArray, codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each code with the values in ``lookup_table[code]``; return new values and bounds."""
    values, code_bounds = from_list_array(lookup_table.take(codes))
    return values, code_bounds[bounds]
