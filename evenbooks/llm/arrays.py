"""NumPy building blocks for work inside tasks.

Many lists are kept as one flat array and its *bounds*: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers. Different values stay different."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of lists of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    positions = np.repeat(starts - bounds[:-1], sizes)
    positions += np.arange(bounds[-1])
    return positions


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    bounds = find_run_offsets(ordered)
    return ordered[bounds[:-1]], np.diff(bounds)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and each value's place among them. Only the distinct ones are sorted."""
    encoded = pa.array(values).dictionary_encode()
    distinct, places = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, places[encoded.indices.to_numpy()]


def find_sorted_indices(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Each wanted value's place in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    # Searching in ascending order keeps a large array's pages in the cache.
    order = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[order] = np.minimum(
        np.searchsorted(ordered, wanted[order]), len(ordered) - 1
    )
    return np.where(ordered[places] == wanted, places, -1)


def group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    """The ascending positions at which each label stands. Labels are not negative."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    bounds = find_run_offsets(labels[order])
    return {
        int(labels[order[start]]): order[start:end]
        for start, end in zip(bounds, bounds[1:])
    }


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists as an Arrow array of their raw bytes, without a copy."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds that an Arrow array of strings or bytes holds. It must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists as an Arrow array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds that an Arrow array of lists holds. A null list is empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
