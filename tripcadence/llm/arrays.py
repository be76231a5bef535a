"""NumPy helpers for ragged arrays, stored as a flat values array and an offsets array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the lists at `indices`, which may contain duplicates."""
    selected = pa.LargeListArray.from_arrays(offsets, values).take(indices)
    return selected.values.to_numpy(), selected.offsets.to_numpy()


def iter_slices(length: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `size` items that cover `length` items."""
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sort_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets. Sorts `values` in place."""
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:stop].sort()
    return drop_consecutive_duplicates(values, offsets)


def drop_consecutive_duplicates(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove consecutive duplicates within each list, returning the new values and offsets."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    return values[run_starts], np.searchsorted(run_starts, offsets)


def find(sorted_keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the ascending `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_keys[:-1], targets)
    return np.where(sorted_keys[indices] == targets, indices, -1)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[has_gap[:-1]], stops[has_gap[1:]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(lists: ArrowColumn) -> np.ndarray:
    """Return the flattened values of an Arrow list column."""
    return np.asarray(pc.list_flatten(lists))


def list_offsets(lists: ArrowColumn) -> np.ndarray:
    """Return the offsets into `list_values`, treating null lists as empty."""
    return lengths_to_offsets(np.asarray(pc.list_value_length(lists).fill_null(0)))


def group_into_lists(
    key: str, key_values: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group by key and collect each column's values into a list, returning one row per distinct key.

    For records of a few bytes, shuffling lists is several times faster and more compact than shuffling rows.
    """
    order = np.argsort(
        key_values.astype(np.min_scalar_type(key_values.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(key_values[order])
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {key: pa.array(key_values[order[offsets[:-1]]], pa.int32()), **list_columns}
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches wherever the value of the non-null integer column `key` changes."""
    for batch in batches:
        offsets = run_offsets(batch[key].to_numpy()).tolist()
        yield from (
            batch[start:stop]
            for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
        )
