"""Helpers for ragged NumPy arrays, represented as flat values plus row lengths."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` over the rows."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row with a 64-bit accumulator; empty rows sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def iter_chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Slice rows into chunks of about ``chunk_size`` values, overshooting by less than the last row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // chunk_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of an Arrow list column, treating nulls as empty rows."""
    lengths = pc.list_value_length(column).fill_null(0)
    return np.asarray(pc.list_flatten(column)), np.asarray(lengths)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each row into an Arrow binary value, which Spark transfers as opaque bytes."""
    values = np.ascontiguousarray(values)
    offsets = pa.array(lengths_to_offsets(lengths) * values[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a non-null binary or string column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // np.dtype(dtype).itemsize


class KeyGroups:
    """Sort-based group-by over an array of keys. ``keys`` holds the distinct keys in ascending order."""

    def __init__(self, keys: np.ndarray):
        self._order, sorted_keys = _stable_sort_keys(keys)
        self._is_first = run_start_mask(sorted_keys)
        self.keys = sorted_keys[self._is_first]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of occurrences of each distinct key."""
        return np.diff(np.flatnonzero(self._is_first), append=len(self._order))

    @cached_property
    def examples(self) -> np.ndarray:
        """The index of the first occurrence of each distinct key."""
        return self._order[self._is_first]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate the values, or rows of values, by key using ``ufunc``."""
        aggregates, (group_ids, indices) = (
            values.take(self.examples, axis=0),
            self._repeats,
        )
        starts = np.flatnonzero(run_start_mask(group_ids))
        partials = ufunc.reduceat(values.take(indices, axis=0), starts)
        aggregates[group_ids[starts]] = ufunc(aggregates[group_ids[starts]], partials)
        return aggregates

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Map each group's value back to every occurrence of its key, in the original order."""
        group_ids = np.empty(len(self._order), np.int32)
        group_ids[self._order] = np.cumsum(self._is_first, dtype=np.int32) - 1
        return group_values.take(group_ids, axis=0)

    @cached_property
    def _repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """The group ID and original index of each occurrence after a key's first; usually few."""
        duplicate_positions = np.flatnonzero(~self._is_first)
        return (
            duplicate_positions - np.arange(1, len(duplicate_positions) + 1),
            self._order[duplicate_positions],
        )


def _stable_sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of the keys, and the sorted keys.

    A value sort is several times faster than an argsort, so each index is packed into the low
    bits of its key. The high bits almost always determine the order of hashes; when they do not,
    a second sort corrects it.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys.astype(np.uint64)
    packed <<= np.uint64(64 - 8 * keys.itemsize)
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fallback_order = np.argsort(sorted_keys, kind="stable")
        return order[fallback_order], sorted_keys[fallback_order]
    return order, sorted_keys
