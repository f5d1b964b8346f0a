"""Helpers for processing Arrow record batches within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column with no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches_by_size(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches to about ``max_bytes`` of ``column`` each, exceeding it by at most one row."""
    for batch in batches:
        slice_ids = flatten_to_bytes(batch[column])[1][:-1] // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def chunk_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], max_bytes: int
) -> Iterator[list[Item]]:
    """Group items into chunks of ``max_bytes``. The last item in a chunk may exceed the limit."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= max_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def split_batches_by_key(batches: Batches, key: str) -> Batches:
    """Split batches so that each contains a single value of the numeric ``key`` column."""
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in pairwise([0, *starts, len(batch)]):
            yield batch.slice(start, end - start)
